"""Find customer accounts that belong to one person."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.config import Stager
from salesmart.operators.components import connected_components
from salesmart.operators.similar import near_strings


def match_customer_identities(accounts: DataFrame) -> DataFrame:
    """(customer_id, identity_id, account_count) for each account with an ID.

    ``accounts`` are rows of the customer dimension. Two match when they share a phone, or an email flagged
    VALID, and their names differ by at most two typing errors, capitals aside; 'Unknown' names nobody. An identity is
    all that matches connect, named by its smallest ID.

    Accounts with one contact and one name are linked to the first of them, so a contact that very many
    accounts share costs a row each. Only different names under one contact are compared.

    Stored accounts take many times their file size in memory, which the planner does not see. Joins are therefore
    merged, so that no list of accounts passes through the driver.
    """
    stages = Stager(accounts.sparkSession, "identities")
    ids = accounts.filter("customer_id is not null")
    contacts = F.array(
        F.when(F.col("phone").isNotNull(), F.concat(F.lit("phone:"), "phone")),
        F.when(F.col("email_quality_flag") == "VALID", F.concat(F.lit("email:"), "email")))
    reached = ids.filter("customer_name != 'Unknown'").select(
        "customer_id", F.lower("customer_name").alias("name"), F.explode(F.array_compact(contacts)).alias("contact"))
    named = stages.stage(reached.groupBy("contact", "name").agg(F.min("customer_id").alias("first")), "named")
    same = reached.join(named.hint("merge"), ["contact", "name"]).select(F.col("customer_id").alias("a"), F.col("first").alias("b"))
    several = named.groupBy("contact").count().filter("count > 1").select("contact")
    names = stages.stage(named.join(several.hint("merge"), "contact"), "several")
    near = near_strings(names, names, "name", ["contact"]).filter("left < right")
    first = names.select("contact", F.col("name").alias("left"), F.col("first").alias("a"))
    other = names.select("contact", F.col("name").alias("right"), F.col("first").alias("b"))
    links = same.union(near.join(first.hint("merge"), ["contact", "left"]).join(other.hint("merge"), ["contact", "right"]).select("a", "b"))
    found = connected_components(links)
    identified = stages.stage(
        ids.select("customer_id").join(found.withColumnRenamed("id", "customer_id").hint("merge"), "customer_id", "left")
        .select("customer_id", F.coalesce("component", "customer_id").alias("identity_id")), "identified")
    sizes = identified.groupBy("identity_id").agg(F.count("*").alias("account_count"))
    return identified.join(sizes.hint("merge"), "identity_id").select(
        "customer_id", "identity_id", "account_count")
