"""Take a faulty load back out of the raw and sales tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.config import Stager
from salesmart.operators import gates
from salesmart.plans import jobs, model
from salesmart.sources.tables import qualified

WITHDRAWN, RESTORED = "WITHDRAWN", "RESTORED"


def largest_load(orders_raw: DataFrame) -> str | None:
    """The run that loaded most order lines; on a tie, the smallest run id."""
    runs = orders_raw.where(F.col("pipeline_run_id").isNotNull()).groupBy("pipeline_run_id").count()
    first = runs.orderBy(F.desc("count"), "pipeline_run_id").first()
    return first and first["pipeline_run_id"]


def changed_lines(before: DataFrame, after: DataFrame, load: DataFrame) -> DataFrame:
    """Clean lines that the load's removal takes out (WITHDRAWN) or lets back in (RESTORED).

    Only keys that the load delivered can change sides, so the clean lines are first reduced to these keys.
    """
    keys = model.typed_orders(load).select("row_id").where("row_id IS NOT NULL").distinct()
    old, new = (clean.join(keys, "row_id", "left_semi").select("row_id", "order_year", "profit") for clean in (before, after))
    gone = old.join(new.select("row_id"), "row_id", "left_anti").withColumn("change", F.lit(WITHDRAWN))
    back = new.join(old.select("row_id"), "row_id", "left_anti").withColumn("change", F.lit(RESTORED))
    return gone.unionByName(back).select("row_id", "change", "order_year", "profit")


def check_withdrawal(before: DataFrame, after: DataFrame, changes: DataFrame) -> None:
    """Raise unless ``before``, less the withdrawn and with the restored lines, has the lines and profit of ``after``."""
    sign = F.when(F.col("change") == RESTORED, 1).otherwise(-1)
    expected = before.select(F.lit(1).alias("lines"), "profit").unionByName(
        changes.select(sign.alias("lines"), (F.col("profit") * sign).cast(model.MONEY).alias("profit")))
    found = after.select(F.lit(1).alias("lines"), "profit")
    totals = [df.agg(F.coalesce(F.sum("lines"), F.lit(0)), F.coalesce(F.sum("profit"), F.lit(0))).first() for df in (expected, found)]
    if tuple(totals[0]) != tuple(totals[1]):
        raise gates.GateError(
            "Withdrawal would change other lines: expected {} lines with profit {}, found {} with {}".format(*totals[0], *totals[1]))


def withdraw_load(
    spark: SparkSession, raw_namespace: str, namespace: str, clock: dt.datetime, run_id: str | None = None
) -> DataFrame:
    """Remove all rows of one load, by default the largest, and bring the sales tables up to date.

    Returns the order lines that left or entered ``orders_clean``. Lines whose keys only this load repeated come
    back from quarantine. The sales tables are built anew from the remaining rows and checked before the first table
    is replaced. The raw order lines are replaced last, so a stopped run can be started again with the same
    ``run_id``; once it is through, doing so changes nothing.

    Lines that were recovered or repaired after the transform would go back to quarantine. The run then raises
    ``GateError`` and leaves every table as it is: run the transform first, and recover them again afterwards.
    """
    stages, result = Stager(spark, "withdrawal"), Stager(spark, "withdrawn")
    raw = {name: spark.table(qualified(raw_namespace, name)) for name in jobs.RAW_TABLES}
    run_id = run_id or largest_load(raw["orders_raw"])
    of_load = F.col("pipeline_run_id").eqNullSafe(F.lit(run_id)) if run_id else F.lit(False)
    try:
        rest = {name: stages.stage(df.where(~of_load), name) for name, df in raw.items()}
        built = jobs.build_sales_tables(spark, *rest.values(), clock, stages, check_keys=False).by_name()
        before, after = spark.table(qualified(namespace, "orders_clean")), built["orders_clean"]
        changes = result.stage(changed_lines(before, after, raw["orders_raw"].where(of_load)), "changes")
        check_withdrawal(before, after, changes)
        jobs.publish(spark, built, namespace)
        jobs.publish(spark, rest, raw_namespace)
    finally:
        stages.discard()
    return changes
