"""Join documents whose sets of word shingles are at least 75% alike, and name their groups."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesmart.config import Stager
from salesmart.llm.words import mix, shingle_sets, slices, words_of
from salesmart.operators.components import connected_components
from salesmart.operators.lookup import BROADCAST_BYTES, fits_broadcast

SHINGLE_WORDS = 5
#: Sets are linked when 100 * intersection >= PERCENT * union.
PERCENT = 75
SIGNATURES = 64
PARTITION_SHINGLES = 4.0
SMALL_GROUP = 32
SHARED_SIGNATURES = 2

SEEDS = np.random.Generator(np.random.PCG64(7)).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)


def signatures(shingles: np.ndarray) -> np.ndarray:
    """Signatures of which two linked sets share some, one for each part of the shingles' hash space.

    Sizes are banded by powers of two, and a set near the top of its band also signs for the next one, so
    linked sets sign for a common band. The band fixes into how many partitions the hash space is cut:
    about ``PARTITION_SHINGLES`` of a set fall in each. A signature hashes all that a set has in one
    partition. Small sets are partitioned anew with other seeds until there are ``SIGNATURES``. Linked sets
    differ in few shingles, so any one partition agrees with a probability of 0.2 or more, and two such
    sets share fewer than two signatures in under one case in 100,000 at exactly 75%, far fewer above.
    """
    size = len(shingles)
    band = size.bit_length() - 1
    out = []
    for level in (band, band + 1)[:1 + (size * 100 >= PERCENT << (band + 1))]:
        parts = max(2, round(1.5 * 2**level / PARTITION_SHINGLES))
        rounds = -(-SIGNATURES // parts)
        hashed = mix(shingles[None, :] * SEEDS[:rounds, None])
        part = ((hashed >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)
        cell = (part + np.arange(rounds, dtype=np.uint64)[:, None] * np.uint64(parts)).ravel()
        used = cell < SIGNATURES
        cell, hashed = cell[used].astype(np.int64), mix(hashed.ravel()[used])
        order = np.argsort(cell, kind="stable")
        cell = cell[order]
        first = np.flatnonzero(np.diff(cell, prepend=-1))
        if len(first):
            sums = np.add.reduceat(hashed[order], first)
            out.append(mix(sums + mix((cell[first] + (level << 16)).astype(np.uint64))))
    return np.concatenate(out) if out else np.zeros(0, np.uint64)


def shingle_rows(df: DataFrame, signed: bool) -> DataFrame:
    """From (id, text): (id, n_shingles, set_key, data); data holds the signatures or the sorted shingles."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.column(1)):
                sets = list(shingle_sets(words_of(part, lower=True), SHINGLE_WORDS))
                data = [(signatures(one) if signed and len(one) else one).view(np.int64) for one in sets]
                keys = [f"{len(one)}.{int(one.sum())}.{int(mix(one).sum())}" for one in sets]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(part.first_row, len(part)), pa.array([len(one) for one in sets], pa.int64()),
                     pa.array(keys, pa.string()), pa.array(data, pa.list_(pa.int64()))],
                    names=["id", "n_shingles", "set_key", "data"])

    return df.mapInArrow(cut, f"id {df.schema['id'].dataType.simpleString()}, n_shingles long, set_key string, "
                              "data array<long>")


def alike(common: Column | int, sizes: Column | int) -> Column | bool:
    """Whether sets with ``common`` shingles, and ``sizes`` together, are linked."""
    return 100 * common >= PERCENT * (sizes - common)


def candidate_pairs(classes: DataFrame) -> DataFrame:
    """Pairs (a, b, centred) of classes that share signatures.

    In a group of at most ``SMALL_GROUP`` classes each pair counts, and is taken once it shares
    ``SHARED_SIGNATURES``. In a larger one every class is paired with the smallest id only, its centre;
    ``centre_links`` then finds the other links from how each class differs from the centre.
    """
    members = classes.select("id", "n_shingles", F.explode("data").alias("signature"))
    group = Window.partitionBy("signature")
    counted = members.select(
        "*", F.count("*").over(group).alias("n"), F.min("id").over(group).alias("centre"))
    grouped = Stager(classes.sparkSession, "signatures").stage(counted.filter("n > 1"), "grouped")
    few = grouped.filter(F.col("n") <= SMALL_GROUP).select("signature", F.col("id").alias("a"),
                                                          F.col("n_shingles").alias("size"))
    others = few.select("signature", F.col("a").alias("b"), F.col("size").alias("other"))
    close = alike(F.least("size", "other"), F.col("size") + F.col("other"))
    pairs = (
        few.join(others, "signature").filter((F.col("a") < F.col("b")) & close)
        .groupBy("a", "b").agg(F.count("*").alias("shared")).filter(F.col("shared") >= SHARED_SIGNATURES)
    )
    centred = (
        grouped.filter((F.col("n") > SMALL_GROUP))
        .groupBy(F.col("centre").alias("a"), F.col("id").alias("b")).agg(F.count("*").alias("shared"))
        .filter(F.col("shared") >= SHARED_SIGNATURES)
    )
    return (
        pairs.select("a", "b", F.lit(False).alias("centred")).union(centred.select("a", "b", F.lit(True)))
        .groupBy("a", "b").agg(F.max("centred").alias("centred"))
    )


def compare(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Exact comparison of each pair: (a, b, linked, size, differs).

    ``differs`` lists, for pairs with a centre, the shingles that only one of the two has, unless they have
    less than a fifth in common.
    """

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked, sizes, differs = [], [], []
            for centred, one, other in zip(batch.column(2).to_pylist(), batch.column(3), batch.column(4)):
                x, y = (value.values.to_numpy(zero_copy_only=False) for value in (one, other))
                change = np.setxor1d(x, y, assume_unique=True)
                common = (len(x) + len(y) - len(change)) // 2
                linked.append(bool(alike(common, len(x) + len(y))))
                sizes.append(len(y))
                differs.append(change if centred and 5 * common >= len(x) + len(y) - common else None)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:2], pa.array(linked, pa.bool_()), pa.array(sizes, pa.int64()),
                 pa.array(differs, pa.list_(pa.int64()))], names=["a", "b", "linked", "size", "differs"])

    key_type = pairs.schema["a"].dataType.simpleString()
    with_b = pairs.join(sets.select(F.col("id").alias("b"), F.col("data").alias("set_b")), "b")
    both = with_b.join(sets.select(F.col("id").alias("a"), F.col("data").alias("set_a")), "a")
    return both.select("a", "b", "centred", "set_a", "set_b").mapInArrow(
        check, f"a {key_type}, b {key_type}, linked boolean, size long, differs array<long>")


def swap(one: Column, other: Column) -> Column:
    """What exactly one of two arrays without repeats holds."""
    return F.concat(F.array_except(one, other), F.array_except(other, one))


def centre_links(around: DataFrame) -> DataFrame:
    """Links (a, b) that connect sets around a centre as all their links would.

    ``around`` holds (centre, id, size, change), the change being how the set differs from its centre. Two
    sets differ in what exactly one of their changes holds. Each centre's most typical set is its core: its
    change is nearest to the shingles found in most changes. Every set is compared with the core. A set too
    far from it, a stray, shares more than ``PERCENT / (100 + PERCENT)`` of the difference between the core
    and any set it is linked to. So that set is looked up by its shingles that strays hold least often, as
    many as cannot all be missing. No step gathers the sets of one centre.
    """
    stages = Stager(around.sparkSession, "centres")
    members = around.groupBy("centre").agg(F.count("*").alias("members"))
    usual = stages.stage(
        around.select("centre", F.explode("change").alias("shingle")).groupBy("centre", "shingle").count()
        .join(members, "centre").filter(2 * F.col("count") > F.col("members"))
        .groupBy("centre").agg(F.collect_list("shingle").alias("usual")), "usual")
    distance = F.size(swap(F.col("change"), F.coalesce("usual", F.array().cast("array<long>"))))
    cores = stages.stage(
        around.join(usual, "centre", "left")
        .groupBy("centre").agg(F.min(F.struct(distance.alias("distance"), "id", "size", "change")).alias("core")),
        "cores")
    together = F.col("size") + F.col("core.size")
    change = swap(F.col("change"), F.col("core.change"))
    moved = stages.stage(
        around.join(cores, "centre")
        .select("centre", "id", "size", F.col("core.id").alias("core"), change.alias("change"), together.alias("together"))
        .withColumn("near", alike((F.col("together") - F.size("change")) / 2, F.col("together"))).drop("together"),
        "moved")

    strays = moved.filter(~F.col("near")).select(
        "centre", F.col("id").alias("stray"), F.col("size").alias("stray_size"), F.col("change").alias("stray_change"))
    held = strays.select("centre", "stray", F.explode("stray_change").alias("shingle"))
    rarest = F.sort_array(F.collect_list(F.struct(F.coalesce("strays", F.lit(0)).alias("strays"), "shingle")))
    needed = F.size("rarest") - F.floor(F.size("rarest") * PERCENT / (100 + PERCENT)).cast("int")
    looked_up = (
        moved.select("centre", "id", F.explode("change").alias("shingle"))
        .join(held.groupBy("centre", "shingle").agg(F.count("*").alias("strays")), ["centre", "shingle"], "left")
        .groupBy("centre", "id").agg(rarest.alias("rarest"))
        .select("centre", "id", F.explode(F.slice("rarest", F.lit(1), needed)).alias("found"))
        .filter("found.strays > 0").select("centre", "id", F.col("found.shingle").alias("shingle"))
    )
    candidates = looked_up.join(held, ["centre", "shingle"]).filter("id != stray").select("centre", "id", "stray").distinct()
    sizes = F.col("size") + F.col("stray_size")
    apart = F.size("change") + F.size("stray_change") - 2 * F.size(F.array_intersect("change", "stray_change"))
    far = candidates.join(strays, ["centre", "stray"]).join(moved, ["centre", "id"]).filter(alike((sizes - apart) / 2, sizes))
    return moved.filter("near and id != core").select(F.col("core").alias("a"), F.col("id").alias("b")).union(
        far.select("stray", "id"))


def near_copy_groups(df: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(``key``, n_shingles, component_id) for each document.

    A document's set holds its distinct runs of five words, A-Z in lower case; a shorter text is one run.
    Documents are linked when the sets' intersection is at least 75% of their union. ``component_id`` is the
    smallest key that links lead to. Texts without words, or null, have no shingles and no links. Equal sets
    are compared once. Keys should be distinct and not null; rows with equal keys are each returned.
    """
    documents = df.select(F.col(key).alias("id"), F.col(text).alias("text"))
    stages = Stager(df.sparkSession, "near-copies")
    signed = stages.stage(shingle_rows(documents, signed=True), "signed")
    classes = stages.stage(
        signed.filter("n_shingles > 0").groupBy("set_key")
        .agg(F.min("id").alias("id"), F.first("n_shingles").alias("n_shingles"), F.first("data").alias("data")),
        "classes")
    pairs = stages.stage(candidate_pairs(classes), "pairs")
    wanted = stages.stage(pairs.select(F.col("a").alias("id")).union(pairs.select("b")).distinct(), "wanted")
    if fits_broadcast(wanted, BROADCAST_BYTES):
        wanted = F.broadcast(wanted)
    sets = stages.stage(shingle_rows(documents.join(wanted, "id", "left_semi"), signed=False), "sets")
    compared = stages.stage(compare(pairs, sets), "compared")
    apart = compared.filter("differs is not null and not linked").select("a").distinct()
    changed = compared.filter("differs is not null").join(apart, "a", "left_semi").select(
        F.col("a").alias("centre"), F.col("b").alias("id"), "size", F.col("differs").alias("change"))
    centres = sets.join(changed.select(F.col("centre").alias("id")).distinct(), "id").select(
        F.col("id").alias("centre"), "id", F.col("n_shingles").alias("size"), F.array().cast("array<long>").alias("change"))
    edges = compared.filter("linked").select("a", "b").union(centre_links(changed.union(centres)))
    found = connected_components(edges)
    named = classes.select("set_key", "id").join(found, "id", "left").select(
        "set_key", F.coalesce("component", "id").alias("component"))
    return signed.select("id", "n_shingles", "set_key").join(named, "set_key", "left").select(
        F.col("id").alias(key), "n_shingles", F.coalesce("component", "id").alias("component_id"))


def document_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of near copies among all documents."""
    return near_copy_groups(spark.read.parquet(f"{sf_dir}/documents.parquet"))
