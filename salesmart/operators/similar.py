"""Pairs of strings that few typing errors tell apart, found without comparing every string with every other."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ERRORS = 2
#: Strings up to this length are looked up by what is left after deleting characters, longer ones by intact parts.
SHORT = 40


def _deletions(text: Column) -> Column:
    """The text without each one of its characters."""
    at = F.when(F.length(text) > 0, F.sequence(F.lit(1), F.length(text))).otherwise(F.array().cast("array<int>"))
    return F.transform(at, lambda i: F.concat(text.substr(F.lit(1), i - 1), text.substr(i + 1, F.length(text))))


def _short_keys(text: Column) -> Column:
    once = _deletions(text)
    return F.array_distinct(F.concat(F.array(text), once, F.flatten(F.transform(once, _deletions))))


def _part_bounds(length: Column, part: int) -> tuple[Column, Column]:
    start = F.floor(length * part / (ERRORS + 1)).cast("int")
    return start, F.floor(length * (part + 1) / (ERRORS + 1)).cast("int") - start


def _parts(text: Column) -> list[Column]:
    """A text's three parts, each with its number and the text's length."""
    out = []
    for part in range(ERRORS + 1):
        start, size = _part_bounds(F.length(text), part)
        out.append(F.concat_ws(":", F.length(text), F.lit(part), text.substr(start + 1, size)))
    return out


def _possible_parts(text: Column) -> list[Column]:
    """Parts that texts within two errors have intact, wherever the errors moved them to."""
    out = []
    for longer in range(-ERRORS, ERRORS + 1):
        length = F.length(text) + longer
        for part in range(ERRORS + 1):
            start, size = _part_bounds(length, part)
            for moved in range(-ERRORS, ERRORS + 1):
                out.append(F.concat_ws(":", length, F.lit(part), text.substr(start + moved + 1, size)))
    return out


def near_strings(left: DataFrame, right: DataFrame, text: str, within: Sequence[str] = ()) -> DataFrame:
    """(``within``, left, right, distance): strings at most two insertions, deletions or replacements apart.

    ``left`` and ``right`` hold distinct, non-NULL strings in ``text``; only those with equal ``within``
    columns are compared, and every such pair is found. Two strings that close leave the same text after
    at most two deletions each. For long strings that would be too many texts: they are cut in three parts, of
    which two errors leave one intact.

    A string has over a hundred keys, so both sides are dealt over all tasks before their keys are formed, keys are
    hashed, and neither side is ever broadcast, however small the strings themselves look.
    """
    tasks = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    value, length = F.col(text), F.length(text)
    short, long = length <= SHORT + ERRORS, length > SHORT
    none = F.array().cast("array<string>")

    def keyed(df: DataFrame, name: str, parts: list[Column]) -> DataFrame:
        keys = F.concat(F.when(short, _short_keys(value)).otherwise(none), F.when(long, F.array_distinct(F.array(*parts))).otherwise(none))
        dealt = df.select(*within, text).repartition(tasks, *within, text)
        return dealt.select(*within, value.alias(name), F.explode(F.transform(keys, lambda key: F.xxhash64(key))).alias("_key"))

    pairs = keyed(left, "left", _possible_parts(value)).join(
        keyed(right, "right", _parts(value)).hint("merge"), [*within, "_key"])
    distance = F.levenshtein("left", "right", ERRORS)
    return pairs.select(*within, "left", "right").distinct().withColumn("distance", distance).filter("distance >= 0")
