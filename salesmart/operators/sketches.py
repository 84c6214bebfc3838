"""Mergeable distinct-count sketches.

Spark's HLL sketches (Apache DataSketches) keep a list of hashed coupons
while a group is small, so small counts come out exact, and switch to a
fixed-size register array as it grows. Sketches are built map-side and
merged, so a hot group never gathers its values in one task.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# log2 of the register count; 14 gives about 0.8% relative standard error.
DEFAULT_LG_K = 14


def _marked(c: Column | str) -> Column:
    """The value as text after a fixed character: a sketch ignores empty strings, but they are values."""
    return F.concat(F.lit("="), (F.col(c) if isinstance(c, str) else c).cast("string"))


def distinct_sketch(c: Column | str, lg_k: int = DEFAULT_LG_K) -> Column:
    """Aggregate: an HLL sketch of the non-NULL values of ``c``."""
    return F.hll_sketch_agg(_marked(c), lg_k)


def approx_distinct(c: Column | str, lg_k: int = DEFAULT_LG_K) -> Column:
    """Aggregate: estimated count of distinct non-NULL values, as a double."""
    return F.coalesce(F.hll_sketch_estimate(distinct_sketch(c, lg_k)), F.lit(0)).cast("double")
