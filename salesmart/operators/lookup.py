"""Left lookups that never drop or multiply a fact row."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MATCHED = "MATCHED"
MISSING = "MISSING"
#: A dimension whose looked-up columns take no more is broadcast.
BROADCAST_BYTES = 128 << 20


def left_lookup(
    fact: DataFrame,
    dim: DataFrame,
    key: str,
    fields: Mapping[str, str],
    default: str = "Unknown",
    status_column: str | None = None,
    status_from: str | None = None,
    broadcast: bool = False,
) -> DataFrame:
    """Attach ``fields`` (output name -> dimension column) to every fact row.

    A missing match or a NULL attribute becomes ``default``. The status is
    MISSING when nothing matched or, with ``status_from``, when that joined
    attribute is NULL; otherwise MATCHED. The dimension key must be unique
    (a gate checks it), so the join keeps the fact's row count.

    With ``broadcast`` the dimension is hinted for a broadcast hash join;
    callers pass it only after checking the dimension's size. Without it,
    adaptive execution chooses from the measured size at run time.
    """
    marker = "_lookup_hit"
    probe = status_from or marker
    picked = [F.col(key)] + [F.col(src).alias(f"_lk_{out}") for out, src in fields.items()]
    if status_from and status_from not in fields.values():
        picked.append(F.col(status_from).alias(f"_lk_status_{status_from}"))
    picked.append(F.lit(True).alias(marker))
    side = dim.select(*picked)
    if broadcast:
        side = F.broadcast(side)
    joined = fact.join(side, on=key, how="left")
    out_cols = [F.col(c) for c in fact.columns]
    out_cols += [F.coalesce(F.col(f"_lk_{out}"), F.lit(default)).alias(out) for out in fields]
    if status_column:
        if status_from is None:
            hit = F.col(marker).isNotNull()
        else:
            src_alias = next((f"_lk_{o}" for o, s in fields.items() if s == status_from), f"_lk_status_{probe}")
            hit = F.col(src_alias).isNotNull()
        out_cols.append(F.when(hit, F.lit(MATCHED)).otherwise(F.lit(MISSING)).alias(status_column))
    return joined.select(*out_cols)


def fits_broadcast(df: DataFrame, max_bytes: int) -> bool:
    """True when the values of ``df``, as text and with eight bytes more for each, take at most ``max_bytes``.

    Pass the columns that the join needs. Each task sends one partial sum.
    """
    lengths = [F.coalesce(F.octet_length(F.col(c).cast("string")), F.lit(0)) + F.lit(8) for c in df.columns]
    total = df.agg(F.sum(sum(lengths, F.lit(0)).cast("bigint"))).first()[0]
    return (total or 0) <= max_bytes


def few(keys: DataFrame) -> DataFrame:
    """``keys``, marked to be sent to every task if they are small enough; else other rows are shuffled to them."""
    return F.broadcast(keys) if fits_broadcast(keys, BROADCAST_BYTES) else keys
