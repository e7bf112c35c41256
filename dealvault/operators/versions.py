"""Picking one row per key by an ordering, without windows over hot keys.

``max(struct(order..., row...))`` per key is an ordinary aggregate, so Spark
combines partially on the map side: a key holding a third of all rows is cut
down to one row per input task before the shuffle. Struct comparison is
field by field with null lowest, which is the tie-break rule the jobs use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def pick_per_key(df: DataFrame, keys: list[str], order: list[str], greatest: bool = True) -> DataFrame:
    """One row per ``keys``: the greatest (or least) by ``order``, then by the other columns."""
    order = [c for c in order if c not in keys]
    rest = [c for c in df.columns if c not in order and c not in keys]
    packed = F.struct(*[F.col(c) for c in order + rest])
    agg = F.max(packed) if greatest else F.min(packed)
    return df.groupBy(*keys).agg(agg.alias("_pick")).select(*keys, "_pick.*").select(*df.columns)
