"""Distinct-count estimates that stay exact for small groups and cheap for many groups.

A dense HyperLogLog sketch at 1% relative error holds about 13 KB per
group, which costs more than the values themselves when most groups are
small.  So the estimate runs in three aggregates over the same rows:

1. a coarse sketch (5% error, about 0.4 KB per group) with the row count
   classifies every group as small or large;
2. small groups (coarse estimate under ``EXACT_BELOW``) are counted exactly
   from their distinct values, at most a few hundred per group;
3. large groups get the precise sketch (1% error, so a 5% bound is more
   than six standard errors away).

Every aggregate merges partial results before its shuffle, so a hot group
costs no more than any other; the group lists used to route rows are one
row per group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Groups whose coarse estimate is below this are counted exactly.  A group
#: with fewer than 100 values cannot reach it (that would be a 20-sigma error).
EXACT_BELOW = 200
COARSE_RSD = 0.05
PRECISE_RSD = 0.01


def distinct_estimate(rows: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Per group: ``estimate`` (double) of distinct ``value`` and ``listings`` (rows)."""
    coarse = rows.groupBy(*keys).agg(
        F.approx_count_distinct(value, COARSE_RSD).alias("_coarse"), F.count(F.lit(1)).alias("listings")
    )
    small = coarse.filter(F.col("_coarse") < EXACT_BELOW).select(*keys)
    large = coarse.filter(F.col("_coarse") >= EXACT_BELOW).select(*keys)
    exact = (
        rows.join(small, [rows[k].eqNullSafe(small[k]) for k in keys], "left_semi")
        .select(*keys, value)
        .distinct()
        .groupBy(*keys).agg(F.count(F.col(value)).alias("_n"))
    )
    precise = (
        rows.join(large, [rows[k].eqNullSafe(large[k]) for k in keys], "left_semi")
        .groupBy(*keys).agg(F.approx_count_distinct(value, PRECISE_RSD).alias("_n"))
    )
    counts = exact.unionByName(precise)
    joined = coarse.join(counts, [coarse[k].eqNullSafe(counts[k]) for k in keys], "left").select(
        *[coarse[k] for k in keys], coarse["listings"], counts["_n"]
    )
    return joined.select(*keys, F.coalesce("_n", F.lit(0)).cast("double").alias("estimate"), "listings")
