"""Join helpers that keep partitions balanced when join keys are skewed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

NUM_SALT_BUCKETS = 1024

_ALL_PARTITIONS = 2**31 - 1


def look_up(
    df: DataFrame,
    lookup_df: DataFrame,
    join_key: str,
    spread_by: Sequence[str],
    asking: DataFrame | None = None,
) -> DataFrame:
    """Left-join ``lookup_df`` (one row per key) to ``df``, using salting to handle skewed or null keys.

    The salt is a hash of the ``spread_by`` columns. Each lookup row is replicated only to the salt buckets
    that contain its key, so rare keys add no overhead and neither side has to fit in memory. ``asking``
    is an optional DataFrame with the same key and ``spread_by`` values as ``df`` that is cheaper to compute.
    """
    salt = F.pmod(F.xxhash64(*spread_by), F.lit(NUM_SALT_BUCKETS)).alias("salt")
    salted_keys_df = (
        (df if asking is None else asking).select(join_key, salt).distinct()
    )
    return (
        df.select("*", salt)
        .join(salted_keys_df.join(lookup_df, join_key), [join_key, "salt"], "left")
        .drop("salt")
    )


def join_skewed_aggregate(
    df: DataFrame,
    aggregate_df: DataFrame,
    join_keys: str | list[str],
    how: str = "inner",
) -> DataFrame:
    """Join an aggregate back to its source rows on potentially skewed keys.

    Adaptive query execution splits a skewed partition only if both sides come directly from a shuffle.
    An aggregate that is already partitioned by the join keys prevents this, so a no-op coalesce
    hides that partitioning from the planner.
    """
    return df.join(aggregate_df.coalesce(_ALL_PARTITIONS), join_keys, how)
