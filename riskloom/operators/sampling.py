"""Deterministic splits and samples, based on a hash of the client ID and independent of row order."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions import sql
from riskloom.operators import records
from riskloom.operators.frames import with_columns, require_columns, summarize
from riskloom.schemas import CLIENT_ID, TARGET

SEED = 42
HOLDOUT_PERCENT = 20
SEARCH_PERCENT = 30
FOLDS = 5

_BUCKET_DIGITS = 4


def digest(seed: int | str) -> str:
    """Return SQL for a seeded hash of the client ID, used as a pseudo-random sort key."""
    return f"md5(concat({sql.text(f'{seed}:')}, {CLIENT_ID}))"


def ceil_percent_sql(count: str, percent: int) -> str:
    """Return SQL for the given percentage of ``count``, rounded up to an integer."""
    return f"(({count}) * {percent} + 99) DIV 100"


def _stratified_segment_sql(
    df: DataFrame, seed: int | str, boundaries: Sequence[str]
) -> str:
    """Return SQL for a client's 0-based segment within its class, or null beyond the last boundary.

    Each class is ordered by digest; ``boundaries`` gives each segment's last rank as SQL in terms of the
    class size ``n``. No full sort is needed: digests are uniform, so prefix counts locate which of the 65,536
    buckets contains a boundary, and only that bucket is ranked. The boundary clients, one per class and
    segment, are inlined as literals, so assigning the segments needs no shuffle or join.
    """
    hashed = df.selectExpr(TARGET, CLIENT_ID, f"{digest(seed)} AS digest")
    hashed = with_columns(hashed, bucket=f"left(digest, {_BUCKET_DIGITS})")
    boundary_buckets = (
        summarize(hashed, [TARGET, "bucket"], size="count(*)")
        .selectExpr(
            "*",
            f"sum(size) OVER (PARTITION BY {TARGET} ORDER BY bucket) - size AS before",
            f"sum(size) OVER (PARTITION BY {TARGET}) AS n",
        )
        .selectExpr(
            "*", f"posexplode(array({', '.join(boundaries)})) AS (segment, last_place)"
        )
        .filter("last_place > before AND last_place <= before + size")
    )
    rank = f"before + row_number() OVER (PARTITION BY {TARGET}, segment ORDER BY digest, {CLIENT_ID})"
    boundary_clients = (
        with_columns(
            hashed.join(F.broadcast(boundary_buckets), [TARGET, "bucket"]), place=rank
        )
        .filter("place = last_place")
        .select("segment", TARGET, "digest", CLIENT_ID)
    )
    cases = [
        f"WHEN {TARGET} = {target} AND ({digest(seed)}, bigint({CLIENT_ID})) <= ('{max_digest}', {client_id}L) THEN {segment}"
        for segment, target, max_digest, client_id in sorted(boundary_clients.collect())
    ]
    return f"CASE {' '.join(cases)} END" if cases else "CAST(NULL AS INT)"


def split_rule(
    applications: DataFrame, percent: int = HOLDOUT_PERCENT, seed: int = SEED
) -> str:
    """Return SQL that assigns ``percent`` of each class (rounded up) to 'holdout' and the rest to 'train'."""
    require_columns(applications, CLIENT_ID, TARGET)
    segment = _stratified_segment_sql(
        records.filter_labelled(applications), seed, [ceil_percent_sql("n", percent)]
    )
    return f"IF({segment} IS NULL, 'train', 'holdout')"


def with_split(
    applications: DataFrame, percent: int = HOLDOUT_PERCENT, seed: int = SEED
) -> DataFrame:
    """Return the labelled applications with a stratified ``split`` column. Expects one row per client."""
    split_expr = split_rule(applications, percent, seed)
    return with_columns(records.filter_labelled(applications), split=split_expr)


def filter_training_rows(df: DataFrame) -> DataFrame:
    """Return the training split, the only rows that may be used for fitting."""
    return df.filter("split = 'train'")


def holdout_rows(df: DataFrame) -> DataFrame:
    """Return the holdout split, which is reserved for the final evaluation."""
    return df.filter("split = 'holdout'")


def with_folds(
    train_df: DataFrame,
    percent: int = SEARCH_PERCENT,
    n_folds: int = FOLDS,
    seed: int = SEED,
) -> DataFrame:
    """Add ``fold`` by splitting ``percent`` of each class evenly across the folds. Other rows get null."""
    sample_size = ceil_percent_sql("n", percent)
    boundaries = [
        f"(({sample_size}) * {fold + 1} + {n_folds - 1}) DIV {n_folds}"
        for fold in range(n_folds)
    ]
    return with_columns(
        train_df, fold=_stratified_segment_sql(train_df, f"{seed}:search", boundaries)
    )


def sample_uniform(
    df: DataFrame, size: int, sample_name: str, seed: int = SEED
) -> DataFrame:
    """Draw a uniform sample without replacement, numbered by ``draw_no``. Each task keeps at most ``size`` rows."""
    sampled = (
        with_columns(df, digest=digest(f"{seed}:{sample_name}"))
        .orderBy("digest", CLIENT_ID)
        .limit(size)
    )
    return with_columns(
        sampled, draw_no=f"row_number() OVER (ORDER BY digest, {CLIENT_ID})"
    ).drop("digest")


def class_balance(applications: DataFrame, percent: int = HOLDOUT_PERCENT) -> DataFrame:
    """Compute each class's row count, share, training row count and balanced class weight."""
    class_counts = summarize(
        records.filter_labelled(applications), [TARGET], n_rows="count(*)"
    )
    return with_columns(
        class_counts, train_rows=f"n_rows - {ceil_percent_sql('n_rows', percent)}"
    ).selectExpr(
        TARGET,
        "n_rows",
        "n_rows / sum(n_rows) OVER () AS share",
        "train_rows",
        "try_divide(sum(train_rows) OVER (), count_if(train_rows > 0) OVER () * train_rows) AS class_weight",
    )
