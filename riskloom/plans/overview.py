"""Base table overview: data quality checks for modelling and history feature statistics."""

from functools import partial

from pyspark.sql import DataFrame

from riskloom.functions import sql
from riskloom.operators import association, frames, history, records
from riskloom.operators.frames import summarize
from riskloom.operators.ordering import rank_top_n
from riskloom.operators.preprocessing import UNSEEN_CATEGORY_CODE
from riskloom.plans import gold, reports
from riskloom.plans.gold import BaseTable
from riskloom.schemas import CLIENT_ID, TARGET
from riskloom.sources.lake import Lake

COLUMN_BLOCKS = ("id", "target", "ratio", "bureau", "previous", "application")
KEY_HISTORY_FEATURES = (
    "bureau_debt_credit_ratio",
    "bureau_active_count",
    "prev_refused_rate",
    "prev_approval_rate",
)
RECORD_COUNT_COLUMNS = {
    "bureau_credits": "bureau_credit_count",
    "previous_applications": "prev_app_count",
}


def get_column_block(column: str) -> str:
    """Return the block in ``COLUMN_BLOCKS`` that a base table column belongs to."""
    if column in (CLIENT_ID, TARGET):
        return "id" if column == CLIENT_ID else "target"
    if column in history.RATIOS:
        return "ratio"
    return {"bureau": "bureau", "prev": "previous"}.get(
        column.partition("_")[0], "application"
    )


def history_coverage(enriched: DataFrame) -> DataFrame:
    """Compute the share of labelled applicants with history in each source."""
    map_entries = ", ".join(
        f"'{feed}', count_if({count_column} > 0)"
        for feed, count_column in RECORD_COUNT_COLUMNS.items()
    )
    totals_df = summarize(
        records.filter_labelled(enriched),
        [],
        n_applicants="count(*)",
        covered=f"map({map_entries})",
    )
    return totals_df.selectExpr(
        "n_applicants", "explode(covered) AS (source_table, with_history)"
    ).selectExpr(
        "source_table",
        "n_applicants",
        "with_history",
        "n_applicants - with_history AS without_history",
        "try_divide(with_history, n_applicants) AS coverage",
    )


def history_target_correlation(enriched: DataFrame, top: int = 15) -> DataFrame:
    """Return the top history features by absolute correlation with the target."""
    correlations_df = association.target_correlations(
        records.filter_labelled(enriched), history.HISTORY_FEATURES
    )
    return rank_top_n(
        correlations_df,
        "abs(correlation) DESC NULLS LAST, feature",
        "strength_rank",
        top,
    )


def history_means_by_target(enriched: DataFrame) -> DataFrame:
    """Compute the mean of each key history feature by target class."""
    return association.means_by_target(
        records.filter_labelled(enriched), KEY_HISTORY_FEATURES
    )


def block_summary(base_table: BaseTable) -> DataFrame:
    """Count rows, columns, non-numeric columns, nulls and unseen category values per column block."""
    base_df = base_table.rows.drop("split")
    numeric_columns = set(frames.numeric_columns(base_df))
    encoded_columns = numeric_columns.intersection(
        feature.name for feature in base_table.preprocessing.features if feature.is_text
    )

    def count_cells_expr(condition: str, columns: list[str]) -> str:
        flags_expr = sql.array(
            (f"{sql.quoted(name)} {condition}" for name in columns), "boolean"
        )
        return f"coalesce(sum(size(array_remove({flags_expr}, false))), 0)"

    def block_stats_expr(block: str) -> str:
        columns = [name for name in base_df.columns if get_column_block(name) == block]
        null_count_expr = count_cells_expr("IS NULL", columns)
        unseen_count_expr = count_cells_expr(
            f"<=> {UNSEEN_CATEGORY_CODE}",
            [name for name in columns if name in encoded_columns],
        )
        return f"""struct(
            '{block}' AS block, count(*) AS n_rows, {len(columns)}L AS n_columns,
            {len(set(columns) - numeric_columns)}L AS non_numeric_columns, {null_count_expr} AS null_cells, {unseen_count_expr} AS unseen_cells)"""

    return summarize(
        base_df, [], blocks=f"array({', '.join(map(block_stats_expr, COLUMN_BLOCKS))})"
    ).selectExpr("inline(blocks)")


def build_overview_report(lake: Lake) -> dict[str, DataFrame]:
    """Publish the overview report for the stored base table and return its tables by name."""
    base_table = gold.read(lake)
    builders = {"block_summary": partial(block_summary, base_table)}
    if set(history.HISTORY_FEATURES) <= set(base_table.rows.columns):
        builders |= {
            "history_coverage": partial(history_coverage, base_table.rows),
            "history_target_correlation": partial(
                history_target_correlation, base_table.rows
            ),
            "history_means_by_target": partial(
                history_means_by_target, base_table.rows
            ),
        }
    return reports.publish_tables(lake, "base_table_overview", builders)
