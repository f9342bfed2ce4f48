"""Exploratory data analysis (EDA) tables for the Silver layer."""

from functools import partial

from pyspark.sql import DataFrame

from riskloom.operators import (
    association,
    distributions,
    frames,
    profile,
    records,
    sampling,
)
from riskloom.operators.frames import summarize
from riskloom.operators.ordering import rank_top_n
from riskloom.plans import reports, silver
from riskloom.plans.silver import SilverTables
from riskloom.schemas import CLIENT_ID, EXTERNAL_SCORES, HISTORY_FEEDS, TARGET
from riskloom.sources.lake import Lake

# Columns covered by the exploration report.
AMOUNT_COLUMNS = ("amt_income_total", "amt_credit", "amt_annuity")
MAIN_NUMERIC_COLUMNS = (
    *EXTERNAL_SCORES,
    "age_years",
    "days_employed",
    *AMOUNT_COLUMNS,
    "amt_goods_price",
)
DEMOGRAPHIC_COLUMNS = (
    "code_gender",
    "name_education_type",
    "name_family_status",
    "name_income_type",
)
MAIN_CATEGORICAL_COLUMNS = (
    *DEMOGRAPHIC_COLUMNS,
    "name_contract_type",
    "flag_own_car",
    "flag_own_realty",
)
STATUS_COLUMNS = {
    "bureau_credits": "credit_active",
    "previous_applications": "name_contract_status",
}


def _get_labelled_with_age(applications: DataFrame) -> DataFrame:
    return distributions.with_age(records.filter_labelled(applications))


def null_ranking(applications: DataFrame, top: int = 20) -> DataFrame:
    """Return the columns with the most nulls, flagging those that are more than 50% null."""
    null_counts_df = profile.null_counts(
        records.drop_ingestion_metadata(applications)
    ).filter("n_nulls > 0")
    return rank_top_n(
        null_counts_df, "n_nulls DESC, feature", "null_rank", top
    ).selectExpr(
        "feature AS column_name",
        "null_rank",
        "n_nulls",
        "100D * n_nulls / n_rows AS null_pct",
        "2 * n_nulls > n_rows AS over_limit",
    )


def default_rate_by_age(applications: DataFrame) -> DataFrame:
    """Compute the default rate for each ten-year age band."""
    rates_df = distributions.default_rate_by_band(
        _get_labelled_with_age(applications), "age_years", distributions.AGE_EDGES
    )
    return rates_df.withColumnRenamed("band", "age_band")


def default_rate_by_category(applications: DataFrame) -> DataFrame:
    """Rank the categories of the demographic columns by default rate."""
    return distributions.default_rate_by_category(
        records.filter_labelled(applications), DEMOGRAPHIC_COLUMNS
    )


def density_by_target(applications: DataFrame) -> DataFrame:
    """Estimate the densities of age and the external scores for each target class."""
    return distributions.estimate_densities(
        _get_labelled_with_age(applications), ("age_years", *EXTERNAL_SCORES)
    )


def amount_box_stats(applications: DataFrame) -> DataFrame:
    """Compute box plot statistics for income, credit and annuity amounts by target class."""
    return distributions.box_stats(
        records.filter_labelled(applications), AMOUNT_COLUMNS
    )


def correlation_matrix(applications: DataFrame) -> DataFrame:
    """Compute the correlation matrix of the target and the main numeric columns."""
    return association.correlation_matrix(
        distributions.with_age(applications), (TARGET, *MAIN_NUMERIC_COLUMNS)
    )


def eta_squared_ranking(applications: DataFrame) -> DataFrame:
    """Rank the main numeric columns by eta squared, the share of variance explained by the target."""
    eta_squared_df = association.eta_squared(
        _get_labelled_with_age(applications), MAIN_NUMERIC_COLUMNS
    )
    return rank_top_n(eta_squared_df, "eta_squared DESC, feature", "strength_rank")


def cramers_v_ranking(applications: DataFrame) -> DataFrame:
    """Rank the main categorical columns by their association with the target (Cramer's V)."""
    cramers_v_df = association.cramers_v(
        records.filter_labelled(applications), MAIN_CATEGORICAL_COLUMNS
    )
    return rank_top_n(cramers_v_df, "cramers_v DESC, feature", "strength_rank")


def _count_clients_by_record_count(silver_tables: SilverTables) -> DataFrame:
    client_ids_df = frames.union_with_label(
        {feed: silver_tables[feed].select(CLIENT_ID) for feed in HISTORY_FEEDS},
        "source_table",
    )
    return distributions.clients_by_record_count(client_ids_df, "source_table")


def records_per_client(silver_tables: SilverTables) -> DataFrame:
    """Compute summary statistics for the number of records per client in each history source."""
    return distributions.record_count_summary(
        _count_clients_by_record_count(silver_tables), "source_table", HISTORY_FEEDS
    )


def records_per_client_histogram(silver_tables: SilverTables) -> DataFrame:
    """Build a histogram of records per client for each history source."""
    return distributions.record_count_histogram(
        _count_clients_by_record_count(silver_tables), "source_table"
    )


def history_status_shares(silver_tables: SilverTables) -> DataFrame:
    """Compute the share of records by status in each history source."""
    statuses_by_feed = {
        feed: silver_tables[feed].selectExpr(f"{column} AS status")
        for feed, column in STATUS_COLUMNS.items()
    }
    shares_df = distributions.value_shares(
        frames.union_with_label(statuses_by_feed, "source_table"),
        "source_table",
        "status",
    )
    return shares_df.withColumnRenamed("value_rank", "status_rank")


def _compute_table_stats(df: DataFrame) -> DataFrame:
    """Return two partial rows for the caller to merge: column statistics and client statistics."""
    n_numeric = len(frames.numeric_columns(df))
    column_stats_df = summarize(
        profile.null_counts(df),
        [],
        n_rows="max(n_rows)",
        n_columns="count(*)",
        numeric_columns=f"{n_numeric}L",
        text_columns=f"count(*) - {n_numeric}",
        n_clients="bigint(NULL)",
        columns_with_nulls="count_if(n_nulls > 0)",
        columns_mostly_null="count_if(2 * n_nulls > n_rows)",
    )
    default_rate_expr = (
        f"avg(IF({TARGET} IN (0, 1), {TARGET}, NULL))"
        if TARGET in df.columns
        else "double(NULL)"
    )
    return frames.union(
        [
            column_stats_df,
            summarize(
                df,
                [],
                n_clients=f"count(DISTINCT {CLIENT_ID})",
                default_rate=default_rate_expr,
            ),
        ]
    )


def headline_figures(silver_tables: SilverTables) -> DataFrame:
    """Summarize each Silver table: dimensions, column types, distinct clients, null statistics and default rate."""
    stats_by_feed = {
        feed: _compute_table_stats(records.drop_ingestion_metadata(df))
        for feed, df in silver_tables.items()
    }
    partial_stats_df = frames.union_with_label(stats_by_feed, "source_table")
    return summarize(
        partial_stats_df,
        ["source_table"],
        **{name: f"max({name})" for name in partial_stats_df.columns[1:]},
    )


def build_exploration_report(lake: Lake) -> dict[str, DataFrame]:
    """Publish the exploration report from the latest Silver tables and return its tables by name."""
    silver_tables = silver.read(lake)
    applications = silver_tables["applications"]
    builders = {
        "headline_figures": partial(headline_figures, silver_tables),
        "records_per_client": partial(records_per_client, silver_tables),
        "records_per_client_histogram": partial(
            records_per_client_histogram, silver_tables
        ),
        "history_status_shares": partial(history_status_shares, silver_tables),
        "density_by_target": partial(density_by_target, applications),
        "amount_box_stats": partial(amount_box_stats, applications),
        "default_rate_by_category": partial(default_rate_by_category, applications),
        "default_rate_by_age": partial(default_rate_by_age, applications),
        "correlation_matrix": partial(correlation_matrix, applications),
        "eta_squared_ranking": partial(eta_squared_ranking, applications),
        "cramers_v_ranking": partial(cramers_v_ranking, applications),
        "null_ranking": partial(null_ranking, applications),
        "target_balance": partial(sampling.class_balance, applications),
    }
    return reports.publish_tables(lake, "exploration", builders)
