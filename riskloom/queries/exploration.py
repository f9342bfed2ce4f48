"""Exploratory analysis and profiling queries for the Silver tables and the base table."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.operators import frames, profile, records
from riskloom.plans import dictionary, exploration, gold, overview, silver
from riskloom.queries import inputs
from riskloom.schemas import FEED_SCHEMAS, HISTORY_FEEDS
from riskloom.sources.tables import read_table, get_table_path

_DICTIONARY_COLUMNS = (
    "null_pct",
    "n_distinct",
    "min_value",
    "max_value",
    "description",
)


def exploration_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the full exploration report for the Silver layer and return its summary metrics."""
    return exploration.build_exploration_report(
        inputs.create_lake_with_silver(spark, sf_dir)
    )["headline_figures"]


def abt_overview(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the base table's overview report and return data quality metrics per column block."""
    return overview.build_overview_report(
        inputs.create_lake_with_base_table(spark, sf_dir)
    )["block_summary"]


def silver_data_dictionary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the type, null percentage, distinct count, range and description of every Silver column."""
    glossary = dictionary.read_glossary(spark, get_table_path(sf_dir, "column_notes"))
    lake = inputs.create_lake_with_silver(spark, sf_dir)
    dictionary_df = dictionary.publish_silver_dictionary(
        lake, silver.read(lake), glossary
    )
    return dictionary_df.select(
        "source_table", "column_name", "data_type", "n_rows", *_DICTIONARY_COLUMNS
    )


def abt_data_dictionary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the block, null percentage, distinct count, range and description of every base table column."""
    glossary = dictionary.read_glossary(spark, get_table_path(sf_dir, "column_notes"))
    dictionary_df = dictionary.publish_base_table_dictionary(
        inputs.create_lake_with_base_table(spark, sf_dir), glossary
    )
    return dictionary_df.select("column_name", "block", *_DICTIONARY_COLUMNS)


def approx_column_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the null count, range and approximate distinct count of every raw feed column."""
    profiles = {
        feed: profile.compute_approx_profile(
            records.drop_ingestion_metadata(read_table(spark, sf_dir, feed))
        )
        for feed in FEED_SCHEMAS
    }
    return frames.union_with_label(profiles, "source_table").selectExpr(
        "source_table",
        "feature AS column_name",
        "n_rows",
        "n_nulls",
        "min_value",
        "max_value",
        "approx_distinct",
    )


def null_ranking(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the 20 columns with the most nulls in the cleaned applications."""
    return exploration.null_ranking(
        inputs.load_cleaned_feed(spark, sf_dir, "applications")
    )


def default_rate_by_age(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute default rates by ten-year age band."""
    return exploration.default_rate_by_age(
        inputs.load_latest_applications(spark, sf_dir)
    )


def default_rate_by_category(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank the categories of four demographic features by default rate."""
    return exploration.default_rate_by_category(
        inputs.load_latest_applications(spark, sf_dir)
    )


def density_by_target(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the densities of age and the external scores by target class."""
    return exploration.density_by_target(inputs.load_latest_applications(spark, sf_dir))


def amount_box_stats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute box plot statistics for income, credit and instalment amounts by target class."""
    return exploration.amount_box_stats(inputs.load_latest_applications(spark, sf_dir))


def correlation_matrix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute pairwise correlations among the target and nine numeric features."""
    return exploration.correlation_matrix(
        inputs.load_cleaned_feed(spark, sf_dir, "applications")
    )


def eta_squared_ranking(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank nine numeric features by eta squared, the share of their variance explained by the target."""
    return exploration.eta_squared_ranking(
        inputs.load_cleaned_feed(spark, sf_dir, "applications")
    )


def cramers_v_ranking(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank seven categorical features by their association with the target (Cramer's V)."""
    return exploration.cramers_v_ranking(inputs.load_latest_applications(spark, sf_dir))


def records_per_client(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the median and maximum number of records per client in each history source."""
    return exploration.records_per_client(
        inputs.load_cleaned_sources(spark, sf_dir, HISTORY_FEEDS)
    )


def records_per_client_histogram(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build a 20-bin histogram of records per client for each history source."""
    return exploration.records_per_client_histogram(
        inputs.load_cleaned_sources(spark, sf_dir, HISTORY_FEEDS)
    )


def history_status_shares(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the status distribution of bureau credits and previous applications."""
    return exploration.history_status_shares(
        inputs.load_cleaned_sources(spark, sf_dir, HISTORY_FEEDS)
    )


def history_coverage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the share of labelled applicants with records in each history source."""
    return overview.history_coverage(
        gold.build_enriched_applications(inputs.load_cleaned_sources(spark, sf_dir))
    )


def history_target_correlation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top 15 history features by absolute correlation with the target."""
    return overview.history_target_correlation(
        gold.build_enriched_applications(inputs.load_cleaned_sources(spark, sf_dir))
    )


def history_means_by_target(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the means of four history features by target class."""
    return overview.history_means_by_target(
        gold.build_enriched_applications(inputs.load_cleaned_sources(spark, sf_dir))
    )
