"""Feature engineering queries from Silver to the base table: history features, splits and fitted preprocessing."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.operators import frames, history, preprocessing, profile, sampling
from riskloom.operators.history import HISTORY_FEATURES, RATIOS
from riskloom.operators.preprocessing import Preprocessing
from riskloom.plans import gold
from riskloom.queries import inputs, shapes
from riskloom.schemas import CLIENT_ID, EXTERNAL_SCORES, HISTORY_FEEDS, TARGET
from riskloom.sources.lake import Lake
from riskloom.sources.scratch import materialize

SAMPLE_SIZES = {"permutation": 5000, "shap": 500}

ENRICHED_NAMED_COLUMNS = (
    CLIENT_ID,
    TARGET,
    "amt_income_total",
    "amt_credit",
    "amt_annuity",
    *HISTORY_FEATURES,
    *RATIOS,
)
BASE_TABLE_NAMED_COLUMNS = (
    CLIENT_ID,
    TARGET,
    "split",
    *EXTERNAL_SCORES,
    *HISTORY_FEATURES,
    *RATIOS,
)


def bureau_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate each client's bureau credits into 15 features."""
    return history.bureau_features(
        inputs.load_cleaned_feed(spark, sf_dir, "bureau_credits")
    )


def previous_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate each client's previous applications into 13 features."""
    return history.previous_features(
        inputs.load_cleaned_feed(spark, sf_dir, "previous_applications")
    )


def history_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the 28 history features for every client present in either history source."""
    return history.history_features(
        *inputs.load_cleaned_sources(spark, sf_dir, HISTORY_FEEDS).values()
    )


def enriched_applications(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Enrich each cleaned application with its history features and three financial ratios."""
    return shapes.pack_columns(
        gold.build_enriched_applications(inputs.load_cleaned_sources(spark, sf_dir)),
        ENRICHED_NAMED_COLUMNS,
    )


def holdout_split(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each labelled client to 'train' or 'holdout' using a stratified split."""
    return sampling.with_split(
        materialize(
            inputs.load_labelled_applications(spark, sf_dir).select(CLIENT_ID, TARGET)
        )
    )


def search_sample_folds(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag the training clients in the hyperparameter search sample and assign their cross-validation folds."""
    folds_df = sampling.with_folds(
        sampling.filter_training_rows(holdout_split(spark, sf_dir))
    )
    return folds_df.selectExpr(
        CLIENT_ID, TARGET, "fold IS NOT NULL AS in_sample", "fold"
    )


def importance_sample(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Draw reproducible uniform holdout samples for permutation importance and SHAP, which are expensive per row."""
    holdout_df = sampling.holdout_rows(holdout_split(spark, sf_dir))
    samples = {
        name: sampling.sample_uniform(holdout_df, size, name)
        for name, size in SAMPLE_SIZES.items()
    }
    samples_df = frames.union_with_label(samples, "sample_name")
    return samples_df.selectExpr(
        "sample_name",
        "draw_no",
        CLIENT_ID,
        TARGET,
        f"{holdout_df.count()}L AS holdout_rows",
    )


def target_balance(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the target class distribution and balanced class weights."""
    return sampling.class_balance(inputs.load_latest_applications(spark, sf_dir))


def _load_training_applications(spark: SparkSession, sf_dir: str) -> DataFrame:
    return sampling.filter_training_rows(
        sampling.with_split(inputs.load_cleaned_feed(spark, sf_dir, "applications"))
    ).drop("split")


def sparse_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each feature's null rate in the training set and whether it is dropped as too sparse."""
    history_dfs = inputs.load_cleaned_sources(spark, sf_dir, HISTORY_FEEDS).values()
    training_df = history.enrich_applications(
        _load_training_applications(spark, sf_dir), *history_dfs
    )
    return preprocessing.compute_sparsity(
        profile.null_counts(training_df.drop(CLIENT_ID, TARGET))
    )


def _round_trip_preprocessing(
    spark: SparkSession, preprocessor: Preprocessing
) -> Preprocessing:
    with Lake.scratch(spark).table("gold/preprocessing").publishing() as folder:
        preprocessor.save(spark, folder)
    return Preprocessing.load(spark, folder)


def fill_values(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each retained feature's imputation value, saved and reloaded as it would be for scoring."""
    preprocessor = preprocessing.fit(
        sampling.filter_training_rows(
            gold.build_split_dataset(inputs.load_cleaned_sources(spark, sf_dir))
        )
    )
    imputation_rows = (
        (
            (feature.name, "text", None, feature.fill_text, feature.neutral)
            if feature.is_text
            else (
                feature.name,
                "history" if feature.name in HISTORY_FEATURES else "number",
                feature.neutral,
                None,
                feature.neutral,
            )
        )
        for feature in _round_trip_preprocessing(spark, preprocessor).features
    )
    schema = "feature string, kind string, fill_number double, fill_text string, neutral_value double"
    return frames.create_literal_df(spark, imputation_rows, schema)


def category_codes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each category's code, saved and reloaded as it would be for scoring, and its row count per split."""
    labelled_df = inputs.load_labelled_applications(spark, sf_dir)
    split_df = sampling.with_split(
        materialize(
            labelled_df.select(
                CLIENT_ID, TARGET, *preprocessing.get_categorical_columns(labelled_df)
            )
        )
    )
    preprocessor = preprocessing.fit(sampling.filter_training_rows(split_df))
    return preprocessing.count_categories_by_split(
        split_df, _round_trip_preprocessing(spark, preprocessor)
    )


def approx_fill_medians(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute approximate training medians of all numeric application features without shuffling their values."""
    training_df = history.with_ratios(_load_training_applications(spark, sf_dir)).drop(
        CLIENT_ID, TARGET
    )
    return profile.compute_approx_medians(
        training_df, frames.numeric_columns(training_df)
    )


def build_abt(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the analytical base table, with one row of numeric features per labelled application."""
    array_specs = {
        "other_codes": (
            shapes.get_remaining_columns(BASE_TABLE_NAMED_COLUMNS, "string"),
            "bigint",
        ),
        "other_doubles": (
            shapes.get_remaining_columns(BASE_TABLE_NAMED_COLUMNS, "bigint", "double"),
            "double",
        ),
    }
    return shapes.select_with_arrays(
        gold.build(inputs.create_lake_with_silver(spark, sf_dir)).rows,
        BASE_TABLE_NAMED_COLUMNS,
        array_specs,
    )
