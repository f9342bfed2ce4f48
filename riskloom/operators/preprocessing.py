"""Feature selection, imputation and encoding, fitted on training data and applied to any applications."""

import uuid
from collections.abc import Collection, Iterable, Sequence
from dataclasses import asdict, dataclass, field, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions import numbers, sql
from riskloom.operators import frames, ordering, records
from riskloom.operators.frames import with_columns, summarize
from riskloom.operators.history import HISTORY_FEATURES
from riskloom.operators.joins import look_up
from riskloom.schemas import CLIENT_ID, EXTERNAL_SCORES, TARGET
from riskloom.session import run_concurrently
from riskloom.sources import storage
from riskloom.sources.scratch import materialize
from riskloom.wording import DISPLAY_NAMES

MAX_NULL_SHARE = 0.5
UNSEEN_CATEGORY_CODE = -1

# Categories within these limits are inlined as literals in the query plan; larger sets use a lookup table.
MAX_INLINE_CATEGORIES = 512
MAX_INLINE_CATEGORY_BYTES = 2**18


@dataclass(frozen=True)
class Feature:
    """Imputation and encoding settings for one model input.

    ``neutral`` replaces missing values: the numeric fill value, or the code of ``fill_text``.
    A categorical feature without ``categories`` is encoded through the code table.
    """

    name: str
    neutral: float | None
    is_text: bool = False
    fill_text: str | None = None
    categories: Sequence[str] | None = None
    caption: str = ""

    @property
    def is_looked_up(self) -> bool:
        """Whether the feature uses the code table because its category set is too large to inline."""
        return self.is_text and self.categories is None

    @property
    def code_column(self) -> str:
        """The name of the column that holds the code joined from the code table."""
        return f"{self.name}:code"

    def given(self, columns: Collection[str]) -> str:
        """Return SQL for the raw value, which is null if the feature is not in ``columns`` or not finite."""
        if self.name not in columns:
            return "NULL"
        column = sql.quoted(self.name)
        return (
            f"string({column})"
            if self.is_text
            else numbers.finite_or_null(f"double({column})")
        )

    def model_input(self, columns: Collection[str]) -> str:
        """Return SQL for the imputed numeric value or the code of the imputed category."""
        fill_value = (
            f"{int(self.neutral)}L" if self.is_text else sql.double(self.neutral)
        )
        raw_value = self.given(columns)
        if self.name not in columns:
            return fill_value
        if self.is_looked_up:
            return f"IF({raw_value} IS NULL, {fill_value}, coalesce({sql.quoted(self.code_column)}, {UNSEEN_CATEGORY_CODE}))"
        if self.is_text:
            return f"coalesce(array_position({sql.string_array(self.categories)}, {raw_value}) - 1, {fill_value})"
        return f"coalesce({raw_value}, {fill_value})"


@dataclass(frozen=True)
class Preprocessing:
    """Fitted preprocessing state: selected features in model order, dropped columns and a unique fit ID."""

    features: Sequence[Feature]
    dropped: Sequence[str] = ()
    code_table: DataFrame | None = None
    fit_id: str = field(default_factory=lambda: uuid.uuid4().hex)

    @property
    def names(self) -> list[str]:
        """The names of the features, in model order."""
        return [feature.name for feature in self.features]

    def _with_codes(self, df: DataFrame, id_cols: Sequence[str]) -> DataFrame:
        encoded = df
        for feature in self.features:
            if feature.is_looked_up and feature.name in df.columns:
                codes = self.code_table.filter(
                    f"feature = {sql.text(feature.name)}"
                ).select("category", "code")
                codes = codes.toDF(feature.name, feature.code_column)
                encoded = look_up(encoded, codes, feature.name, id_cols, asking=df)
        return encoded

    def as_columns(self, df: DataFrame, id_cols: Sequence[str]) -> DataFrame:
        """Return ``id_cols`` followed by one numeric column per feature."""
        columns = set(df.columns)
        exprs = (
            f"{feature.model_input(columns)} AS {sql.quoted(feature.name)}"
            for feature in self.features
        )
        return self._with_codes(df, id_cols).selectExpr(*id_cols, *exprs)

    def _inputs(self, columns: Collection[str]) -> str:
        return input_array_sql(
            feature.model_input(columns) for feature in self.features
        )

    def with_inputs(
        self, df: DataFrame, id_cols: Sequence[str], output_col: str
    ) -> DataFrame:
        """Add the model input array as ``output_col`` to rows identified by ``id_cols``."""
        inputs = f"{self._inputs(set(df.columns))} AS {output_col}"
        code_cols = [
            feature.code_column for feature in self.features if feature.is_looked_up
        ]
        return self._with_codes(df, id_cols).selectExpr("*", inputs).drop(*code_cols)

    def as_arrays(
        self, df: DataFrame, id_cols: Sequence[str], mark_fills: bool = False
    ) -> DataFrame:
        """Return ``id_cols``, the ``inputs`` array and, if ``mark_fills`` is set, the ``was_filled`` mask."""
        columns = set(df.columns)
        arrays = [f"{self._inputs(columns)} AS inputs"]
        if mark_fills:
            null_mask = sql.wide_array(
                (f"{feature.given(columns)} IS NULL" for feature in self.features),
                "boolean",
            )
            arrays.append(f"{null_mask} AS was_filled")
        return self._with_codes(df, id_cols).selectExpr(*id_cols, *arrays)

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the JSON metadata and the code table, if any, to a new directory."""
        if self.code_table is not None:
            self.code_table.write.parquet(f"{path}/category_codes")
        metadata = {
            "fit_id": self.fit_id,
            "dropped": list(self.dropped),
            "features": list(map(asdict, self.features)),
        }
        storage.write_json(spark, f"{path}/preprocessing.json", metadata)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Preprocessing":
        """Load the preprocessing state written by ``save``."""
        storage.require_paths(spark, f"{path}/preprocessing.json")
        metadata = storage.read_json(spark, f"{path}/preprocessing.json")
        features = [Feature(**entry) for entry in metadata["features"]]
        has_code_table = any(feature.is_looked_up for feature in features)
        code_table = (
            spark.read.parquet(f"{path}/category_codes") if has_code_table else None
        )
        return cls(features, metadata["dropped"], code_table, metadata["fit_id"])


def input_array_sql(exprs: Iterable[str]) -> str:
    """Return SQL for the model input array. A feature with no training values, and so no fill value, defaults to 0."""
    return sql.wide_array((f"coalesce(double({expr}), 0D)" for expr in exprs), "double")


def get_feature_columns(df: DataFrame) -> list[str]:
    """Return all column names except the client ID, target, split and ingestion metadata."""
    return [
        name
        for name in records.drop_ingestion_metadata(df).columns
        if name not in (CLIENT_ID, TARGET, "split")
    ]


def get_categorical_columns(df: DataFrame) -> list[str]:
    """Return the non-numeric feature columns."""
    numeric_cols = set(frames.numeric_columns(df))
    return [name for name in get_feature_columns(df) if name not in numeric_cols]


def _is_sparse_sql(n_nulls: str, n_rows: str) -> str:
    """Return a SQL predicate for too many nulls. External scores are exempt because they are highly predictive."""
    return f"({n_nulls} > {MAX_NULL_SHARE} * ({n_rows}) AND feature NOT IN ({sql.string_literals(EXTERNAL_SCORES)}))"


def compute_sparsity(null_counts: DataFrame) -> DataFrame:
    """Compute each feature's null fraction and whether it is dropped, from the training null counts."""
    return null_counts.selectExpr(
        "feature",
        "n_rows AS train_rows",
        "n_nulls",
        "try_divide(n_nulls, n_rows) AS null_share",
        f"{_is_sparse_sql('n_nulls', 'n_rows')} AS dropped",
    )


def _fit_numeric_features(train_df: DataFrame, columns: Sequence[str]) -> list[Feature]:
    counts = ordering.cumulative_counts(
        frames.value_counts(train_df, columns, "double"), ["feature"], near=[0.5]
    )
    is_sparse = _is_sparse_sql("max(n_nulls_total)", "max(n_total + n_nulls_total)")
    summary = summarize(
        counts, ["feature"], median=ordering.quantile(0.5), sparse=is_sparse
    )
    return [
        Feature(row.feature, row.median)
        for row in summary.filter("NOT sparse").collect()
    ]


def _fit_categorical_features(
    train_df: DataFrame, columns: Sequence[str], inline_limit: int
) -> tuple[list[Feature], DataFrame | None]:
    counts = materialize(frames.value_counts(train_df, columns, "string"))
    summary = summarize(
        counts,
        ["feature"],
        mode="min(IF(value IS NULL, NULL, struct(-n, value))).value",
        sparse=_is_sparse_sql("sum(IF(value IS NULL, n, 0))", "sum(n)"),
        large=f"count(value) > {inline_limit} OR sum(octet_length(value)) > {MAX_INLINE_CATEGORY_BYTES}",
    )
    selected = summary.filter("NOT sparse").collect()
    inline_modes = {row.feature: row.mode for row in selected if not row.large}
    lookup_modes = {row.feature: row.mode for row in selected if row.large}

    def get_categories(names: Collection[str]) -> DataFrame:
        filtered = counts.filter(
            f"value IS NOT NULL AND array_contains({sql.string_array(names)}, feature)"
        )
        return filtered.selectExpr("feature", "value AS category")

    inline_categories = sorted(get_categories(inline_modes).collect())
    features = [
        build_categorical_feature(
            name, mode, [c for feature, c in inline_categories if feature == name]
        )
        for name, mode in inline_modes.items()
    ]
    if not lookup_modes:
        return features, None

    numbered = ordering.with_row_number(
        get_categories(lookup_modes), ["feature"], ["category"], "code"
    )
    code_table = materialize(with_columns(numbered, code="bigint(code - 1)"))
    is_mode = " OR ".join(
        f"feature = {sql.text(name)} AND category = {sql.text(mode)}"
        for name, mode in lookup_modes.items()
    )
    features += [
        Feature(name, float(code), True, mode)
        for name, mode, code in code_table.filter(is_mode).collect()
    ]
    return features, code_table


def build_categorical_feature(
    name: str, fill_text: str | None, categories: Sequence[str], caption: str = ""
) -> Feature:
    """Build a categorical feature that encodes each value as its index in ``categories``."""
    fill_code = (
        categories.index(fill_text) if fill_text in categories else UNSEEN_CATEGORY_CODE
    )
    return Feature(name, float(fill_code), True, fill_text, categories, caption)


def fit(
    train_df: DataFrame, inline_limit: int = MAX_INLINE_CATEGORIES
) -> Preprocessing:
    """Select features and learn their exact medians or modes and their category codes.

    History features are imputed with 0, meaning "no history", instead of the median.
    """
    columns = get_feature_columns(train_df)
    categorical_cols = get_categorical_columns(train_df)
    numeric_cols = [
        name
        for name in columns
        if name not in categorical_cols and name not in HISTORY_FEATURES
    ]
    fit_jobs = [
        partial(_fit_numeric_features, train_df, numeric_cols),
        partial(_fit_categorical_features, train_df, categorical_cols, inline_limit),
    ]
    numeric_features, (categorical_features, code_table) = run_concurrently(
        train_df.sparkSession, *fit_jobs
    )
    history_features = [Feature(name, 0.0) for name in HISTORY_FEATURES]
    selected = {
        feature.name: feature
        for feature in (*numeric_features, *categorical_features, *history_features)
    }
    return Preprocessing(
        features=[
            replace(selected[name], caption=DISPLAY_NAMES.get(name, ""))
            for name in columns
            if name in selected
        ],
        dropped=[name for name in columns if name not in selected],
        code_table=code_table,
    )


def count_categories_by_split(df: DataFrame, preprocessing: Preprocessing) -> DataFrame:
    """Return the code and the train and holdout row counts per feature and category, after imputation."""
    categoricals = [feature for feature in preprocessing.features if feature.is_text]
    names = [feature.name for feature in categoricals]
    imputed = with_columns(
        df,
        **{
            f.name: f"coalesce({f.given(names)}, {sql.text(f.fill_text)})"
            for f in categoricals
        },
    )
    counts = summarize(
        frames.melt(imputed, names, "string", ["split"]).withColumnRenamed(
            "value", "category"
        ),
        ["feature_no", "category"],
        train_rows="count_if(split = 'train')",
        holdout_rows="count_if(split = 'holdout')",
    )
    category_arrays = sql.array(
        (sql.string_array(feature.categories or ()) for feature in categoricals),
        "array<string>",
    )
    counts = frames.with_feature_names(
        with_columns(
            counts, code=f"array_position({category_arrays}[feature_no], category) - 1"
        ),
        names,
    )
    if preprocessing.code_table is not None:
        counts = counts.join(
            preprocessing.code_table.withColumnRenamed("code", "looked_up"),
            ["feature", "category"],
            "left",
        )
        counts = counts.withColumn("code", F.coalesce("looked_up", "code"))
    return counts.selectExpr(
        "feature", "category", "int(code) AS code", "train_rows", "holdout_rows"
    )
