"""I/O helpers for Parquet input tables with declared schemas and for user-supplied files."""

from collections import Counter

from pyspark.sql import DataFrame, SparkSession

from riskloom import schemas
from riskloom.errors import UnusableInput
from riskloom.functions import cells, sql
from riskloom.sources import storage


def get_table_path(data_dir: str, table_name: str) -> str:
    """Return the path of an input table in ``data_dir``."""
    return f"{data_dir}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table with its declared schema. Columns missing from the files are null."""
    path = get_table_path(data_dir, table_name)
    storage.require_paths(spark, path)
    return spark.read.schema(schemas.to_ddl(schemas.TABLE_SCHEMAS[table_name])).parquet(
        path
    )


def normalize_column_names(df: DataFrame) -> DataFrame:
    """Trim and lowercase column names, raising ``UnusableInput`` if the results contain duplicates."""
    names = [name.strip().lower() for name in df.columns]
    duplicates = sorted(name for name, count in Counter(names).items() if count > 1)
    if duplicates:
        raise UnusableInput(
            f"columns differ only in case or padding: {', '.join(duplicates)}"
        )
    return df if names == df.columns else df.toDF(*names)


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet table with its stored schema and normalize the column names."""
    storage.require_paths(spark, path)
    return normalize_column_names(spark.read.parquet(path))


def read_csv(spark: SparkSession, path: str, schema: schemas.Columns) -> DataFrame:
    """Read CSV files with a common header and cast them to ``schema``. Undeclared columns remain strings.

    A malformed line or mismatched header fails the read. Use ``riskloom.plans.bronze`` instead for
    deliveries that must be split into valid and rejected records.
    """
    storage.require_paths(spark, path)
    df = spark.read.csv(
        path, header=True, escape='"', enforceSchema=False, mode="FAILFAST"
    )
    df = normalize_column_names(df)

    def cast_sql(name: str) -> str:
        sql_type = schema.get(name, "string")
        return f"try_cast({cells.typed(sql.quoted(name), sql_type)} AS {sql_type}) AS {sql.quoted(name)}"

    return df.selectExpr(*map(cast_sql, df.columns))


def write_csv(df: DataFrame, path: str) -> None:
    """Write a DataFrame to a new directory of UTF-8 CSV files compatible with ``read_csv``."""
    df.write.csv(
        path,
        header=True,
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )
