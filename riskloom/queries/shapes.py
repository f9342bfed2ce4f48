"""Pack the columns of very wide query results into arrays. Stored tables are always flat."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from riskloom.functions import sql
from riskloom.operators.cleaning import DAY_COLUMNS
from riskloom.schemas import APPLICATION_SCHEMA, CLIENT_ID, EXTERNAL_SCORES, TARGET

_AMOUNT_COLUMNS = ("amt_income_total", "amt_credit", "amt_annuity", "amt_goods_price")
_MAIN_NUMERIC_COLUMNS = {
    CLIENT_ID,
    TARGET,
    *_AMOUNT_COLUMNS,
    *DAY_COLUMNS,
    "days_last_phone_change",
    *EXTERNAL_SCORES,
}

# Application columns that stay top-level: all string columns and the main numeric columns.
NAMED_COLUMNS = tuple(
    name
    for name, sql_type in APPLICATION_SCHEMA.items()
    if sql_type == "string" or name in _MAIN_NUMERIC_COLUMNS
)


def get_remaining_columns(named_columns: Sequence[str], *sql_types: str) -> list[str]:
    """Return the application columns of the given types that are not in ``named_columns``."""
    return [
        name
        for name, sql_type in APPLICATION_SCHEMA.items()
        if sql_type in sql_types and name not in named_columns
    ]


def select_with_arrays(
    df: DataFrame,
    named_columns: Sequence[str],
    array_specs: Mapping[str, tuple[Sequence[str], str]],
) -> DataFrame:
    """Select ``named_columns``, then one array per (columns, element type) spec. Missing columns become null."""
    existing_columns = set(df.columns)

    def column_or_null(name: str, sql_type: str) -> str:
        return name if name in existing_columns else f"CAST(NULL AS {sql_type})"

    def array_sql(names: Sequence[str], sql_type: str) -> str:
        return sql.array((column_or_null(name, sql_type) for name in names), sql_type)

    return df.selectExpr(
        *(f"{column_or_null(name, 'double')} AS {name}" for name in named_columns),
        *(f"{array_sql(*spec)} AS {name}" for name, spec in array_specs.items()),
    )


def pack_columns(df: DataFrame, named_columns: Sequence[str]) -> DataFrame:
    """Select ``named_columns`` and pack the remaining application columns into one array per type."""
    array_specs = {
        f"other_{sql_type}s": (get_remaining_columns(named_columns, sql_type), sql_type)
        for sql_type in ("bigint", "double", "string")
    }
    return select_with_arrays(
        df, named_columns, {name: spec for name, spec in array_specs.items() if spec[0]}
    )
