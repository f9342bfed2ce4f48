"""Validate the JSON bodies of logged scoring requests and convert them to applications."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from riskloom.functions import numbers, sql
from riskloom.operators.frames import (
    with_columns,
    with_expensive_columns,
    repartition_if_small,
    summarize,
)
from riskloom.schemas import CLIENT_ID, EXTERNAL_SCORES

MAX_TOP_N = 20

# Allowed values for the two categorical request fields.
ALLOWED_VALUES = {
    "gender": ("M", "F"),
    "education": (
        "Secondary / secondary special",
        "Higher education",
        "Incomplete higher",
        "Lower secondary",
        "Academic degree",
    ),
}

# Maps each request field, except applicant_id, to its application column.
FORM_COLUMNS = {
    "gender": "code_gender",
    "age_years": "days_birth",
    "total_income": "amt_income_total",
    "credit_amount": "amt_credit",
    "annuity_amount": "amt_annuity",
    "goods_price": "amt_goods_price",
    "years_employed": "days_employed",
    "education": "name_education_type",
    **{name: name for name in EXTERNAL_SCORES},
}

_FIELDS = ("applicant_id", *FORM_COLUMNS)
_YEAR_FIELDS = ("age_years", "years_employed")
_ITEM_SCHEMA = f"STRUCT<{', '.join(f'{name}: STRING' for name in _FIELDS)}>"
_NEXT_JSON_NUMBER_PATTERN = (
    r"""\G((?:"(?:[^"\\]++|\\.)*+"|[^"\d-]++)*+)([\d-][\d.eE+-]*+)"""
)
_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
)


def deduplicate_requests(request_log: DataFrame) -> DataFrame:
    """Deduplicate the log by ``request_id``. Duplicates are partially aggregated before the shuffle."""
    return repartition_if_small(request_log.dropDuplicates(["request_id"]))


def _with_parsed_items(requests: DataFrame) -> DataFrame:
    """Add ``items`` (known fields as strings) and ``objects`` (all fields), both null for a malformed body.

    Spark's JSON parser stops after the first value, so the body is wrapped in an array with a trailing
    sentinel, which is the second element only if the body is exactly one value. The parser also
    rounds numbers to doubles, so they are quoted for ``items`` to preserve their original text.
    """
    sentinel = "string(xxhash64(body))"
    body_array = "IF(endpoint = 'batch', body, concat('[', body, ']'))"
    wrapped_body = f"""concat('[', {body_array}, ',[{{"seal":"', {sentinel}, '"}}]]')"""
    quoted_body = (
        f"""regexp_replace({body_array}, r'{_NEXT_JSON_NUMBER_PATTERN}', '$1"$2"')"""
    )
    parsed = with_expensive_columns(
        requests,
        objects=f"from_json({wrapped_body}, 'ARRAY<ARRAY<MAP<STRING, STRING>>>', {_STRICT_JSON_OPTIONS})",
        items=f"from_json({quoted_body}, 'ARRAY<{_ITEM_SCHEMA}>', {_STRICT_JSON_OPTIONS})",
    )
    well_formed = f"""array_size(objects) = 2
        AND try_element_at(get(objects[1], 0), 'seal') = {sentinel}
        AND forall(objects[0], item -> item IS NOT NULL)
        AND (endpoint = 'batch' OR array_size(objects[0]) = 1)"""
    return with_columns(
        parsed,
        objects=f"IF({well_formed}, objects[0], NULL)",
        items=f"IF({well_formed}, items, NULL)",
    )


def _build_validation_rules() -> dict[str, str]:
    """Map each error code to the SQL condition that triggers it. A null condition counts as passing."""

    def any_item_sql(conditions) -> str:
        return f"exists(items, item -> {' OR '.join(conditions)})"

    decimal_fields = [
        f"item.{name}" for name in FORM_COLUMNS if name not in ALLOWED_VALUES
    ]
    is_integer_id = numbers.is_integral_string("item.applicant_id")
    invalid_top_n = f"endpoint = 'explain' AND top_n NOT BETWEEN 1 AND {MAX_TOP_N}"
    scores = [f"item.{name}" for name in EXTERNAL_SCORES]
    return {
        "bad_body": "items IS NULL",
        "bad_choice": any_item_sql(
            f"item.{name} NOT IN ({sql.string_literals(values)})"
            for name, values in ALLOWED_VALUES.items()
        ),
        "bad_number": any_item_sql(
            f"NOT {check}"
            for check in (is_integer_id, *map(numbers.spells_decimal, decimal_fields))
        ),
        "bad_parameter": f"threshold NOT BETWEEN 0 AND 1 OR ({invalid_top_n})",
        "out_of_range": any_item_sql(
            f"{numbers.spells_decimal(score)} AND try_cast({score} AS DOUBLE) NOT BETWEEN 0 AND 1"
            for score in scores
        ),
        "unknown_field": f"exists(objects, item -> exists(map_keys(item), name -> name NOT IN ({sql.string_literals(_FIELDS)})))",
    }


def validate(requests: DataFrame) -> DataFrame:
    """Add ``items``, ``errors`` (sorted, comma-separated error codes), ``is_valid`` and ``n_items``."""
    error_codes = ", ".join(
        f"IF({condition}, '{code}', NULL)"
        for code, condition in sorted(_build_validation_rules().items())
    )
    validated = with_expensive_columns(
        _with_parsed_items(requests), errors=f"concat_ws(',', {error_codes})"
    ).drop("objects")
    return with_columns(validated, is_valid="errors = ''", n_items="array_size(items)")


def to_applications(
    validated: DataFrame, rounding_mode: str = "rint", keep: Sequence[str] = ()
) -> DataFrame:
    """Explode valid requests into one raw application per item, with the request ID, parameters and ``keep`` columns.

    Years are converted to days using ``rounding_mode``: 'rint' rounds half to even like the service, and
    'trunc' truncates toward zero like the application form. Numbers that overflow their type become null.
    """
    rounding_fn = {"rint": "rint", "trunc": ""}[rounding_mode]

    def build_field_expr(name: str) -> str:
        if name in ALLOWED_VALUES:
            return f"item.{name}"
        number = numbers.finite_or_null(f"try_cast(item.{name} AS DOUBLE)")
        return (
            f"try_cast(-{rounding_fn}({number} * 365) AS BIGINT)"
            if name in _YEAR_FIELDS
            else number
        )

    valid_df = with_columns(
        validated.filter("is_valid"),
        has_ids="exists(items, item -> item.applicant_id IS NOT NULL)",
    )
    items = valid_df.selectExpr("*", "posexplode(items) AS (item_no, item)")
    return items.selectExpr(
        "request_id",
        "item_no",
        "threshold",
        "top_n",
        *keep,
        f"IF(has_ids, {numbers.to_bigint('item.applicant_id')}, item_no) AS {CLIENT_ID}",
        *(
            f"{build_field_expr(name)} AS {column}"
            for name, column in FORM_COLUMNS.items()
        ),
    )


def compute_request_counts(validated: DataFrame) -> DataFrame:
    """Return each request's contribution to the counts for its day and endpoint."""
    return validated.selectExpr(
        "request_id",
        "to_date(received_at) AS received_day",
        "endpoint",
        "1L AS n_requests",
        "IF(is_valid, 0L, 1L) AS n_invalid",
        "IF(is_valid, n_items, 0L) AS n_items",
    )


def add_up(counts: DataFrame, *key: str) -> DataFrame:
    """Sum the output of ``compute_request_counts``, or previously aggregated counts, by key."""
    return summarize(
        counts,
        key,
        n_requests="sum(n_requests)",
        n_invalid="sum(n_invalid)",
        n_items="sum(n_items)",
    )
