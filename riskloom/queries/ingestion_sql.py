"""DuckDB reference SQL for the ingestion queries."""

from riskloom.functions.cells import MISSING_MARKS
from riskloom.queries.inputs_sql import (
    CLEANED_FEEDS,
    pack_columns_sql,
    clip_negative_debt_sql,
)
from riskloom.queries.shapes import NAMED_COLUMNS
from riskloom.schemas import FEED_SCHEMAS, PRIMARY_KEYS

_CSV_FIELD_PATTERN = '(?:"(?:[^"]|"")*"|[^",][^,]*|)'
_DECIMAL_PATTERN = r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *"

_FEED_ROWS = ", ".join(
    f"('{feed}', '{PRIMARY_KEYS[feed]}', {list(schema)})"
    for feed, schema in FEED_SCHEMAS.items()
)
_FEEDS = f"(VALUES {_FEED_ROWS}) AS feeds(feed, id_name, declared)"

_LATEST_RUNS = """(
    SELECT feed, strftime(run_date, '%Y-%m') AS dt, max(run_date) AS run_date FROM landing_lines GROUP BY 1, 2)"""

_PARSED_FIELDS = f"""CASE WHEN regexp_full_match(line_text, '{_CSV_FIELD_PATTERN}(?:,{_CSV_FIELD_PATTERN})*') THEN list_transform(
    regexp_extract_all(line_text || ',', '({_CSV_FIELD_PATTERN}),', 1),
    lambda field: CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE field END) END"""

_HEADERS = f"""(
    SELECT file_id, feed, run_date, list_transform({_PARSED_FIELDS}, lambda name: lower(trim(name, ' '))) AS names
    FROM landing_lines WHERE line_no = 0)"""


def _safe_cast_sql(expr: str, sql_type: str) -> str:
    if sql_type == "string":
        return f"CASE WHEN {expr} NOT IN {MISSING_MARKS} THEN {expr} END"
    type_checks = {
        "double": f"isfinite(try_cast({expr} AS DOUBLE))",
        "bigint": f"try_cast({expr} AS DECIMAL(38, 18)) % 1 = 0",
    }
    cast_expr = f"try_cast({expr} AS {sql_type})"
    return f"CASE WHEN regexp_full_match({expr}, '{_DECIMAL_PATTERN}') AND {type_checks[sql_type]} THEN {cast_expr} END"


_VALIDATED_LINES = f"""(
    SELECT *, CASE
        WHEN names IS NULL OR len(list_distinct(names)) < len(names) THEN 'bad_header'
        WHEN fields IS NULL OR len(fields) != len(names) THEN 'bad_shape'
        WHEN {_safe_cast_sql("fields[list_position(names, id_name)]", "bigint")} IS NULL THEN 'no_id' END AS reason
    FROM (SELECT *, {_PARSED_FIELDS} AS fields FROM landing_lines WHERE line_no != 0 AND line_text != '')
    JOIN {_FEEDS} USING (feed) LEFT JOIN {_HEADERS} USING (file_id, feed, run_date))"""


def landed_records(feed: str) -> str:
    """Return SQL for the valid, typed records from a feed's latest run in each month."""
    column_exprs = (
        _safe_cast_sql(f"fields[list_position(names, '{name}')]", sql_type)
        + f" AS {name}"
        for name, sql_type in FEED_SCHEMAS[feed].items()
    )
    return f"""(SELECT file_id, line_no, dt, {", ".join(column_exprs)}
        FROM {_VALIDATED_LINES} JOIN {_LATEST_RUNS} USING (feed, run_date) WHERE feed = '{feed}' AND reason IS NULL)"""


def _format_name_list_sql(names_expr: str) -> str:
    return f"coalesce(array_to_string(list_sort(list_distinct({names_expr})), ','), '')"


INGEST_LANDING_DROPS = f"""
    SELECT feed, dt, run_date, count(DISTINCT file_id) AS n_files,
        count(*) FILTER (line_no != 0 AND line_text != '') AS n_records,
        coalesce(sum(length(line_text)) FILTER (line_no != 0), 0)::BIGINT AS n_chars
    FROM landing_lines JOIN {_LATEST_RUNS} USING (feed, run_date) GROUP BY ALL"""

READ_APPLICATION_DROPS = pack_columns_sql(
    landed_records("applications"), ["file_id", "line_no", "dt", *NAMED_COLUMNS]
)

QUARANTINE_DROP_LINES = f"""
    SELECT file_id, line_no, feed, run_date, reason, line_text FROM {_VALIDATED_LINES} WHERE reason NOTNULL"""

DROP_HEADER_CHANGES = f"""
    SELECT file_id, feed, run_date, len(names)::INT AS n_fields,
        {_format_name_list_sql("list_filter(declared, lambda name: name NOT IN names)")} AS missing_names,
        {_format_name_list_sql("list_filter(names, lambda name: name NOT IN declared)")} AS extra_names,
        {_format_name_list_sql("list_filter(names, lambda name, place: list_position(names, name) != place)")} AS repeated_names,
        places != list_sort(places) AS reordered
    FROM (
        SELECT *, [list_position(names, name) FOR name IN declared IF name IN names] AS places
        FROM {_HEADERS} JOIN {_FEEDS} USING (feed))"""

_MERGED_CREDITS = f"""(
    SELECT * EXCLUDE (file_id, line_no)
    FROM (FROM {CLEANED_FEEDS["bureau_credits"]} UNION ALL BY NAME FROM {landed_records("bureau_credits")})
    QUALIFY row_number() OVER (PARTITION BY sk_id_bureau ORDER BY dt DESC, file_id DESC NULLS LAST, line_no DESC) = 1
)"""

UPSERT_BUREAU_DROPS = f"SELECT * FROM {clip_negative_debt_sql(_MERGED_CREDITS)}"
