"""Data dictionaries for the Silver tables and the base table, published as Parquet and Markdown."""

import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from riskloom import schemas
from riskloom.functions import sql
from riskloom.operators import frames, history, profile, records
from riskloom.operators.frames import with_columns, summarize
from riskloom.plans import gold, reports
from riskloom.plans.overview import get_column_block
from riskloom.plans.silver import SilverTables
from riskloom.schemas import CLIENT_ID, TARGET
from riskloom.sources import storage
from riskloom.sources.lake import Lake

MISSING_DESCRIPTION = "-"

# Display labels for the base table's column blocks, matching the terms the dictionary's readers use.
BLOCK_LABELS = {
    "id": "Chave/Alvo",
    "target": "Chave/Alvo",
    "ratio": "Razão (engenharia)",
    "bureau": "Histórico externo (bureau)",
    "previous": "Histórico interno (previous)",
    "application": "Application",
}

# Predicates that map glossary rows to a feed by the supplier's file name.
_GLOSSARY_FILE_FILTERS = {
    "applications": "startswith(file_name, 'application')",
    "bureau_credits": "file_name = 'bureau.csv'",
    "previous_applications": "file_name = 'previous_application.csv'",
}

_DERIVED_COLUMN_DESCRIPTIONS = {
    CLIENT_ID: "Identifies the client and the application.",
    TARGET: "The outcome: 1 if the client defaulted, 0 if they repaid.",
    **{
        name: f"The application's {numerator} divided by its {denominator}."
        for name, (numerator, denominator) in history.RATIOS.items()
    },
    "bureau_credit_count": "Number of credits at other lenders.",
    "bureau_active_count": "Number of outside credits that are still active.",
    "bureau_closed_count": "Number of outside credits that are closed.",
    "bureau_amt_credit_sum_total": "Total amount of the outside credits.",
    "bureau_amt_credit_sum_mean": "Mean amount of an outside credit.",
    "bureau_amt_debt_total": "Total debt left on the outside credits.",
    "bureau_day_overdue_max": "Most days that an outside credit is overdue.",
    "bureau_day_overdue_mean": "Mean days that an outside credit is overdue.",
    "bureau_amt_overdue_total": "Total amount overdue on the outside credits.",
    "bureau_days_credit_min": "Day on which the oldest outside credit was opened, counted from the application.",
    "bureau_days_credit_max": "Day on which the newest outside credit was opened, counted from the application.",
    "bureau_days_credit_mean": "Mean opening day of the outside credits, counted from the application.",
    "bureau_cnt_prolong_total": "Number of times that outside credits were prolonged.",
    "bureau_active_ratio": "Share of the outside credits that are still active.",
    "bureau_debt_credit_ratio": "Outside debt as a share of the outside credit amount.",
    "prev_app_count": "Number of earlier applications at this lender.",
    "prev_approved_count": "Number of earlier applications that were approved.",
    "prev_refused_count": "Number of earlier applications that were refused.",
    "prev_amt_credit_mean": "Mean amount granted on earlier applications.",
    "prev_amt_credit_total": "Total amount granted on earlier applications.",
    "prev_amt_application_mean": "Mean amount asked for in earlier applications.",
    "prev_credit_app_ratio_mean": "Mean, over earlier applications, of the amount granted per amount asked for.",
    "prev_amt_down_payment_mean": "Mean down payment of earlier applications.",
    "prev_days_decision_max": "Day of the latest earlier decision, counted from the application.",
    "prev_days_decision_min": "Day of the first earlier decision, counted from the application.",
    "prev_cnt_payment_mean": "Mean number of instalments of earlier applications.",
    "prev_approval_rate": "Share of earlier applications that were approved.",
    "prev_refused_rate": "Share of earlier applications that were refused.",
}

_MARKDOWN_COLUMNS = {
    "column_name": ("Column", "`{}`"),
    "block": ("Block", "{}"),
    "data_type": ("Type", "{}"),
    "null_pct": ("Nulls", "{:.1f}%"),
    "n_distinct": ("Distinct", "{:,}"),
    "min_value": ("Min", "{:.2f}"),
    "max_value": ("Max", "{:.2f}"),
    "description": ("Description", "{}"),
}

log = logging.getLogger(__name__)


def read_glossary(spark: SparkSession, location: str | None) -> DataFrame:
    """Read the supplier's column glossary: line_no, file_name, column_name and the decoded description.

    ``location`` is either a Parquet table or the supplier's ISO-8859-1 CSV file with the columns
    Table, Row and Description. If the glossary is missing, log a warning and return an empty DataFrame.
    """
    schema = schemas.TABLE_SCHEMAS["column_notes"]
    if location is None or not storage.exists(spark, location):
        log.warning(
            "the glossary %s is missing; columns will have no description", location
        )
        return frames.create_literal_df(
            spark, [], schemas.to_ddl({**schema, "description": "string"})
        )
    if location.lower().endswith(".csv"):
        glossary_df = spark.read.csv(
            location, header=True, encoding="ISO-8859-1", multiLine=True, escape='"'
        )
        return glossary_df.selectExpr(
            "monotonically_increasing_id()", "`Table`", "`Row`", "Description"
        ).toDF(*schema)
    glossary_df = spark.read.schema(schemas.to_ddl(schema)).parquet(location)
    return with_columns(glossary_df, description="decode(description, 'ISO-8859-1')")


def _with_descriptions(
    profiles_df: DataFrame, glossary_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Join each column's last glossary description. The broadcast lookup has at most one row per feed and column."""
    feed_cases = " ".join(
        f"WHEN {predicate} THEN '{name}'"
        for name, predicate in _GLOSSARY_FILE_FILTERS.items()
    )
    filtered_df = glossary_df.filter(
        f"column_name IN ({sql.string_literals(name.upper() for name in columns)})"
    )
    lookup_df = summarize(
        with_columns(
            filtered_df,
            source_table=f"CASE {feed_cases} END",
            feature="lower(column_name)",
        ),
        ["source_table", "feature"],
        note="max_by(description, line_no)",
    )
    clean_note_expr = r"regexp_replace(replace(note, '\n', ' '), r'(?U)^\s+|\s+\z', '')"
    joined_df = profiles_df.join(
        F.broadcast(lookup_df), ["source_table", "feature"], "left"
    )
    described_df = with_columns(
        joined_df,
        column_name="feature",
        description=f"coalesce({clean_note_expr}, '{MISSING_DESCRIPTION}')",
    )
    return described_df.drop("feature", "note")


def _render_markdown(entries: Sequence[Row], column_order: Sequence[str]) -> str:
    """Render a table's dimensions and a Markdown table with one row per column, in ``column_order``."""
    display_fields = {
        name: spec for name, spec in _MARKDOWN_COLUMNS.items() if name in entries[0]
    }
    entries_by_column = {entry.column_name: entry for entry in entries}

    def format_cell(entry: Row, name: str) -> str:
        value = (
            MISSING_DESCRIPTION
            if entry[name] is None
            else display_fields[name][1].format(entry[name])
        )
        return " ".join(value.replace("|", r"\|").split())

    rows = [
        [title for title, _ in display_fields.values()],
        ["---"] * len(display_fields),
    ]
    rows += [
        [format_cell(entries_by_column[column], name) for name in display_fields]
        for column in column_order
    ]
    n_text = sum(entry.data_type == "string" for entry in entries)
    size_summary = f"{entries[0].n_rows:,} rows and {len(entries)} columns: {len(entries) - n_text} numeric, {n_text} text."
    return size_summary + "\n\n" + "".join(f"| {' | '.join(row)} |\n" for row in rows)


def _publish(
    lake: Lake,
    report_name: str,
    entries_df: DataFrame,
    render: Callable[[list[Row]], str],
) -> DataFrame:
    """Write the dictionary entries, one per column, as Parquet and as rendered Markdown."""
    with reports.table(lake, report_name).publishing() as folder:
        entries_df.write.parquet(f"{folder}/columns")
        published_df = lake.spark.read.schema(entries_df.schema).parquet(
            f"{folder}/columns"
        )
        storage.write_text(
            lake.spark, f"{folder}/dictionary.md", render(published_df.collect())
        )
    return published_df


def publish_silver_dictionary(
    lake: Lake, silver_tables: SilverTables, glossary_df: DataFrame
) -> DataFrame:
    """Publish the Silver data dictionary and return it with one row per table and column."""
    tables = {
        feed: records.drop_ingestion_metadata(df) for feed, df in silver_tables.items()
    }
    profiles = {feed: profile.compute_exact_profile(df) for feed, df in tables.items()}
    columns = [name for df in tables.values() for name in df.columns]
    entries_df = _with_descriptions(
        frames.union_with_label(profiles, "source_table"), glossary_df, columns
    )

    def render(entries: list[Row]) -> str:
        sections = (
            f"## {feed}\n\n"
            + _render_markdown(
                [entry for entry in entries if entry.source_table == feed], df.columns
            )
            for feed, df in tables.items()
        )
        return (
            "# Data dictionary: Silver\n\nOne cleaned row per record of each feed.\n\n"
            + "\n".join(sections)
        )

    return _publish(lake, "silver_dictionary", entries_df, render)


def publish_base_table_dictionary(lake: Lake, glossary_df: DataFrame) -> DataFrame:
    """Publish the data dictionary for the stored base table and return it with one row per column."""
    base_df = gold.read(lake).rows.drop("split")
    columns = base_df.columns
    entries_df = _with_descriptions(
        with_columns(
            profile.compute_exact_profile(base_df), source_table="'applications'"
        ),
        glossary_df,
        columns,
    )
    position_expr = f"int(array_position({sql.string_array(columns)}, column_name))"
    entries_df = with_columns(
        entries_df.drop("source_table"),
        block=f"element_at({sql.string_array(BLOCK_LABELS[get_column_block(name)] for name in columns)}, {position_expr})",
        description=f"coalesce(element_at({sql.string_array(map(_DERIVED_COLUMN_DESCRIPTIONS.get, columns))}, {position_expr}), description)",
    )

    def render(entries: list[Row]) -> str:
        intro = "One row per labelled application. Text is coded; -1 is a category that training never saw."
        return f"# Data dictionary: base table\n\n{intro}\n\n{_render_markdown(entries, columns)}"

    return _publish(lake, "base_table_dictionary", entries_df, render)
