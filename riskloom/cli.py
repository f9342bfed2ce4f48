"""Command-line interface: ``python -m riskloom --lake LOCATION COMMAND ...``."""

import argparse
import hashlib
import json
import logging
import os
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from riskloom.errors import MissingInput, UnusableInput
from riskloom.models import actions
from riskloom.models.explain import TOP_FACTORS
from riskloom.models.release import load_releases_from_tables
from riskloom.operators import history, performance, records
from riskloom.operators.metrics import THRESHOLD
from riskloom.plans import (
    bronze,
    calls,
    dictionary,
    evaluation,
    exploration,
    gold,
    monitoring,
    monthly,
    overview,
    releases,
    serving,
    silver,
    stage_log,
    training,
)
from riskloom.schemas import FEED_SCHEMAS, HISTORY_FEEDS
from riskloom.session import create_local_session
from riskloom.sources import tables
from riskloom.sources.lake import Lake
from riskloom.streaming import ingest as ingest_stream
from riskloom.streaming import runs
from riskloom.streaming import serving as serving_stream
from riskloom.streaming import silver as silver_stream

Options = argparse.Namespace


def _run_monthly(lake: Lake, options: Options) -> DataFrame | None:
    """Ingest and clean the landing files, build the base table and train the model."""
    monthly.run(
        lake,
        options.run_date,
        options.stages,
        not options.without_history,
        options.train_only_if_due,
    )
    return (
        monthly.summary(lake)
        if "train" in options.stages and not options.train_only_if_due
        else None
    )


def _show_stage_log(lake: Lake, options: Options) -> DataFrame:
    """Show the status of each stage of the recent monthly runs."""
    return stage_log.read(lake).orderBy(
        "run_no", "stage", "attempt", ascending=[False, True, True]
    )


def _register_bronze_table(lake: Lake, options: Options) -> None:
    """Register a Parquet table of historical deliveries in the Bronze layer."""
    bronze.adopt(lake, options.feed, options.location)


def _upsert_silver(lake: Lake, options: Options) -> None:
    """Upsert ingested months of a feed into its Silver table."""
    silver.upsert_months(lake, options.feed, options.months)


def _backfill_snapshots(lake: Lake, options: Options) -> None:
    """Backfill the missing monthly Silver snapshots of a feed."""
    silver.backfill(
        lake, options.feed, bronze.deliveries(lake, options.feed), options.redo
    )


def _write_exploration_report(lake: Lake, options: Options) -> DataFrame:
    """Write the exploration report and the data dictionary of the Silver tables."""
    dictionary.publish_silver_dictionary(
        lake, silver.read(lake), dictionary.read_glossary(lake.spark, options.glossary)
    )
    return exploration.build_exploration_report(lake)["headline_figures"]


def _write_overview_report(lake: Lake, options: Options) -> DataFrame:
    """Write the overview report and the data dictionary of the base table."""
    dictionary.publish_base_table_dictionary(
        lake, dictionary.read_glossary(lake.spark, options.glossary)
    )
    return overview.build_overview_report(lake)["block_summary"]


def _write_evaluation_report(lake: Lake, options: Options) -> DataFrame:
    """Evaluate the served release on the holdout set and write the report."""
    release = releases.served(lake)
    training_metrics = releases.served_metrics(lake)
    return evaluation.evaluate_on_holdout(
        lake, silver.read(lake), release, training_metrics
    )["separation"]


def _measure_uplift(lake: Lake, options: Options) -> None:
    """Measure the uplift from history features for each model type."""
    print(json.dumps(training.history_uplift(lake, gold.read(lake)), indent=2))


def _load_cohorts(lake: Lake) -> DataFrame:
    return performance.with_cohort(
        gold.build_enriched_applications(silver.read(lake)),
        bronze.deliveries(lake, "applications"),
    )


def _track_performance(lake: Lake, options: Options) -> DataFrame:
    """Evaluate the served model per cohort, retrain when it degrades and promote better challengers."""
    return training.follow_cohorts(lake, _load_cohorts(lake)).orderBy("cohort_dt")


def _run_challenger(lake: Lake, options: Options) -> None:
    """Train a challenger on earlier cohorts and compare it with the served model on the latest cohort."""
    comparison = training.challenge(lake, _load_cohorts(lake), releases.served(lake))
    if options.promote and comparison and comparison["promote"]:
        training.promote_challenger(lake)
    print(json.dumps(comparison, indent=2))


def _import_releases(lake: Lake, options: Options) -> None:
    """Import boosted-tree releases from feature and node tables, and serve the latest."""
    features, nodes = (
        tables.read_parquet(lake.spark, location)
        for location in (options.features, options.nodes)
    )
    for release in load_releases_from_tables(features, nodes):
        releases.publish(lake, release)


def _roll_back(lake: Lake, options: Options) -> None:
    """Roll back to the previous dated release."""
    print(f"serving the release of {releases.roll_back(lake)}")


def _score(lake: Lake, options: Options) -> DataFrame:
    """Score raw applications with the served release, and publish decisions, reasons or offers."""
    release = releases.served(lake)
    submissions = serving.read_submissions(lake.spark, options.location, options.limit)
    if options.with_history:
        features = history.history_features(*silver.read(lake, HISTORY_FEEDS).values())
        submissions = history.with_history(submissions, features, ["submission_id"])
    if options.output == "scores":
        result_df = release.decide(
            submissions, serving.SUBMISSION_KEYS, options.threshold
        )
    elif options.output == "offers":
        result_df = actions.compute_limit_offers(
            submissions, release, options.threshold
        )
    else:
        result_df = actions.explain_decisions(
            submissions, release, serving.SUBMISSION_KEYS, options.threshold
        )
    published_df = lake.table(f"serving/{options.output}").publish(result_df)
    if options.csv:
        tables.write_csv(published_df, options.csv)
    return published_df


def _explain_scores(lake: Lake, options: Options) -> DataFrame:
    """Publish the score and top contributing factors for each raw application."""
    settings = options.top_n, options.only_cols, options.threshold
    return serving.explain_location(
        lake, releases.served(lake), options.location, *settings
    )


def _set_cutoffs(lake: Lake, options: Options) -> DataFrame:
    """Find the most permissive approval threshold for each maximum default rate (in percent)."""
    labelled_df = records.filter_labelled(
        silver.read(lake, ["applications"])["applications"]
    )
    release = releases.served(lake)
    return serving.publish_risk_policy(
        lake, release.unseen(labelled_df), release, options.appetites
    )


def _route_applications(lake: Lake, options: Options) -> DataFrame:
    """Route raw applications to the review queue or the approval queue."""
    # Queues persist across batches, so ids generated for different input locations must not collide.
    first_id = (
        int.from_bytes(hashlib.sha256(options.location.encode()).digest()[:8]) >> 2
    )
    submissions = serving.read_submissions(
        lake.spark, options.location, first_id=first_id
    )
    return serving.summarize_queue_load(
        serving.route_submissions(
            lake, submissions, releases.served(lake), options.threshold
        )
    )


def _process_requests(lake: Lake, options: Options) -> DataFrame:
    """Validate and process a log of API requests, and add the predictions to the audit log."""
    release = releases.served(lake)
    validated_requests = calls.validate_and_store_requests(
        lake, tables.read_parquet(lake.spark, options.location)
    )
    calls.log_predictions(
        lake,
        validated_requests,
        calls.process_explanation_requests(lake, validated_requests, release),
        release,
    )
    return calls.process_scoring_requests(lake, validated_requests, release)


def _monitor(lake: Lake, options: Options) -> DataFrame:
    """Check incoming applications, evaluate the served release, and list all alerts."""
    return monitoring.watch(
        lake,
        serving.read_submissions(lake.spark, options.location),
        releases.served(lake),
    )


def _stream_landing_files(lake: Lake, options: Options) -> None:
    """Stream a feed's CSV files into a typed table as they arrive."""
    ingest_stream.ingest_feed(lake, options.feed, every=options.every)


def _stream_table(lake: Lake, options: Options) -> None:
    """Stream a directory of Parquet files and keep its downstream tables up to date."""
    stream_df = runs.read_stream(lake.spark, options.location, options.table)
    if options.table == "applications":
        silver_stream.clean_applications(lake, stream_df, options.every)
    elif options.table == "bureau_credits":
        silver_stream.update_bureau_features(lake, stream_df, options.every)
    elif options.table == "new_applications":
        serving_stream.score_applications(
            lake, stream_df, options.threshold, options.every
        )
    else:
        serving_stream.update_request_health(lake, stream_df, options.every)


_ARGUMENTS = {
    "feed": {"choices": FEED_SCHEMAS},
    "table": {
        "choices": (
            "applications",
            "bureau_credits",
            "new_applications",
            "api_requests",
        )
    },
    "location": {"help": "where the input is"},
    "features": {"help": "the Parquet table of the releases' features"},
    "nodes": {"help": "the Parquet table of the releases' tree nodes"},
    "appetites": {
        "nargs": "+",
        "type": int,
        "help": "tolerated percentages of defaults among the approved",
    },
    "--run-date": {
        "type": date.fromisoformat,
        "help": "YYYY-MM-DD; its month dates the outputs",
    },
    "--stages": {"nargs": "+", "choices": monthly.STAGES, "default": monthly.STAGES},
    "--without-history": {
        "action": "store_true",
        "help": "leave out the history features",
    },
    "--with-history": {
        "action": "store_true",
        "help": "look up each client's history in Silver",
    },
    "--train-only-if-due": {
        "action": "store_true",
        "help": "keep the served model unless monitoring says otherwise",
    },
    "--promote": {
        "action": "store_true",
        "help": "serve the new model if it is better",
    },
    "--months": {
        "nargs": "+",
        "metavar": "YYYY-MM",
        "help": "by default all ingested months",
    },
    "--redo": {
        "nargs": "+",
        "metavar": "YYYY-MM",
        "default": (),
        "help": "months to write again",
    },
    "--glossary": {"help": "the supplier's column notes, as Parquet or CSV"},
    "--threshold": {
        "type": float,
        "default": THRESHOLD,
        "help": "review from this probability upward",
    },
    "--limit": {"type": int, "help": "take only this many applications"},
    "--top-n": {
        "type": int,
        "default": TOP_FACTORS,
        "help": "how many factors to show",
    },
    "--only-cols": {
        "nargs": "+",
        "metavar": "COLUMN",
        "help": "show only these features",
    },
    "--output": {
        "choices": ("scores", "justifications", "offers"),
        "default": "scores",
    },
    "--csv": {"metavar": "FOLDER", "help": "also export the result to this new folder"},
    "--every": {
        "help": "an interval such as '1 minute'; without it, stop when all is processed"
    },
}

_COMMANDS = {
    "monthly": (
        _run_monthly,
        "--run-date",
        "--stages",
        "--without-history",
        "--train-only-if-due",
    ),
    "stage-log": (_show_stage_log,),
    "adopt": (_register_bronze_table, "feed", "location"),
    "merge": (_upsert_silver, "feed", "--months"),
    "backfill": (_backfill_snapshots, "feed", "--redo"),
    "explore": (_write_exploration_report, "--glossary"),
    "overview": (_write_overview_report, "--glossary"),
    "evaluate": (_write_evaluation_report,),
    "uplift": (_measure_uplift,),
    "challenge": (_run_challenger, "--promote"),
    "follow": (_track_performance,),
    "import-releases": (_import_releases, "features", "nodes"),
    "roll-back": (_roll_back,),
    "score": (
        _score,
        "location",
        "--threshold",
        "--limit",
        "--with-history",
        "--output",
        "--csv",
    ),
    "explain": (_explain_scores, "location", "--top-n", "--only-cols", "--threshold"),
    "set-cutoffs": (_set_cutoffs, "appetites"),
    "route": (_route_applications, "location", "--threshold"),
    "answer": (_process_requests, "location"),
    "monitor": (_monitor, "location"),
    "watch-landing": (_stream_landing_files, "feed", "--every"),
    "stream": (_stream_table, "table", "location", "--threshold", "--every"),
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="riskloom", description="Credit-risk jobs on Spark."
    )
    parser.add_argument(
        "--lake",
        required=True,
        help="the base location of the landing area and of all outputs",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (handler, *arguments) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(action=handler)
        for argument in arguments:
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one command. Defaults to the ``spark-submit`` session if launched that way, else a local session."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("riskloom").setLevel(logging.INFO)
    if spark is None:
        is_spark_submit = "PYSPARK_GATEWAY_PORT" in os.environ
        spark = (
            SparkSession.builder.getOrCreate()
            if is_spark_submit
            else create_local_session(os.cpu_count())
        )
    try:
        result = options.action(Lake(spark, options.lake), options)
    except (MissingInput, UnusableInput) as error:
        parser.exit(1, f"riskloom: {error}\n")
    if result is not None:
        result.show(truncate=False)
