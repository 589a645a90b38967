"""Credit early warning on Spark. The stages hand over through folders, so each can run alone."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame

from earlywarn.features.cashflow import build_cashflow
from earlywarn.features.refresh import InstallmentProfiles
from earlywarn.features.routing import SENSITIVE_FEATURES
from earlywarn.features.store import (
    build_features,
    read_feature_store,
    write_feature_store,
)
from earlywarn.models.bundle import (
    ModelBundle,
    build_production_bundle,
    get_current_release_path,
    load_bundle,
)
from earlywarn.models.migration import MONTHS_BACK
from earlywarn.models.report import build_report
from earlywarn.models.review import evaluate_release
from earlywarn.models.serving import serve
from earlywarn.models.settings import MEASURES, Boosting, read_settings
from earlywarn.models.training import train_models
from earlywarn.models.tuning import CANDIDATES, tune_experts
from earlywarn.operators.cleaning import nullify_non_finite
from earlywarn.plans.catalog import JOBS
from earlywarn.plans.inputs import Saved
from earlywarn.session import build_session
from earlywarn.sources.credit_csv import FREE_TEXT_TABLES, load_csv_tables
from earlywarn.sources.quality import audit_columns
from earlywarn.sources.schemas import DATASET, OPTIONAL_COLUMNS, TEST, TRAIN
from earlywarn.sources.storage import write_table
from earlywarn.sources.tables import Tables, filter_dataset
from earlywarn.streaming import runner
from earlywarn.streaming.applications import ApplicationScorer, read_delivery_stream
from earlywarn.streaming.backtest import CANDIDATE_THRESHOLDS, backtest_rules
from earlywarn.streaming.feed import LINES_PER_CHUNK, STATE_UPDATE_INTERVAL, FeedMonitor
from earlywarn.streaming.inbox import AlertInbox

MAX_DISPLAY_ROWS = 20
JOB_OPTIONS = (
    "store_folder",
    "model_folder",
    "checkpoint_folder",
    "tree_limit",
    "months_back",
)
TRAINING_OPTIONS = {
    **dict.fromkeys(
        ("max_depth", "most_leaves", "smallest_leaf", "tree_limit", "patience", "seed"),
        {"type": int},
    ),
    **dict.fromkeys(
        ("learning_rate", "row_share", "feature_share", "l1", "l2"), {"type": float}
    ),
    "stop_on": {"choices": (*MEASURES, *MEASURES.values())},
}


def load_csv(args: argparse.Namespace) -> None:
    """Convert the seven CSV inputs to Parquet tables and audit their columns."""
    multiline = () if args.single_line else FREE_TEXT_TABLES
    loaded = load_csv_tables(
        build_session(), args.csv_folder, args.data_folder, multiline, args.allow_absent
    )
    _show(write_table(audit_columns(loaded), f"{args.data_folder}/column_audit"))


def features(args: argparse.Namespace) -> None:
    """Build the feature store from the input tables."""
    tables = Tables(build_session(), args.data_folder)
    built = build_features(tables, fit_on=TRAIN if args.frozen else None)
    write_feature_store(built, args.store_folder)
    _show(built.groupBy(DATASET).count())


def refresh(args: argparse.Namespace) -> None:
    """Update stored installment features with a Parquet delivery of payments, numbered from 1."""
    spark = build_session()
    profiles = InstallmentProfiles(spark, args.profile_folder)
    profiles.apply(nullify_non_finite(spark.read.parquet(args.payments)), args.delivery)
    _show(profiles.read().groupBy("last_delivery").count())


def train(args: argparse.Namespace) -> None:
    """Cross-validate and blend both experts, and save models, importances and predictions."""
    spark = build_session()
    exclude = SENSITIVE_FEATURES if args.exclude_sensitive else ()
    per_expert = read_settings(spark, args.settings) if args.settings else None
    settings = {
        name: getattr(args, name)
        for name in TRAINING_OPTIONS
        if getattr(args, name) is not None
    }
    train_models(
        spark, args.store_folder, args.model_folder, exclude, per_expert, **settings
    )
    for name in ("fold_aucs", "tier_counts", "defaulter_capture"):
        _show(
            spark.read.parquet(
                f"{get_current_release_path(spark, args.model_folder)}/{name}"
            )
        )


def tune(args: argparse.Namespace) -> None:
    """Compare settings of both experts on held-out applicants, and save the best for train --settings."""
    spark = build_session()
    candidates = (
        read_settings(spark, args.candidates) if args.candidates else CANDIDATES
    )
    comparison = tune_experts(spark, args.store_folder, candidates, args.output_folder)
    _show(comparison.drop("trees").orderBy("expert", "candidate"))


def report(args: argparse.Namespace) -> None:
    """Turn a training run's saved files into report tables."""
    spark = build_session()
    build_report(spark, args.model_folder, args.output_folder)
    _show(spark.read.parquet(f"{args.output_folder}/aucs"))
    _show(
        spark.read.parquet(f"{args.output_folder}/top_features").orderBy(
            "expert", "importance_rank"
        )
    )


def review(args: argparse.Namespace) -> None:
    """Review a saved release on a feature store; the labelled Parquet applications name the segments."""
    spark = build_session()
    applications = spark.read.parquet(args.applications)
    tiers = evaluate_release(
        spark, args.store_folder, args.model_folder, applications, args.output_folder
    )
    _show(tiers.orderBy("model", "mean_score"))


def score(args: argparse.Namespace) -> None:
    """Answer a Parquet table of requests, which has a customer_id column."""
    spark = build_session()
    waiting = filter_dataset(read_feature_store(spark, args.store_folder), TEST)
    answers = serve(
        spark.read.parquet(args.requests),
        waiting,
        _load_models(args),
        args.output_folder,
    )
    _show(answers.groupBy("found", "risk_tier").count())


def score_deliveries(args: argparse.Namespace) -> None:
    """Score the application files that arrive in a Parquet folder, continuing from the checkpoint."""
    spark = build_session()
    desk = ApplicationScorer(
        Tables(spark, args.data_folder),
        _load_models(args),
        args.output_folder,
        args.checkpoint_folder,
    )
    files = read_delivery_stream(spark, args.source_folder)
    runner.start(files, desk, args.checkpoint_folder, args.every).awaitTermination()
    _show(desk.scores.read().groupBy("risk_tier").count())


def monitor(args: argparse.Namespace) -> None:
    """Watch a folder of JSON-lines transactions, continuing from the checkpoint."""
    spark = build_session()
    folders = args.source_folder, args.output_folder, args.checkpoint_folder
    feed = FeedMonitor(spark, *folders, args.numbered, part_lines=args.part_lines)
    if args.archive:
        feed.monitor.warm_start(spark.read.parquet(args.archive))
    if args.every:
        feed.start(args.every, args.states_every).awaitTermination()
    else:
        feed.catch_up()
        _show(feed.publish_states().groupBy("stream_zone").count())


def inbox(args: argparse.Namespace) -> None:
    """Show the newest alerts of a monitor, running or not, beside their customers' current states."""
    messages = AlertInbox(build_session(), args.monitor_folder).messages(args.since)
    messages.orderBy("line_id", "alert_no", ascending=False).drop(
        "rule", "severity"
    ).show(MAX_DISPLAY_ROWS, truncate=False)


def backtest(args: argparse.Namespace) -> None:
    """Try thresholds of the alert rules on a Parquet archive of transactions."""
    thresholds = {rule: getattr(args, rule) for rule in CANDIDATE_THRESHOLDS}
    result = backtest_rules(
        build_session().read.parquet(args.archive), thresholds, args.output_folder
    )
    result.orderBy("rule", "threshold").show(sum(map(len, thresholds.values())))


def cashflow(args: argparse.Namespace) -> None:
    """Build monthly cash-flow signals from a Parquet archive of transactions and a Parquet table of feed lines."""
    archive, feed = map(build_session().read.parquet, (args.archive, args.feed))
    _show(build_cashflow(archive, feed, args.output_folder))


def jobs(args: argparse.Namespace) -> None:
    """List the ready-made jobs."""
    for name, job in JOBS.items():
        print(f"{name}: {inspect.getdoc(job).splitlines()[0]}")


def run(args: argparse.Namespace) -> None:
    """Run a ready-made job and write what it returns as the table result."""
    job = JOBS[args.job]
    parameters = inspect.signature(job).parameters
    options = {
        name: getattr(args, name)
        for name in JOB_OPTIONS
        if getattr(args, name) is not None
    }
    if "saved" in parameters:
        options["saved"] = Saved(
            options.pop("store_folder", None), options.pop("model_folder", None)
        )
    if unused := options.keys() - parameters.keys():
        raise SystemExit(f"{args.job} does not take {', '.join(sorted(unused))}")
    if "output_folder" in parameters:
        options["output_folder"] = args.output_folder
    _show(
        write_table(
            job(build_session(), args.data_folder, **options),
            f"{args.output_folder}/result",
        )
    )


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="earlywarn", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(action: Callable, *positionals: str) -> argparse.ArgumentParser:
        name = action.__name__.replace("_", "-")
        added = commands.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        added.set_defaults(action=action)
        for positional in positionals:
            added.add_argument(
                positional,
                choices=JOBS if positional == "job" else None,
                metavar=positional,
            )
        return added

    added = command(load_csv, "csv_folder", "data_folder")
    added.add_argument(
        "--allow-absent",
        nargs="+",
        choices=OPTIONAL_COLUMNS,
        default=(),
        metavar="COLUMN",
    )
    added.add_argument(
        "--single-line",
        action="store_true",
        help="no field has a line break, which saves a shuffle",
    )

    added = command(features, "data_folder", "store_folder")
    added.add_argument(
        "--frozen",
        action="store_true",
        help="give test rows the training codes and bounds",
    )

    added = command(refresh, "payments", "profile_folder")
    added.add_argument(
        "--delivery",
        type=int,
        required=True,
        help="a delivery applied before is ignored",
    )

    added = command(train, "store_folder", "model_folder")
    added.add_argument(
        "--settings", help="a JSON file of each expert's settings, such as tune saves"
    )
    added.add_argument(
        "--exclude-sensitive",
        action="store_true",
        help="use no gender, family status or age",
    )
    for_both = added.add_argument_group(
        "settings for both experts, which override the file"
    )
    for name, accepted in TRAINING_OPTIONS.items():
        for_both.add_argument(f"--{name.replace('_', '-')}", **accepted)

    added = command(tune, "store_folder", "output_folder")
    added.add_argument(
        "--candidates",
        help="a JSON file with a list of objects, each of settings to try",
    )

    command(report, "model_folder", "output_folder")
    command(review, "store_folder", "model_folder", "applications", "output_folder")

    added = command(score, "requests", "store_folder", "model_folder", "output_folder")
    added.add_argument(
        "--tree-table",
        action="store_true",
        help="model_folder is a bare table of trees",
    )

    folders = (
        "source_folder",
        "data_folder",
        "model_folder",
        "output_folder",
        "checkpoint_folder",
    )
    added = command(score_deliveries, *folders)
    added.add_argument(
        "--tree-table",
        action="store_true",
        help="model_folder is a bare table of trees",
    )
    added.add_argument(
        "--every", help="keep running at this interval, such as '1 minute'"
    )

    added = command(monitor, "source_folder", "output_folder", "checkpoint_folder")
    added.add_argument(
        "--numbered",
        action="store_true",
        help="lines are objects of line_id and payload",
    )
    added.add_argument(
        "--archive",
        help="Parquet transactions from which a new monitor takes its state",
    )
    added.add_argument(
        "--every", help="keep running at this interval, such as '1 minute'"
    )
    added.add_argument(
        "--states-every",
        type=int,
        default=STATE_UPDATE_INTERVAL,
        help="batches between full alert lists",
    )
    added.add_argument(
        "--part-lines",
        type=int,
        default=LINES_PER_CHUNK,
        help="lines of a backlog to take at a time",
    )

    added = command(inbox, "monitor_folder")
    added.add_argument(
        "--since",
        type=date.fromisoformat,
        help="only alerts raised from this UTC day on",
    )

    added = command(backtest, "archive", "output_folder")
    for rule, usual in CANDIDATE_THRESHOLDS.items():
        added.add_argument(
            f"--{rule.replace('_', '-')}",
            nargs="*",
            type=int,
            default=usual,
            metavar="THRESHOLD",
        )

    command(cashflow, "archive", "feed", "output_folder")

    command(jobs)
    added = command(run, "job", "data_folder", "output_folder")
    added.add_argument(
        "--store-folder", help="read this feature store instead of building features"
    )
    added.add_argument(
        "--model-folder",
        help="releases to use instead of the table expert_trees, or to train into",
    )
    added.add_argument(
        "--checkpoint-folder",
        help="of a streaming job; default: inside the output folder",
    )
    added.add_argument(
        "--tree-limit",
        type=int,
        help=f"of a training job; default: {Boosting.tree_limit}",
    )
    added.add_argument(
        "--months-back",
        type=int,
        help=f"of risk_tier_migration; default: {MONTHS_BACK}",
    )

    args = parser.parse_args(argv)
    args.action(args)


def _load_models(args: argparse.Namespace) -> ModelBundle:
    spark = build_session()
    if args.tree_table:
        return build_production_bundle(spark.read.parquet(args.model_folder))
    return load_bundle(spark, args.model_folder)


def _show(rows: DataFrame) -> None:
    rows.show(MAX_DISPLAY_ROWS, truncate=40)
