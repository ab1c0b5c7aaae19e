"""Credit-risk jobs on Spark: profile, build features, train, evaluate and score."""

import argparse
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from riskframe.errors import RiskframeError
from riskframe.functions.decisions import STANDARD_POLICY
from riskframe.jobs import (
    audit,
    evaluate,
    features,
    narrow,
    profile,
    run,
    score,
    train,
    tune,
)
from riskframe.model.boosting import FULL_TRAINING, QUICK_TRAINING
from riskframe.operators.encoding import MAX_CATEGORIES
from riskframe.operators.thresholds import DEFAULT_REQUIREMENTS
from riskframe.plans.catalog import all_queries, get_output_param
from riskframe.schema import SOURCE_TABLES
from riskframe.session import build_session
from riskframe.sources.tables import (
    list_available_tables,
    load_sources,
    load_tables,
    write_parquet,
)
from riskframe.streaming import payments, responses, traffic
from riskframe.streaming.feed import Feed

logger = logging.getLogger(__name__)

Arguments = argparse.Namespace
Command = Callable[[SparkSession, Arguments], DataFrame | StreamingQuery | list | None]

_MAX_SHOWN_ROWS = 200
_PATH_HELP = {
    "data": "folder of the source tables, one NAME.parquet each",
    "delivery": "folder of just the newly delivered rows, laid out like the data folder",
    "features": "the feature table",
    "model": "folder of the model and its feature list",
    "report": "folder of the evaluation tables",
    "requests": "table of requests, with request_id and body",
    "output": "where to write the result",
    "workspace": "folder for the outputs of all stages",
    "set-aside": "where to append the rows that are out of bound or have no time",
    "inbox": "folder in which Parquet files arrive",
    "checkpoint": "this stream's own checkpoint folder",
}


def _profile(spark: SparkSession, args: Arguments) -> DataFrame:
    """Show the shape, class balance, missing values and types of the application table."""
    return profile.profile_applications(spark, args.data)


def _narrow(spark: SparkSession, args: Arguments) -> DataFrame:
    """Copy the source tables, downcasting numeric columns to the smallest types that fit."""
    return narrow.narrow_tables(spark, args.data, args.output)


def _features(spark: SparkSession, args: Arguments) -> None:
    """Build the feature table from whichever history tables were delivered."""
    kwargs = {"max_categories": args.max_categories}
    if args.sample is None:
        features.write_feature_table(spark, args.data, args.features, **kwargs)
    else:
        features.write_sampled_feature_table(
            spark, args.data, args.features, args.sample, **kwargs
        )


def _refresh(spark: SparkSession, args: Arguments) -> DataFrame:
    """Update the feature table for a delivery that has been added to the data folder."""
    batch_tables = load_tables(
        spark, args.delivery, list_available_tables(spark, args.delivery, SOURCE_TABLES)
    )
    tables = load_sources(spark, args.data)
    merged_df = features.refresh_feature_table(
        spark, args.features, tables, batch_tables, args.max_categories
    )
    return merged_df.groupBy("change_kind").count()


def _train(spark: SparkSession, args: Arguments) -> None:
    """Fit the default model on the feature table and save it."""
    train.train_model(spark, args.features, args.model, args.settings)


def _evaluate(spark: SparkSession, args: Arguments) -> DataFrame:
    """Write a saved model's evaluation report and show its summary."""
    return evaluate.evaluate_model(
        spark, args.features, args.model, args.report, args.policy
    )


def _tune(spark: SparkSession, args: Arguments) -> DataFrame:
    """Tune the approve and reject thresholds from an evaluation report and save them to it."""
    return tune.tune_thresholds(spark, args.report, args.needs)


def _export_trees(spark: SparkSession, args: Arguments) -> None:
    """Export a saved model's tree nodes as a table from which its scores can be reproduced."""
    audit.publish_trees(spark, args.features, args.model, args.output)


def _explain(spark: SparkSession, args: Arguments) -> None:
    """Write every applicant's score with the features that raised it most."""
    audit.explain_feature_table(spark, args.features, args.model, args.output)


def _score_applicants(spark: SparkSession, args: Arguments) -> None:
    """Decide on every applicant of the feature table."""
    score.score_feature_table(
        spark, args.features, args.model, args.output, args.policy
    )


def _score_requests(spark: SparkSession, args: Arguments) -> None:
    """Score a table of JSON requests."""
    score.score_requests(spark, args.requests, args.model, args.output, args.policy)


def _run(spark: SparkSession, args: Arguments) -> DataFrame:
    """Build features, train, evaluate and score all requests."""
    workspace = run.Workspace(args.workspace)
    return run.run_stages(
        spark,
        args.data,
        workspace,
        args.settings,
        args.policy,
        args.resume,
        args.max_categories,
    )


def _query(spark: SparkSession, args: Arguments) -> DataFrame | None:
    """Run a predefined query, and show its first rows or write the full result."""
    query = all_queries()[args.query]
    if args.keep is None:
        result_df = query(spark, args.data)
    elif output_param := get_output_param(query):
        result_df = query(spark, args.data, **{output_param: args.keep})
    else:
        raise RiskframeError(
            f"{args.query} has nothing to keep beside its result; use --output."
        )
    if args.output is None:
        return result_df
    write_parquet(result_df, args.output)
    return None


def _stream_responses(spark: SparkSession, args: Arguments) -> StreamingQuery:
    """Score requests as they arrive."""
    if args.features is None:
        return responses.start_responses(
            spark, _feed_from_args(args), args.model, args.output, args.policy
        )
    return responses.start_responses_with_history(
        spark,
        _feed_from_args(args),
        args.model,
        args.features,
        args.output,
        args.policy,
    )


def _stream_decisions(spark: SparkSession, args: Arguments) -> StreamingQuery:
    """Maintain the latest decision for each applicant as requests arrive."""
    feed = _feed_from_args(args)
    return responses.start_latest_decisions(
        spark, feed, args.model, args.output, args.policy
    )


def _stream_traffic(spark: SparkSession, args: Arguments) -> StreamingQuery:
    """Count incoming requests per hour and channel."""
    return traffic.start_request_traffic(spark, _feed_from_args(args), args.output)


def _stream_arrivals(spark: SparkSession, args: Arguments) -> list[StreamingQuery]:
    """Count requests per hour and channel with bounded lateness, expiring old request ids."""
    return traffic.start_bounded_traffic(
        spark, _feed_from_args(args), args.output, args.set_aside, args.max_delay_hours
    )


def _stream_payments(spark: SparkSession, args: Arguments) -> StreamingQuery:
    """Update the payment features as payments arrive."""
    return payments.start_payment_features(spark, _feed_from_args(args), args.output)


def _feed_from_args(args: Arguments) -> Feed:
    return Feed(args.inbox, args.checkpoint, args.interval, args.max_files_per_batch)


def _add_settings_options(
    parser: argparse.ArgumentParser, title: str, defaults
) -> None:
    """Add one command-line option per field of a settings dataclass."""
    group = parser.add_argument_group(title)
    for field in fields(defaults):
        value = getattr(defaults, field.name)
        option = f"--{field.name.replace('_', '-')}"
        group.add_argument(
            option, type=type(value), metavar="N", help=f"default {value}"
        )


def _add_query_options(parser: argparse.ArgumentParser) -> None:
    queries = all_queries()
    parser.add_argument(
        "query", choices=queries, metavar="QUERY", help="one of those listed below"
    )
    parser.add_argument("--output", help=_PATH_HELP["output"])
    parser.add_argument(
        "--keep", help="where to keep the tables or the model that it writes"
    )
    parser.formatter_class = argparse.RawDescriptionHelpFormatter
    parser.epilog = "\n".join(
        f"{name}{' [--keep]' if get_output_param(query) else ''}\n    {query.__doc__.splitlines()[0]}"
        for name, query in queries.items()
    )


def _apply_overrides[T](defaults: T, args: Arguments) -> T:
    """Return a copy of ``defaults`` with the command-line overrides applied."""
    overrides = {
        field.name: getattr(args, field.name, None) for field in fields(defaults)
    }
    return replace(
        defaults,
        **{name: value for name, value in overrides.items() if value is not None},
    )


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, with one subcommand per job."""
    encoding_opts, training_opts, policy_opts, requirements_opts, stream_opts = (
        argparse.ArgumentParser(add_help=False) for _ in range(5)
    )
    encoding_opts.add_argument(
        "--max-categories",
        type=int,
        default=MAX_CATEGORIES,
        metavar="N",
        help="the most categories that may become columns; default %(default)s",
    )
    policy_opts.add_argument(
        "--tuned", metavar="REPORT", help="start from the cut-offs stored by tune"
    )
    training_opts.add_argument(
        "--quick", action="store_true", help="start from the short schedule"
    )
    _add_settings_options(training_opts, "boosting", FULL_TRAINING)
    _add_settings_options(policy_opts, "cut-offs", STANDARD_POLICY)
    _add_settings_options(requirements_opts, "business needs", DEFAULT_REQUIREMENTS)
    stream_opts.add_argument(
        "--interval", help='keep running, such as every "10 seconds"'
    )
    stream_opts.add_argument("--max-files-per-batch", type=int, metavar="N")

    parser = argparse.ArgumentParser(prog="riskframe", description=__doc__)
    subparsers = parser.add_subparsers(dest="name", metavar="COMMAND", required=True)

    def add_command(
        name: str, command: Command, path_options: str, *parents
    ) -> argparse.ArgumentParser:
        help_text = command.__doc__
        subparser = subparsers.add_parser(
            name, help=help_text, description=help_text, parents=parents
        )
        for option in path_options.split():
            subparser.add_argument(
                f"--{option}", required=True, help=_PATH_HELP[option]
            )
        subparser.set_defaults(command=command)
        return subparser

    add_command("profile", _profile, "data")
    add_command("narrow", _narrow, "data output")
    add_command("features", _features, "data features", encoding_opts).add_argument(
        "--sample",
        type=int,
        nargs="?",
        const=features.QUICK_SAMPLE_SIZE,
        metavar="N",
        help="only a repeatable sample of applicants, %(const)s unless N is given",
    )
    add_command("refresh", _refresh, "data delivery features", encoding_opts)
    add_command("train", _train, "features model", training_opts)
    add_command("evaluate", _evaluate, "features model report", policy_opts)
    add_command("tune", _tune, "report", requirements_opts)
    add_command("export-trees", _export_trees, "features model output")
    add_command("explain", _explain, "features model output")
    add_command(
        "score-applicants", _score_applicants, "features model output", policy_opts
    )
    add_command("score-requests", _score_requests, "requests model output", policy_opts)
    add_command(
        "run", _run, "data workspace", encoding_opts, training_opts, policy_opts
    ).add_argument(
        "--resume",
        action="store_true",
        help="skip the stages that the last run finished",
    )
    _add_query_options(add_command("query", _query, "data"))
    add_command(
        "stream-responses",
        _stream_responses,
        "inbox checkpoint model output",
        stream_opts,
        policy_opts,
    ).add_argument("--features", help="fill in unsent features from this feature table")
    add_command(
        "stream-decisions",
        _stream_decisions,
        "inbox checkpoint model output",
        stream_opts,
        policy_opts,
    )
    add_command(
        "stream-traffic", _stream_traffic, "inbox checkpoint output", stream_opts
    )
    arrivals_parser = add_command(
        "stream-arrivals",
        _stream_arrivals,
        "inbox checkpoint output set-aside",
        stream_opts,
    )
    arrivals_parser.add_argument(
        "--max-delay-hours", type=int, default=traffic.MAX_DELAY_HOURS
    )
    add_command(
        "stream-payments", _stream_payments, "inbox checkpoint output", stream_opts
    )
    return parser


def _await_all(streams: list[StreamingQuery]) -> None:
    """Wait for all streaming queries to terminate, raising as soon as any of them fails."""
    while streams:
        streams = [stream for stream in streams if not stream.awaitTermination(1)]


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    parser = build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("riskframe").setLevel(logging.INFO)
    get_spark = partial(build_session, f"riskframe {args.name}")
    try:
        report_path = getattr(args, "tuned", None)
        policy = (
            tune.load_tuned_policy(get_spark(), report_path)
            if report_path
            else STANDARD_POLICY
        )
        training_settings = (
            QUICK_TRAINING if getattr(args, "quick", False) else FULL_TRAINING
        )
        try:
            args.settings, args.policy, args.needs = (
                _apply_overrides(defaults, args)
                for defaults in (training_settings, policy, DEFAULT_REQUIREMENTS)
            )
        except ValueError as error:
            parser.error(str(error))
        result = args.command(get_spark(), args)
    except RiskframeError as error:
        logger.error("%s", error)
        return 1
    if isinstance(result, DataFrame):
        result.show(_MAX_SHOWN_ROWS, truncate=False)
    elif result is not None:
        _await_all(result if isinstance(result, list) else [result])
    return 0
