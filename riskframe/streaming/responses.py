"""Streaming jobs for the scoring service. The model is loaded once, when a query starts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from riskframe.features.store import read_feature_table
from riskframe.functions.decisions import STANDARD_POLICY, DecisionPolicy
from riskframe.functions.sql import aliased_columns
from riskframe.model.default_model import PROBABILITY, DefaultModel
from riskframe.model.scoring import answer_requests, answer_with_history
from riskframe.schema import APPLICANT_ID, REQUEST_SCHEMA
from riskframe.sources.files import exists, join_path, require_path
from riskframe.sources.keyed_table import KeyedTable
from riskframe.sources.tables import read_parquet, write_parquet
from riskframe.streaming.feed import Feed

_BATCH = "batch"


def read_responses(spark: SparkSession, output: str) -> DataFrame:
    """Read all responses that a streaming query has written to ``output``."""
    return read_parquet(spark, output, "response table").drop(_BATCH)


def start_responses(
    spark: SparkSession,
    feed: Feed,
    model_dir: str,
    output: str,
    policy: DecisionPolicy = STANDARD_POLICY,
) -> StreamingQuery:
    """Append one response per incoming request. An invalid request produces an error row.

    The query is stateless and needs no shuffle, and the file sink commits each batch exactly once.
    """
    model = DefaultModel.load(spark, model_dir)
    responses = answer_requests(feed.read(spark, REQUEST_SCHEMA), model, policy)
    return feed.start(responses.writeStream.format("parquet").option("path", output))


def start_responses_with_history(
    spark: SparkSession,
    feed: Feed,
    model_dir: str,
    features_path: str,
    output: str,
    policy: DecisionPolicy = STANDARD_POLICY,
) -> StreamingQuery:
    """Append one response per request, with unsent features taken from the feature table.

    Every micro-batch opens the buckets of its own applicants afresh, so its cost follows its size
    and a refresh takes effect without a restart. Each batch owns one output folder, which a replay
    leaves alone if it was finished.
    """
    model = DefaultModel.load(spark, model_dir)
    require_path(spark, features_path, "feature table")

    def process_batch(requests: DataFrame, batch_id: int) -> None:
        batch_dir = join_path(output, f"{_BATCH}={batch_id}")
        if not exists(spark, join_path(batch_dir, "_SUCCESS")):
            features = read_feature_table(
                requests.sparkSession, features_path, requests
            )
            write_parquet(
                answer_with_history(requests, features, model, policy), batch_dir
            )

    return feed.start(
        feed.read(spark, REQUEST_SCHEMA).writeStream.foreachBatch(process_batch)
    )


def decision_table(path: str) -> KeyedTable:
    """Return the table that :func:`start_latest_decisions` maintains."""
    return KeyedTable(path, [APPLICANT_ID])


def latest_decisions(
    requests: DataFrame, model: DefaultModel, policy: DecisionPolicy = STANDARD_POLICY
) -> DataFrame:
    """Return the decision for each applicant's latest valid request, in batch or streaming mode.

    Requests are ordered by ``sent_at`` (nulls first) and then by ``request_id``. Aggregating with
    ``max`` makes the result independent of delivery order and duplicates.
    """
    latest_expr = f"max(struct(sent_at, request_id, {PROBABILITY}))"
    identified_df = requests.filter(f"{APPLICANT_ID} IS NOT NULL")
    return (
        answer_requests(
            identified_df, model, policy, keep=(APPLICANT_ID, "request_id", "sent_at")
        )
        .filter("error IS NULL")
        .groupBy(APPLICANT_ID)
        .agg(*aliased_columns(latest=latest_expr))
        .select(
            APPLICANT_ID, "latest.request_id", "latest.sent_at", f"latest.{PROBABILITY}"
        )
        .select("*", *aliased_columns(**policy.verdict(PROBABILITY)))
    )


def start_latest_decisions(
    spark: SparkSession,
    feed: Feed,
    model_dir: str,
    output: str,
    policy: DecisionPolicy = STANDARD_POLICY,
) -> StreamingQuery:
    """Upsert each applicant's latest decision into the :func:`decision_table` at ``output``.

    Parsing a request costs far more than shuffling it, so each micro-batch is first repartitioned
    across all cores, regardless of its file count. The partition count is fixed at startup; on a
    cluster that scales up later, set ``spark.default.parallelism``.
    """
    model = DefaultModel.load(spark, model_dir)
    requests = feed.read(spark, REQUEST_SCHEMA).repartition(
        spark.sparkContext.defaultParallelism
    )
    return feed.upsert_into(
        decision_table(output), latest_decisions(requests, model, policy)
    )
