"""Streaming results match batch results despite late rows, duplicates, restarts and a crash."""

import json
from collections import defaultdict
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark import SparkContext

from riskframe.errors import MissingInputError
from riskframe.features.blocks import installment_block
from riskframe.features.store import (
    read_feature_table,
    get_refreshes_table,
    store_feature_table,
)
from riskframe.functions.sql import aliased_columns
from riskframe.model import scoring
from riskframe.model.default_model import DefaultModel
from riskframe.model.scoring import answer_requests, answer_with_history
from riskframe.operators.requests import with_shape
from riskframe.schema import REQUEST_SCHEMA
from riskframe.streaming import payments, responses, traffic
from riskframe.streaming.feed import Feed
from tests.helpers import assert_same_rows, physical_plan


@pytest.fixture
def feed(tmp_path):
    (tmp_path / "inbox").mkdir()
    return Feed(str(tmp_path / "inbox"), str(tmp_path / "checkpoint"))


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


@pytest.fixture(scope="module")
def model(spark, workspace):
    return DefaultModel.load(spark, workspace.model)


@pytest.fixture(scope="module")
def requests(hostile_dir):
    """Edge-case requests, preceded by synthetic ones for one applicant with tied or null times."""
    table = pq.read_table(f"{hostile_dir}/risk_requests.parquet")
    times = {
        5: datetime(2025, 3, 5),
        6: datetime(2025, 3, 5),
        7: datetime(2025, 3, 4),
        8: None,
    }
    body = json.dumps({"data": {}})
    extra_rows = [
        {"request_id": request_id, "sk_id_curr": 2, "sent_at": sent_at, "body": body}
        for request_id, sent_at in times.items()
    ]
    return pa.concat_tables([pa.Table.from_pylist(extra_rows, table.schema), table])


def stream_with_simulated_crash(spark, rows: pa.Table, feed: Feed, start_query):
    """Stream the newer rows, then the older rows with some duplicates, and return all input rows.

    Between runs, delete the first batch's commit log entry to simulate a crash just before commit.
    """
    midpoint = rows.num_rows // 2
    pq.write_table(rows.slice(midpoint), f"{feed.inbox}/first.parquet")
    start_query().awaitTermination()
    for commit_file in Path(feed.checkpoint, "commits").iterdir():
        commit_file.unlink()
    pq.write_table(rows.slice(0, midpoint + 10), f"{feed.inbox}/second.parquet")
    start_query().awaitTermination()
    return spark.read.parquet(feed.inbox)


def test_each_request_gets_exactly_one_response(
    spark, workspace, model, requests, feed, output
):
    input_df = stream_with_simulated_crash(
        spark,
        requests,
        feed,
        lambda: responses.start_responses(spark, feed, workspace.model, output),
    )
    assert_same_rows(
        responses.read_responses(spark, output), answer_requests(input_df, model)
    )


def test_each_request_gets_exactly_one_response_with_history(
    spark, workspace, model, requests, feed, output
):
    def start_query():
        artifact_paths = workspace.model, workspace.features
        return responses.start_responses_with_history(
            spark, feed, *artifact_paths, output
        )

    input_df = stream_with_simulated_crash(spark, requests, feed, start_query)
    expected = answer_with_history(
        input_df, read_feature_table(spark, workspace.features), model
    )
    assert_same_rows(responses.read_responses(spark, output), expected)


def test_small_batch_prunes_buckets_and_reads_refreshed_features(
    spark, workspace, requests, feed, output, tmp_path, monkeypatch
):
    path = f"{tmp_path}/features"
    input_file_counts = []
    features = read_feature_table(spark, workspace.features)
    (key,) = features.selectExpr("max(sk_id_curr)").first()
    store_feature_table(features.filter(f"sk_id_curr < {key}"), path, buckets=6)

    def record_input_file_count(batch_df, features_df, *args):
        input_file_counts.append(len(features_df.inputFiles()))
        return answer_with_history(batch_df, features_df, *args)

    def send_request(request_id):
        request = {
            "request_id": request_id,
            "sk_id_curr": key,
            "body": json.dumps({"data": {}}),
        }
        request_df = spark.createDataFrame(
            pa.Table.from_pylist([request], requests.schema), REQUEST_SCHEMA
        )
        request_df.coalesce(1).write.parquet(feed.inbox, "append")
        query.processAllAvailable()

    monkeypatch.setattr(responses, "answer_with_history", record_input_file_count)
    live_feed = Feed(feed.inbox, feed.checkpoint, "100 milliseconds")
    query = responses.start_responses_with_history(
        spark, live_feed, workspace.model, path, output
    )
    try:
        send_request(1)
        get_refreshes_table(path).upsert(
            features.filter(f"sk_id_curr > {key - 50}"), 0, buckets=4
        )
        send_request(2)
    finally:
        query.stop()
    result_df = responses.read_responses(spark, output).select(
        "request_id", "has_stored_features"
    )
    assert sorted(result_df.collect()) == [(1, False), (2, True)]
    assert input_file_counts == [1, 2]


def test_single_input_file_is_scored_on_all_cores(
    spark, workspace, model, requests, feed, output, monkeypatch
):
    def observe_task_count(batch_df, *args, **kwargs):
        tagged = batch_df.selectExpr("*", "spark_partition_id() AS task")
        observed = tagged.observe(
            "scoring", *aliased_columns(tasks="size(collect_set(task))")
        )
        return answer_requests(observed, *args, **kwargs)

    pq.write_table(requests, f"{feed.inbox}/all.parquet")
    expected = responses.latest_decisions(spark.read.parquet(feed.inbox), model)
    monkeypatch.setattr(SparkContext, "defaultParallelism", 3)
    monkeypatch.setattr(responses, "answer_requests", observe_task_count)
    query = responses.start_latest_decisions(spark, feed, workspace.model, output)
    query.awaitTermination()
    assert query.recentProgress[0].observedMetrics["scoring"].tasks == 3
    assert_same_rows(responses.decision_table(output).read(spark), expected)


def test_late_requests_do_not_overwrite_newer_decisions(
    spark, workspace, model, requests, feed, output
):
    def start_query():
        return responses.start_latest_decisions(spark, feed, workspace.model, output)

    input_df = stream_with_simulated_crash(spark, requests, feed, start_query)
    scored_df = answer_requests(
        input_df, model, keep=["sk_id_curr", "request_id", "sent_at"]
    )
    valid_rows = (
        scored_df.filter("error IS NULL AND sk_id_curr IS NOT NULL")
        .drop("error")
        .collect()
    )
    sorted_rows = sorted(
        valid_rows, key=lambda row: (row.sent_at or datetime.min, row.request_id)
    )
    expected = {row.sk_id_curr: row for row in sorted_rows}
    assert expected[2].request_id == 6
    assert sorted(responses.decision_table(output).read(spark).collect()) == sorted(
        expected.values()
    )


def test_traffic_counts_distinct_requests_per_event_hour(spark, requests, feed, output):
    input_df = stream_with_simulated_crash(
        spark,
        requests,
        feed,
        lambda: traffic.start_request_traffic(spark, feed, output),
    )
    groups = defaultdict(list)
    for row in with_shape(input_df.filter("sent_at IS NOT NULL")).collect():
        hour = row.sent_at.replace(minute=0, second=0, microsecond=0)
        groups[hour, row.channel or "nan"].append((row.request_id, row.shape != "ok"))
    expected = []
    for group_key, deliveries in sorted(groups.items()):
        distinct = dict(deliveries)
        num_malformed = sum(distinct.values())
        expected.append(
            (
                *group_key,
                len(deliveries),
                len(distinct),
                num_malformed,
                num_malformed / len(distinct),
            )
        )
    assert sorted(traffic.traffic_table(output).read(spark).collect()) == expected


def test_bounded_traffic_evicts_old_ids_and_accounts_for_every_row(
    spark, feed, output, tmp_path
):
    # Synthetic arrivals around a daylight saving transition in the session time zone.
    sent_at = datetime(2025, 3, 9, 2, 30)
    valid_body = json.dumps({"data": {}})
    hour = timedelta(hours=1)
    one_ms = timedelta(milliseconds=1)
    later = sent_at + 300 * hour
    batches = [
        [
            (sent_at - one_ms, 1, sent_at, valid_body),
            (sent_at, 1, sent_at, valid_body),
            (sent_at, 2, None, valid_body),
            (sent_at, 3, later, ""),
        ],
        [
            (sent_at + 72 * hour, 1, sent_at, "{"),
            (sent_at + 72 * hour + one_ms, 4, sent_at, valid_body),
        ],
        [
            (later + hour, 5, later + hour, valid_body),
            (later + hour, 1, sent_at, valid_body),
        ],
    ]
    for batch_index, rows in enumerate(batches):
        columns = zip(
            ("arrived_at", "request_id", "sent_at", "body"), zip(*rows), strict=True
        )
        pq.write_table(pa.table(dict(columns)), f"{feed.inbox}/{batch_index}.parquet")
        queries = traffic.start_bounded_traffic(
            spark, feed, output, f"{tmp_path}/aside"
        )
        for query in queries:
            query.awaitTermination()
    assert sorted(traffic.traffic_table(output).read(spark).collect()) == [
        (sent_at - hour / 2, "nan", 2, 1, 1, 1.0, 3),
        (later - hour / 2, "nan", 0, 0, 0, None, 1),
        (later + hour / 2, "nan", 1, 1, 0, 0.0, 0),
    ]
    quarantined_rows = spark.read.parquet(f"{tmp_path}/aside").collect()
    assert sorted(row.request_id for row in quarantined_rows) == [1, 1, 2, 3, 4]
    state_row_counts = {
        state.operatorName: state.numRowsTotal
        for state in queries[0].lastProgress.stateOperators
    }
    assert state_row_counts["dedupeWithinWatermark"] == 1


def test_payment_features_match_batch_block(spark, hostile_dir, feed, output):
    rows = pq.read_table(f"{hostile_dir}/installments_payments.parquet")
    input_df = stream_with_simulated_crash(
        spark, rows, feed, lambda: payments.start_payment_features(spark, feed, output)
    )
    stored_df = payments.payment_feature_table(output).read(spark)
    assert_same_rows(stored_df, installment_block(input_df).wide())


def test_stream_start_raises_when_model_is_missing(spark, feed, output, tmp_path):
    with pytest.raises(MissingInputError, match="no model"):
        responses.start_responses(spark, feed, str(tmp_path / "model"), output)


def test_large_batch_does_not_broadcast_stored_features(
    spark, workspace, model, monkeypatch
):
    features = read_feature_table(spark, workspace.features)
    batch = features.selectExpr(
        "sk_id_curr AS request_id", "sk_id_curr", """'{"data":{}}' body"""
    )
    small_batch_df = answer_with_history(batch, features, model)
    monkeypatch.setattr(scoring, "_MAX_BROADCAST_VALUES", 0)
    large_batch_df = answer_with_history(batch, features, model)
    [join] = [
        line
        for line in physical_plan(large_batch_df).splitlines()
        if "LeftOuter" in line
    ]
    assert "SortMergeJoin" in join
    assert_same_rows(large_batch_df, small_batch_df)
