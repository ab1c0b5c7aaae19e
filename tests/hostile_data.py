"""Generate a deliberately corrupted copy of a dataset. All injected values are synthetic."""

import random
from datetime import datetime
from math import inf, nan
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from riskframe.schema import (
    APPLICATIONS,
    BUREAU,
    ID_COLUMNS,
    LABEL,
    PREVIOUS,
    REQUESTS,
    SOURCE_TABLES,
    get_join_key,
)

EDGE_CASE_TEXTS = [
    "nan",
    "NaN",
    "",
    "it's \\ `odd`",
    "${spark.app.name}",
    "a.b",
    "a b",
    "É",
    "🎁",
    "ｚ",
]
EDGE_CASE_BODIES = [
    '{"data": {}}',
    '{"data": {"amt_credit": 1e999, "amt_annuity": "-2.5E3", "flag_email": false}}',
    '{"data": {"amt credit": "junk", "amt_credit": 5, "cnt_children": 1, "cnt-children": null}}',
    '{"data": {"days_birth": "x", "amt_credit": [1], "unknown": {"a": 1, "a": 2}}}',
    '{"data": {"amt\\u005fcredit": 7, "a\\ud83c\\udf81b": "1\\n", "": 0}}',
    '{"data": 1, "data": {"amt_credit": 2}}',
    '{"data": {"amt_credit": 2}, "data": null}',
    '{"data": {"amt_credit": 2}} trailing',
    '{"data": {"amt_credit": NaN}}',
    '"data"',
]


def _corrupt(rows: list[dict], schema: pa.Schema, rng: random.Random) -> None:
    for column in schema:
        if column.name in ID_COLUMNS:
            continue
        if pa.types.is_floating(column.type):
            values = [None, nan, inf, -inf, 0.0, -0.0]
        elif pa.types.is_string(column.type):
            values = [None, *rng.sample(EDGE_CASE_TEXTS, 3)]
        else:
            values = [None, 2 if column.name == LABEL else 127]
        sampled_rows = rng.sample(rows, max(len(values), len(rows) // 100))
        for i, row in enumerate(sampled_rows):
            row[column.name] = values[i % len(values)]


def write_corrupted_copy(source: Path, target: Path) -> None:
    """Write corrupted copies of the source tables, keeping IDs non-null and parent keys unique."""
    rng = random.Random(7)
    for name in SOURCE_TABLES:
        table = pq.read_table(source / f"{name}.parquet")
        rows = table.to_pylist()
        _corrupt(rows, table.schema, rng)
        if name != APPLICATIONS:
            hot_key = rows[0][get_join_key(name)]
            for row in rng.sample(rows, len(rows) // 3):
                row[get_join_key(name)] = hot_key
        if name not in (APPLICATIONS, BUREAU, PREVIOUS):
            rows += rng.choices(rows, k=len(rows) // 10)
        pq.write_table(
            pa.Table.from_pylist(rows, table.schema), target / f"{name}.parquet"
        )

    requests = pq.read_table(source / f"{REQUESTS}.parquet")
    sent_at = datetime(2025, 3, 9, 2, 30)
    edge_case_requests = [
        {
            "request_id": -i,
            "sk_id_curr": 1,
            "sent_at": sent_at,
            "channel": "nan",
            "body": body,
        }
        for i, body in enumerate(EDGE_CASE_BODIES)
    ]
    rows = [*requests.to_pylist(), *edge_case_requests, *edge_case_requests[:3]]
    pq.write_table(
        pa.Table.from_pylist(rows, requests.schema), target / f"{REQUESTS}.parquet"
    )
