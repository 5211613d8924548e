"""Jobs that plain SQL can state exactly, compared with their reference SQL run in DuckDB."""

from __future__ import annotations

import datetime as dt
import os

import duckdb
import pytest

from eventlane.plans import reference_sql as R
from eventlane.plans import replay, topics

CASES = [
    (topics.topic_stats, R.TOPIC_PARTITION_STATS),
    (topics.consumer_lag, R.CONSUMER_GROUP_LAG),
    (topics.schema_version_mix, R.SCHEMA_IDS_PER_ARRIVAL_DAY),
    (replay.resume_from_offset, R.LINES_FROM_SAVED_OFFSET),
    (topics.scan_topic, R.RAW_RECORDS_ON_2024_03_10),
]


def _norm(v):
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_matches_reference_sql(spark, data_root, job, sql, scale):
    data_dir = os.path.join(data_root, scale)
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in ("topic_records", "consumer_commits", "schema_versions", "event_lines", "replay_state"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    ref = con.execute(sql)
    ref_cols = [d[0] for d in ref.description]
    ref_rows = sorted((tuple(_norm(v) for v in r) for r in ref.fetchall()), key=repr)
    got = job(spark, data_dir)
    assert got.columns == ref_cols
    assert sorted((tuple(_norm(v) for v in r) for r in got.collect()), key=repr) == ref_rows
