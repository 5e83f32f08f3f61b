"""Jobs against their DuckDB statements over the same stored tables."""

from __future__ import annotations

import math
import os

import duckdb
import pytest

from tests import brute_force as ref
from tickflow.plans import backfill, decoding, offsets

TABLES = ("tick_messages", "tick_lines", "tick_archive", "offset_commits")

CASES = [
    (decoding.topic_scan, decoding.TOPIC_SCAN_SQL),
    (decoding.message_payloads, decoding.MESSAGE_PAYLOADS_SQL),
    (decoding.flatten_archive_ticks, decoding.FLATTEN_ARCHIVE_TICKS_SQL),
    (decoding.quarantine_archive_rows, decoding.QUARANTINE_ARCHIVE_ROWS_SQL),
    (offsets.committed_positions, offsets.COMMITTED_POSITIONS_SQL),
    (offsets.resume_backlog_counts, offsets.RESUME_BACKLOG_COUNTS_SQL),
    (offsets.consumer_resume_backlog, offsets.CONSUMER_RESUME_BACKLOG_SQL),
    (offsets.live_group_commits, offsets.LIVE_GROUP_COMMITS_SQL),
    (backfill.archive_backfill_analyses, backfill.ARCHIVE_BACKFILL_ANALYSES_SQL),
]


def _norm(v):
    if hasattr(v, "tzinfo") and hasattr(v, "year"):
        return ref.as_utc(v) if v.tzinfo is None else v.astimezone(ref.dt.timezone.utc)
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    return v


def _key(row):
    return tuple((x is None, "" if x is None else str(x)) for x in row)


def _duck(base):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(base, t)}.parquet')")
    return con


def _duck_utc(v):
    if hasattr(v, "year") and hasattr(v, "tzinfo") and v.tzinfo is None:
        return v.replace(tzinfo=ref.dt.timezone.utc)
    return _norm(v)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, odd, job, sql):
    df = job(spark, odd)
    got = sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=_key)
    con = _duck(odd)
    want = sorted((tuple(_duck_utc(v) for v in r) for r in con.execute(sql).fetchall()), key=_key)
    assert len(got) == len(want)
    assert got == want
