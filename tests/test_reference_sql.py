"""Every job with a fixed result equals its DuckDB reference SQL on the sf0.01 tables.

The reference SQL parses the log with DuckDB's JSON functions, following each
field's JSON type, so it checks the Spark parsing as well as the operators.
"""

from __future__ import annotations

import datetime
import decimal
import json

import duckdb
import pytest

from rsvpkit.plans import batch
from rsvpkit.plans.reference_sql import available, reference_sql
from rsvpkit.streaming import jobs

TABLES = ["rsvp_log", "feed_lines", "event_store", "lookup_requests"]


def _job(name):
    return getattr(batch, name, None) or getattr(jobs, name)


def _norm(v):
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, datetime.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=datetime.timezone.utc)
        return v.astimezone(datetime.timezone.utc).isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, str) and v.startswith('{"time_start"'):
        return json.dumps(json.loads(v), sort_keys=True)
    if isinstance(v, str) and v.startswith(("[{", '["', "[]")):
        try:
            return json.dumps(json.loads(v), sort_keys=True)
        except ValueError:  # a name that only looks like JSON
            return v
    if isinstance(v, float):  # logarithms differ in their last digits
        return float(f"{v:.11g}")
    if isinstance(v, decimal.Decimal):
        return int(v)
    return v


def _sorted(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


def _duck_for(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for table in TABLES:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM '{folder}/{table}.parquet'")
    return con


@pytest.fixture(scope="module")
def duck(sf001):
    return _duck_for(sf001)


@pytest.mark.parametrize("name", available())
def test_job_equals_reference_sql(spark, duck, sf001, name):
    got = _sorted(_job(name)(spark, sf001).collect())
    want = _sorted(duck.execute(reference_sql(name)).fetchall())
    assert len(got) == len(want)
    assert got == want


# The odd tables repeat keys and rows and hold nulls; the parse and version rules matter most there.
ODD_JOBS = ["parse_messages", "corrupt_records", "events_by_group_table", "groups_by_city_table", "report_documents",
            "top_topic_per_country", "groups_per_state", "event_store_merge", "report_fetch", "lookup_answers", "trending_topics"]


def test_approx_distinct_is_within_its_bound(spark, sf001):
    exact = {r[0]: r[1] for r in batch.distinct_events_per_country(spark, sf001).collect()}
    approx = {r[0]: r[1] for r in batch.approx_distinct_events_per_country(spark, sf001).collect()}
    assert approx.keys() == exact.keys()
    for country, n in exact.items():
        bound = 1 if n < 20 else 0.05 * n
        assert abs(approx[country] - n) <= bound, country
