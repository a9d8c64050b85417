"""Physical plans: no Python evaluation, one parse per record, pruning and partial limits."""

from __future__ import annotations

import pytest

from rsvpkit.plans import batch
from rsvpkit.plans.inspect import executed_plan
from rsvpkit.operators import windows

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


@pytest.mark.parametrize(
    "job",
    ["parse_messages", "events_per_country", "groups_per_state", "top_topic_per_country", "events_by_group_table",
     "event_details", "report_documents", "hourly_reports_all"],
)
def test_no_python_in_the_plan(spark, sf001, job):
    plan = executed_plan(getattr(batch, job)(spark, sf001))
    assert not any(node in plan for node in PYTHON_NODES)


def test_message_struct_is_parsed_once(spark, sf001):
    plan = executed_plan(batch.message_time(spark, sf001))
    assert plan.count("StructField(mtime,LongType") == 1


def test_latest_version_is_limited_before_the_shuffle(spark, sf001):
    plan = executed_plan(batch.events_by_id_table(spark, sf001))
    assert "WindowGroupLimit" in plan


def test_parsed_store_prunes_dates_and_pushes_time(spark, sf001):
    batch.parsed_message_store(spark, sf001)
    target = f"{batch.work_dir(spark, 'parsed_messages', sf001)}/messages"
    window = batch.stored_window(spark, target, batch.REPORT_AS_OF, 6)
    plan = executed_plan(window)
    assert "PartitionFilters: [isnotnull(message_date" in plan
    assert "GreaterThanOrEqual(mtime," in plan
    direct = windows.window(batch.messages(spark, sf001), batch.REPORT_AS_OF, 6)
    assert sorted(r["offset"] for r in window.collect()) == sorted(r["offset"] for r in direct.collect())
