"""The three hourly reports and their building blocks.

All functions take flat messages (see ``operators.parse``) that are already
restricted to a report window, and return tidy DataFrames:

* report 1, ``events_per_country``: RSVP messages per country;
* report 2, ``groups_per_state``: the group names that posted in each state;
* report 3, ``top_topic_per_country``: each country's most listed topic.

Text compares exactly throughout: no trimming, case folding or mapping of
codes to names.  Aggregations are written so Spark combines map-side before
the shuffle; a country holding most of the rows then costs one partial row
per task, not a hot reducer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rsvpkit.functions.messages import epoch_ms, hour_floor_ms, instant
from rsvpkit.operators.windows import bounds
from rsvpkit.schema import HOUR_MS


def events_per_country(messages: DataFrame) -> DataFrame:
    """Messages per non-null country; repeated records each count."""
    return (
        messages.where(F.col("group_country").isNotNull())
        .groupBy("group_country")
        .agg(F.count(F.lit(1)).alias("count"))
    )


def distinct_events_per_country(messages: DataFrame) -> DataFrame:
    """Distinct raw event-id texts per country; ``'007'`` and ``'7'`` differ.

    A country whose messages all lack an event id counts 0.
    """
    return (
        messages.where(F.col("group_country").isNotNull())
        .groupBy("group_country")
        .agg(F.count_distinct("event_id").alias("count"))
    )


def approx_distinct_events_per_country(messages: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct event ids per country.

    ``rsd`` is the relative standard deviation of the sketch; 0.01 keeps the
    estimate within 5% with a wide margin while each partial sketch stays a
    few kilobytes, so the shuffle does not grow with the data.
    """
    return (
        messages.where(F.col("group_country").isNotNull())
        .groupBy("group_country")
        .agg(F.approx_count_distinct("event_id", rsd).alias("approx_count"))
    )


def names_from_counts(entries: Column) -> Column:
    """Sorted ``(group_name, n)`` structs expanded to a list with each name ``n`` times."""
    return F.flatten(
        F.transform(
            F.array_sort(entries),
            lambda e: F.array_repeat(e.getField("group_name"), e.getField("n").cast("int")),
        )
    )


def groups_per_state(messages: DataFrame, country: str | None = None, distinct: bool = False) -> DataFrame:
    """Group names per non-null state, sorted by code point.

    By default each record adds its group name (repeats kept, null names
    skipped, so a state may list ``[]``), across all countries.  ``country``
    keeps one country only (``"us"`` gives a US-only report) and
    ``distinct`` lists each name once.  Names are first counted per
    ``(state, name)`` so the shuffle carries one row per distinct name rather
    than one per message.
    """
    rows = messages.where(F.col("group_state").isNotNull())
    if country is not None:
        rows = rows.where(F.col("group_country") == F.lit(country))
    pairs = rows.groupBy("group_state", "group_name").agg(F.count(F.lit(1)).alias("n"))
    return name_lists(pairs, ("group_state",), distinct)


def name_lists(pairs: DataFrame, by: tuple[str, ...], distinct: bool = False) -> DataFrame:
    """Fold ``(by..., group_name, n)`` counts into one sorted ``group_names`` list per ``by``."""
    named = F.when(F.col("group_name").isNotNull(), F.struct("group_name", "n"))
    grouped = pairs.groupBy(*by).agg(F.collect_list(named).alias("entries"))
    if distinct:
        names = F.array_sort(F.transform("entries", lambda e: e.getField("group_name")))
    else:
        names = names_from_counts(F.col("entries"))
    return grouped.select(*by, names.alias("group_names"))


def topic_counts(messages: DataFrame) -> DataFrame:
    """Listings per ``(country, topic)``: a topic listed twice in one message counts twice."""
    return (
        messages.where(F.col("group_country").isNotNull())
        .select("group_country", F.explode("topic_names").alias("group_topic"))
        .where(F.col("group_topic").isNotNull())
        .groupBy("group_country", "group_topic")
        .agg(F.count(F.lit(1)).alias("count"))
    )


def rank_topics(counts: DataFrame, by: tuple[str, ...] = ("group_country",)) -> DataFrame:
    """Number each group's topics 1, 2, ... by count descending, ties by topic ascending."""
    order = Window.partitionBy(*by).orderBy(F.col("count").desc(), F.col("group_topic").asc())
    return counts.withColumn("rank", F.row_number().over(order))


def top_topics(counts: DataFrame, k: int, by: tuple[str, ...] = ("group_country",)) -> DataFrame:
    """The ``k`` best-ranked topics of each group; Spark limits each group before the shuffle."""
    return rank_topics(counts, by).where(F.col("rank") <= k)


def top_topic_per_country(messages: DataFrame) -> DataFrame:
    """Report 3: each country's most listed topic, ties to the lower name."""
    return top_topics(topic_counts(messages), 1).drop("rank")


def country_hourly_counts(messages: DataFrame) -> DataFrame:
    """Messages per country and UTC hour of mtime over the whole log.

    Every sliding report window is a sum of these cells, so this small table
    can answer report 1 for any hour without rescanning the messages.
    """
    return (
        messages.where(F.col("mtime").isNotNull() & F.col("group_country").isNotNull())
        .select("group_country", instant(hour_floor_ms(F.col("mtime"))).alias("hour_start"))
        .where(F.col("hour_start").isNotNull())
        .groupBy("group_country", "hour_start")
        .agg(F.count(F.lit(1)).alias("count"))
    )


def events_per_country_from_hours(hourly: DataFrame, as_of, hours: int = 6) -> DataFrame:
    """Report 1 summed from ``country_hourly_counts`` cells instead of messages.

    The window is whole hours, so the cells inside it add up to exactly the
    report; a small hourly table then answers any report hour.
    """
    lo, hi = bounds(as_of, hours)
    inside = (epoch_ms(F.col("hour_start")) >= F.lit(lo)) & (epoch_ms(F.col("hour_start")) < F.lit(hi))
    return hourly.where(inside).groupBy("group_country").agg(F.sum("count").cast("bigint").alias("count"))


def group_share(messages: DataFrame) -> DataFrame:
    """Messages per UTC message hour, country and group, with the group's share of its country.

    Watches the skew a few busy groups put on the per-state and per-topic
    reports.  Counts are combined map-side per (hour, country, group) before
    the country totals are taken over the already-small result.
    """
    per_group = (
        messages.where(
            F.col("mtime").isNotNull() & F.col("group_country").isNotNull() & F.col("group_id").isNotNull()
        )
        .select(
            instant(hour_floor_ms(F.col("mtime"))).alias("hour_start"), "group_country", "group_id"
        )
        .where(F.col("hour_start").isNotNull())
        .groupBy("hour_start", "group_country", "group_id")
        .agg(F.count(F.lit(1)).alias("count"))
    )
    country = Window.partitionBy("hour_start", "group_country")
    with_total = per_group.withColumn("country_count", F.sum("count").over(country))
    return with_total.withColumn("share", F.col("count") / F.col("country_count"))


def late_arrivals(messages: DataFrame) -> DataFrame:
    """Per UTC arrival hour, messages by how late they arrived relative to their mtime.

    Runs start on whole hours, and the six-hour windows of six runs cover a
    message: those two to seven hours after the start of its hour.  ``lag`` is
    ``on_time`` if it arrived before the first of them, ``within_window`` if
    before the last, ``missed`` if no run counted it, ``ahead`` for an mtime after
    arrival and ``no_time`` for messages without one.  ``messages`` must carry the
    log ``timestamp``.  This is the data that decides how far back a report
    window must reach.
    """
    arrived, hour = epoch_ms(F.col("timestamp")), hour_floor_ms(F.col("mtime"))
    bucket = (
        F.when(F.col("mtime").isNull(), F.lit("no_time"))
        .when(F.col("mtime") > arrived, F.lit("ahead"))
        .when(arrived < hour + F.lit(2 * HOUR_MS), F.lit("on_time"))
        .when(arrived < hour + F.lit(7 * HOUR_MS), F.lit("within_window"))
        .otherwise(F.lit("missed"))
    )
    arrival_hour = F.timestamp_millis(hour_floor_ms(epoch_ms(F.col("timestamp"))))
    return messages.groupBy(arrival_hour.alias("arrival_hour"), bucket.alias("lag")).agg(
        F.count(F.lit(1)).alias("count")
    )
