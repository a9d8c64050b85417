"""Report documents, for one report hour or for every hour at once.

A document is the JSON object the report service returns::

    {"time_start": "22:00", "time_end": "4:00",
     "statistics": [{"ca": 165}, {"us": 539}, ...]}

``statistics`` holds one single-entry object per country (reports 1 and 3) or
state (report 2), sorted by that key.  Labels are clock hours modulo 24, not
zero-padded.  A window without messages gives ``"statistics": []``.

Folding happens in Spark: entries are pre-aggregated per key, so each
document's group holds one row per country or state, never one per message.

Many hours at once (``documents_for_hours``) follows what each hourly run
would have seen: a record counts for report hour ``A`` only when it arrived
(log ``timestamp``) before ``A``.  Records are first counted per arrival
hour, message hour and key; each such cell feeds at most six report hours,
which it is expanded to before the final sum.  The scan and the shuffle are
therefore one pass over the log whatever the number of hours.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rsvpkit.functions.messages import epoch_ms, hour_floor_ms
from rsvpkit.operators import reports, windows
from rsvpkit.schema import HOUR_MS

# Bytes of documents that one task hands out.  File writers buffer a hundred rows or more, whatever their size.
TASK_BYTES = 32 << 20
# A request counts for at least so many bytes.
REQUEST_BYTES = 1 << 10

# Window length in hours of each question.
QUESTION_HOURS = {1: windows.SIX_HOURS, 2: windows.THREE_HOURS, 3: windows.SIX_HOURS}


def _entry_json(counts: DataFrame, by: list[str]) -> DataFrame:
    """One JSON statistics entry per ``(by..., q, k1)`` from ``keyed_counts`` rows.

    Report 1 sums the counts, report 2 lists each name as often as it
    occurred (sorted, nulls skipped) and report 3 keeps the topic with the
    highest count, ties to the lower name (the minimum of ``(-count, topic)``).
    """
    per_key = counts.groupBy(*by, "q", "k1").agg(
        F.sum("n").alias("total"),
        F.collect_list(
            F.when((F.col("q") == 2) & F.col("k2").isNotNull(), F.struct(F.col("k2").alias("group_name"), "n"))
        ).alias("names"),
        F.min(F.when(F.col("q") == 3, F.struct((-F.col("n")).alias("neg"), F.col("k2").alias("topic")))).alias("top"),
    )
    entry = (
        F.when(F.col("q") == 1, F.to_json(F.create_map("k1", "total")))
        .when(F.col("q") == 2, F.to_json(F.create_map(F.col("k1"), reports.names_from_counts(F.col("names")))))
        .otherwise(F.to_json(F.create_map(F.col("k1"), F.create_map(F.col("top.topic"), -F.col("top.neg")))))
    )
    return per_key.select(*by, "q", "k1", entry.alias("entry"))


def _statistics(counts: DataFrame, by: list[str]) -> DataFrame:
    """``(by..., q, statistics)``: the JSON array of entries sorted by key."""
    entries = _entry_json(counts, by)
    folded = entries.groupBy(*by, "q").agg(F.array_sort(F.collect_list(F.struct("k1", "entry"))).alias("e"))
    joined = F.concat(F.lit("["), F.array_join(F.transform("e", lambda x: x["entry"]), ","), F.lit("]"))
    return folded.select(*by, "q", joined.alias("statistics"))


def _documents(frame: DataFrame, by: list[str], start: Column, end: Column) -> DataFrame:
    """Finish ``(by..., question, statistics)`` rows into documents; a missing report is ``[]``."""
    stats = F.coalesce(F.col("statistics"), F.lit("[]"))
    document = F.format_string('{"time_start":"%s","time_end":"%s","statistics":%s}', start, end, stats)
    return frame.select(
        *by, "question", start.alias("time_start"), end.alias("time_end"), document.alias("document")
    )


def _questions(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([(q, h) for q, h in QUESTION_HOURS.items()], "question int, hours int")


def documents_for_hour(messages: DataFrame, as_of: datetime | str | int, mode: str = "absolute") -> DataFrame:
    """Three rows ``(question, time_start, time_end, document)`` for one report hour.

    All three reports come from one pass over the messages and one shuffle;
    a report without rows still yields its document, with empty statistics.
    """
    inside = {q: windows.in_window(F.col("mtime"), as_of, hours, mode) for q, hours in QUESTION_HOURS.items()}
    stats = _statistics(keyed_counts(messages, [], inside[1], inside[2], inside[3]), [])
    frame = _questions(messages.sparkSession).join(stats.withColumnRenamed("q", "question"), "question", "left")
    report_hour = F.lit(windows.as_of_ms(as_of) // HOUR_MS)
    start = _clock_label(report_hour - F.col("hours") - F.lit(1))
    return _documents(frame, [], start, _clock_label(report_hour - F.lit(1)))


def _clock_label(hours_since_epoch: Column) -> Column:
    """``H:00`` of an hour count since the epoch, modulo 24, not zero-padded."""
    return F.concat(F.pmod(hours_since_epoch, F.lit(24)).cast("string"), F.lit(":00"))


# --- many report hours, each as its hourly run saw the log -----------------


def keyed_counts(rows: DataFrame, by: list[str], q1: Column, q2: Column, q3: Column) -> DataFrame:
    """Counts for all three reports in one aggregation: ``(by..., q, k1, k2, n)``.

    Each message adds an entry ``(1, country)`` when ``q1`` holds, ``(2,
    state, name)`` when ``q2`` holds and ``(3, country, topic)`` per non-null
    topic listing when ``q3`` holds.  One parse and one shuffle (combined
    map-side) then serve the three reports; their branches read the same
    exchange.
    """

    def entry(q: int, k1: Column, k2: Column) -> Column:
        return F.struct(F.lit(q).alias("q"), k1.cast("string").alias("k1"), k2.cast("string").alias("k2"))

    topics = F.filter(F.coalesce(F.col("topic_names"), F.array().cast("array<string>")), lambda t: t.isNotNull())
    entries = F.concat(
        F.array(F.when(q1 & F.col("group_country").isNotNull(), entry(1, F.col("group_country"), F.lit(None)))),
        F.array(F.when(q2 & F.col("group_state").isNotNull(), entry(2, F.col("group_state"), F.col("group_name")))),
        F.when(
            q3 & F.col("group_country").isNotNull(),
            F.transform(topics, lambda t: entry(3, F.col("group_country"), t)),
        ).otherwise(F.array().cast("array<struct<q:int,k1:string,k2:string>>")),
    )
    exploded = rows.select(*by, F.explode(F.filter(entries, lambda e: e.isNotNull())).alias("e"))
    return exploded.groupBy(*by, "e.q", "e.k1", "e.k2").agg(F.count(F.lit(1)).alias("n"))


def split_counts(counts: DataFrame, by: list[str]) -> dict[int, DataFrame]:
    """The per-question views of ``keyed_counts``, with their usual column names."""
    of = counts.where
    return {
        1: of(F.col("q") == 1).select(*by, F.col("k1").alias("group_country"), "n"),
        2: of(F.col("q") == 2).select(*by, F.col("k1").alias("group_state"), F.col("k2").alias("group_name"), "n"),
        3: of(F.col("q") == 3).select(*by, F.col("k1").alias("group_country"), F.col("k2").alias("group_topic"), "n"),
    }


def _window_hours(question: Column) -> Column:
    """Window length in hours of each row's question."""
    return F.when(question == 2, F.lit(QUESTION_HOURS[2])).otherwise(F.lit(QUESTION_HOURS[1]))


def arrival_counts(messages: DataFrame) -> DataFrame:
    """Counts per arrival hour ``t_h``, message hour ``m_h`` and report key: ``(t_h, m_h, q, k1, k2, n)``.

    ``messages`` must carry the log ``timestamp``.  Entries that cannot reach
    any report hour (a message more than a window older than its arrival)
    are dropped here, before the shuffle.
    """
    base = messages.where(F.col("mtime").isNotNull()).select(
        hour_floor_ms(epoch_ms(F.col("timestamp"))).alias("t_h"),
        hour_floor_ms(F.col("mtime")).alias("m_h"),
        "group_country",
        "group_state",
        "group_name",
        "topic_names",
    )

    def reachable(hours: int) -> Column:
        return F.col("m_h") >= F.col("t_h") - F.lit(hours * HOUR_MS)

    return keyed_counts(
        base,
        ["t_h", "m_h"],
        reachable(QUESTION_HOURS[1]),
        reachable(QUESTION_HOURS[2]),
        reachable(QUESTION_HOURS[3]),
    )


def arrival_cells(messages: DataFrame) -> dict[int, DataFrame]:
    """``arrival_counts`` split per question, with the usual column names."""
    return split_counts(arrival_counts(messages), ["t_h", "m_h"])


def _spread(cells: DataFrame, hours: Column, report_hours: DataFrame) -> DataFrame:
    """Attach each cell to the report hours it counts for, among ``report_hours``.

    A cell (t_h, m_h) counts for report hour A when A > arrival (A >= t_h + 1h)
    and m_h lies in [A - (hours + 1)h, A - 1h), i.e. A in
    [max(m_h + 2h, t_h + 1h), m_h + (hours + 1)h]: at most ``hours`` values.
    """
    lo = F.greatest(F.col("m_h") + F.lit(2 * HOUR_MS), F.col("t_h") + F.lit(HOUR_MS))
    hi = F.col("m_h") + (hours + F.lit(1)) * F.lit(HOUR_MS)
    spread = cells.withColumn("as_of_ms", F.explode(F.sequence(lo, hi, F.lit(HOUR_MS))))
    return spread.join(report_hours.select("as_of_ms"), "as_of_ms", "inner")


def hour_reports(cells: dict[int, DataFrame], report_hours: DataFrame) -> dict[int, DataFrame]:
    """Tidy reports keyed by ``as_of_ms`` for every hour of ``report_hours``, per question in ``cells``."""
    out = {}
    if 1 in cells:
        out[1] = (
            _spread(cells[1], F.lit(QUESTION_HOURS[1]), report_hours)
            .groupBy("as_of_ms", "group_country")
            .agg(F.sum("n").alias("count"))
        )
    if 2 in cells:
        pairs = (
            _spread(cells[2], F.lit(QUESTION_HOURS[2]), report_hours)
            .groupBy("as_of_ms", "group_state", "group_name")
            .agg(F.sum("n").alias("n"))
        )
        out[2] = reports.name_lists(pairs, ("as_of_ms", "group_state"))
    if 3 in cells:
        counts = (
            _spread(cells[3], F.lit(QUESTION_HOURS[3]), report_hours)
            .groupBy("as_of_ms", "group_country", "group_topic")
            .agg(F.sum("n").alias("count"))
        )
        out[3] = reports.top_topics(counts, 1, by=("as_of_ms", "group_country")).drop("rank")
    return out


def documents_for_hours(counts: DataFrame, report_hours: DataFrame) -> DataFrame:
    """``(as_of, question, time_start, time_end, document)`` for every report hour.

    ``counts`` are the ``arrival_counts`` of the log; ``report_hours`` has one
    row per hour in column ``as_of`` (TIMESTAMP, whole hours).  Hours without
    messages get an empty statistics array.
    """
    hours = report_hours.select("as_of", epoch_ms(F.col("as_of")).alias("as_of_ms")).distinct()
    reach = _spread(counts, _window_hours(F.col("q")), hours).drop("t_h", "m_h")
    per_hour = reach.groupBy("as_of_ms", "q", "k1", "k2").agg(F.sum("n").alias("n"))
    stats = _statistics(per_hour, ["as_of_ms"]).withColumnRenamed("q", "question")
    every = hours.select("as_of", "as_of_ms", F.explode(F.array(*[F.lit(q) for q in QUESTION_HOURS])).alias("question"))
    frame = every.join(stats, ["as_of_ms", "question"], "left")
    report_hour = F.floor(F.col("as_of_ms") / F.lit(HOUR_MS))
    start = _clock_label(report_hour - _window_hours(F.col("question")) - F.lit(1))
    return _documents(frame, ["as_of"], start, _clock_label(report_hour - F.lit(1)))


def fetch_documents(asked: DataFrame, stored: DataFrame, task_bytes: int = TASK_BYTES) -> DataFrame:
    """Each row of ``asked`` with the stored ``document`` of its ``report_hour`` and ``question``, null if there is none.

    A busy hour's document is large and may be asked for many times.  A document
    therefore travels once for each share of its requests, and the shares are dealt
    to as many tasks as the result has ``task_bytes``.
    """
    key = ["report_hour", "question"]
    sizes = stored.select(*key, F.octet_length("document").alias("size"))
    sized = asked.join(sizes, key, "left").withColumn("size", F.greatest("size", F.lit(REQUEST_BYTES)).cast("long"))
    tasks = -(-(sized.agg(F.sum("size")).first()[0] or 1) // task_bytes)
    others = [c for c in asked.columns if c not in key]
    # Everything is in a fixed order, so that a repeated task deals out the same rows.
    place = F.row_number().over(Window.partitionBy(*key).orderBy(*others)) - 1
    shares = sized.withColumn("share", F.floor(place * F.col("size") / task_bytes)).groupBy(*key, "share")
    requests = shares.agg(F.array_sort(F.collect_list(F.struct(*others))).alias("requests"))
    dealt = requests.join(stored.select(*key, "document"), key, "left").repartition(tasks)
    return dealt.select(*key, "document", F.inline("requests"))


def hour_range(spark: SparkSession, first_ms: int, last_ms: int) -> DataFrame:
    """One row per whole hour ``as_of`` from ``first_ms`` to ``last_ms`` inclusive."""
    return spark.range(first_ms // HOUR_MS, last_ms // HOUR_MS + 1).select(
        F.timestamp_millis(F.col("id") * F.lit(HOUR_MS)).alias("as_of")
    )


def log_hours(log: DataFrame) -> DataFrame:
    """Every hourly run the log spans: from the first whole hour after the first arrival
    to the first run whose window ends after the last arrival (last arrival hour + 2h)."""
    span = log.agg(
        F.min(epoch_ms(F.col("timestamp"))).alias("lo"), F.max(epoch_ms(F.col("timestamp"))).alias("hi")
    )
    first = hour_floor_ms(F.col("lo")) + F.lit(HOUR_MS)
    last = hour_floor_ms(F.col("hi")) + F.lit(2 * HOUR_MS)
    return span.select(
        F.explode(F.sequence(first, last, F.lit(HOUR_MS))).alias("as_of_ms")
    ).select(F.timestamp_millis("as_of_ms").alias("as_of"))
