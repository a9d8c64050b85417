"""Batch jobs over a folder of tables, one function per question the library answers.

Every function takes ``(spark, tables_dir)``: ``tables_dir`` holds the feed's
Parquet tables (``rsvp_log``, ``feed_lines``, ``event_store``,
``lookup_requests``, each ``<name>.parquet``).  Jobs that must persist
something (the quarantine table, the parsed message store, the report store,
the merged event store) write under the session's shared checkpoint folder
and return what they wrote, read back.

Report jobs answer for the report hour ``REPORT_AS_OF`` unless ``as_of`` is
given.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rsvpkit.functions.envelope import wrap_line
from rsvpkit.functions.messages import epoch_ms, hour_floor_ms
from rsvpkit.operators import (
    documents,
    history,
    lookups,
    merge,
    overlap,
    parse,
    reports,
    restate,
    rolling,
    spellings,
    tables,
    trends,
    windows,
)
from rsvpkit.schema import PARSED_COLUMNS
from rsvpkit.session import work_dir
from rsvpkit.sources import feed, store
from rsvpkit.sources.log import LogSource, log_records, read_log

# The report hour the entry points answer for, 05:00 UTC on 3 June 2026.
REPORT_AS_OF = "2026-06-03T05:00:00+00:00"

AsOf = datetime | str | int


def table_path(tables_dir: str, name: str) -> str:
    """Path of one table inside a tables folder."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def log_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The message log, every record."""
    return read_log(spark, LogSource(path=table_path(tables_dir, "rsvp_log")))


def messages(spark: SparkSession, tables_dir: str, keep: tuple[str, ...] = ("partition", "offset")) -> DataFrame:
    """Flat parsed messages of the whole log."""
    return parse.parse_log(log_table(spark, tables_dir), keep)


def _read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


# --- log, envelope and parsing ----------------------------------------------


def log_scan_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole log from the earliest offset: topic, partition, offset, arrival time, payload."""
    return log_records(log_table(spark, tables_dir))


def envelope_unwrap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each record's message text with the string-literal wrapping removed."""
    return parse.unwrapped(log_table(spark, tables_dir)).select("partition", "offset", "text")


def keepalive_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed feed lines without the empty keep-alive lines."""
    return feed.drop_keepalives(_read_table(spark, tables_dir, "feed_lines")).select("file_name", "line_no", "line")


def envelope_wrap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each non-empty landed line as the UTF-8 JSON string literal the publisher writes."""
    lines = feed.drop_keepalives(_read_table(spark, tables_dir, "feed_lines"))
    return lines.select("file_name", "line_no", wrap_line(F.col("line")).alias("value"))


def parse_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record as flat message columns; bad fields null, bad records all null."""
    return parse.parsed_message_rows(log_table(spark, tables_dir))


def corrupt_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records that are not fully valid messages, with a reason, written to a quarantine table."""
    quarantine = f"{work_dir(spark, 'quarantine', tables_dir)}/corrupt_records"
    parse.corrupt_records(log_table(spark, tables_dir)).write.mode("overwrite").parquet(quarantine)
    return spark.read.parquet(quarantine)


def ingest_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per log partition: all records, records that decode to a message, offset range."""
    return parse.partition_counts(log_table(spark, tables_dir))


def numeric_event_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw event ids and their 64-bit value when they are digits only."""
    return parse.numeric_event_ids(messages(spark, tables_dir))


def topic_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each message's topic names in order, ``[]`` when absent."""
    return parse.topic_names(parse.parse_log(log_table(spark, tables_dir), only_messages=True))


def message_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """UTC date-time text and hour of day of each message time."""
    return parse.message_time(messages(spark, tables_dir))


def required_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which needed fields each record carries."""
    return parse.required_fields(messages(spark, tables_dir))


def parsed_message_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse the log once into a table partitioned by message date; a rerun replaces it."""
    target = f"{work_dir(spark, 'parsed_messages', tables_dir)}/messages"
    write_parsed_store(parse.parsed_message_rows(log_table(spark, tables_dir)), target)
    return read_parsed_store(spark, target)


def write_parsed_store(rows: DataFrame, target: str) -> None:
    """Write flat messages partitioned by UTC message date, replacing the table."""
    # No shuffle: a log split holds a stretch of offsets, so each task writes
    # files for the one or two dates it covers; the record cap bounds file size.
    (
        parse.with_message_date(rows)
        .write.mode("overwrite")
        .option("maxRecordsPerFile", 5_000_000)
        .partitionBy("message_date")
        .parquet(target)
    )


def read_parsed_store(spark: SparkSession, target: str) -> DataFrame:
    """The parsed message store; filters on message_date prune whole folders."""
    return spark.read.parquet(target).select(*PARSED_COLUMNS, F.col("message_date").cast("date"))


def stored_window(spark: SparkSession, target: str, as_of: AsOf, hours: int) -> DataFrame:
    """Messages of one report window read from the parsed store.

    The date predicate prunes every folder outside the window and the mtime
    bounds reach the Parquet reader, so a report reads hours of data rather
    than the whole log: the way to run reports at scale.
    """
    lo, hi = windows.bounds(as_of, hours)
    return windows.window(read_parsed_store(spark, target).where(windows.date_range(lo, hi)), as_of, hours)


# --- keyed tables -------------------------------------------------------------


def cities_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct (country, city) pairs seen in messages."""
    return tables.cities_table(messages(spark, tables_dir))


def events_by_group_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest version of each (group_id, event_id)."""
    return tables.events_by_group_table(messages(spark, tables_dir))


def events_by_id_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest version of each numeric event id."""
    return tables.events_by_id_table(messages(spark, tables_dir))


def groups_by_city_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each group seen in each city, with its latest name."""
    return tables.groups_by_city_table(messages(spark, tables_dir))


def latest_per_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The winning record of each numeric event id."""
    return tables.winning_records(messages(spark, tables_dir))


def canonical_cities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every spelling in the cities table with the city's canonical country and name."""
    return spellings.canonical_cities(messages(spark, tables_dir))


def event_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every event's successive names and start times, with the period each was valid."""
    return history.event_history(messages(spark, tables_dir))


def related_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten groups whose attendees overlap most with each group's own."""
    target = f"{work_dir(spark, 'related_groups', tables_dir)}/attendance"
    # The log is parsed once; the pairs, the sizes and the split of busy members all read the small result.
    overlap.attendance(parse.parse_rsvps(log_table(spark, tables_dir))).write.mode("overwrite").parquet(target)
    return overlap.related_groups(spark.read.parquet(target))


# --- lookups --------------------------------------------------------------------


def _requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _read_table(spark, tables_dir, "lookup_requests")


def list_countries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lookup 1: countries with at least one city."""
    return lookups.list_countries(cities_table(spark, tables_dir))


def cities_in_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lookup 2 for every ``q2`` request."""
    return lookups.cities_in_country(_requests(spark, tables_dir), cities_table(spark, tables_dir))


def event_details(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lookup 3 for every ``q3`` request."""
    return lookups.event_details(_requests(spark, tables_dir), events_by_id_table(spark, tables_dir))


def groups_in_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lookup 4 for every ``q4`` request."""
    return lookups.groups_in_city(_requests(spark, tables_dir), groups_by_city_table(spark, tables_dir))


def events_of_group(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lookup 5 for every ``q5`` request."""
    return lookups.events_of_group(_requests(spark, tables_dir), events_by_group_table(spark, tables_dir))


# --- windows --------------------------------------------------------------------


def _window_rows(spark: SparkSession, tables_dir: str, hours: int, mode: str, as_of: AsOf) -> DataFrame:
    rows = messages(spark, tables_dir).select("partition", "offset", "mtime")
    return windows.window(rows, as_of, hours, mode)


def window_6h(spark: SparkSession, tables_dir: str, as_of: AsOf = REPORT_AS_OF) -> DataFrame:
    """Messages of the six whole hours ending one hour before the report hour."""
    return _window_rows(spark, tables_dir, windows.SIX_HOURS, "absolute", as_of)


def window_3h(spark: SparkSession, tables_dir: str, as_of: AsOf = REPORT_AS_OF) -> DataFrame:
    """Messages of the three whole hours ending one hour before the report hour."""
    return _window_rows(spark, tables_dir, windows.THREE_HOURS, "absolute", as_of)


def window_hour_of_day(spark: SparkSession, tables_dir: str, as_of: AsOf = REPORT_AS_OF) -> DataFrame:
    """Messages in the six report clock hours on any day."""
    return _window_rows(spark, tables_dir, windows.SIX_HOURS, "hour_of_day", as_of)


def window_3h_hour_of_day(spark: SparkSession, tables_dir: str, as_of: AsOf = REPORT_AS_OF) -> DataFrame:
    """Messages in the three report clock hours on any day."""
    return _window_rows(spark, tables_dir, windows.THREE_HOURS, "hour_of_day", as_of)


def _in_window(spark: SparkSession, tables_dir: str, hours: int, mode: str, as_of: AsOf) -> DataFrame:
    return windows.window(messages(spark, tables_dir), as_of, hours, mode)


# --- reports --------------------------------------------------------------------


def events_per_country(spark: SparkSession, tables_dir: str, as_of: AsOf = REPORT_AS_OF) -> DataFrame:
    """Report 1: RSVP messages per country over the six-hour window."""
    return reports.events_per_country(_in_window(spark, tables_dir, 6, "absolute", as_of))


def events_per_country_hour_of_day(spark: SparkSession, tables_dir: str, as_of: AsOf = REPORT_AS_OF) -> DataFrame:
    """Report 1 with clock-hour windows on any day."""
    return reports.events_per_country(_in_window(spark, tables_dir, 6, "hour_of_day", as_of))


def distinct_events_per_country(spark: SparkSession, tables_dir: str, as_of: AsOf = REPORT_AS_OF) -> DataFrame:
    """Report 1 counting distinct event ids."""
    return reports.distinct_events_per_country(_in_window(spark, tables_dir, 6, "absolute", as_of))


def approx_distinct_events_per_country(
    spark: SparkSession, tables_dir: str, as_of: AsOf = REPORT_AS_OF
) -> DataFrame:
    """Report 1 estimating distinct event ids with a sketch."""
    return reports.approx_distinct_events_per_country(_in_window(spark, tables_dir, 6, "absolute", as_of))


def groups_per_state(spark: SparkSession, tables_dir: str, as_of: AsOf = REPORT_AS_OF) -> DataFrame:
    """Report 2: group names per state, one per message, over three hours."""
    return reports.groups_per_state(_in_window(spark, tables_dir, 3, "absolute", as_of))


def groups_per_state_hour_of_day(spark: SparkSession, tables_dir: str, as_of: AsOf = REPORT_AS_OF) -> DataFrame:
    """Report 2 with clock-hour windows on any day."""
    return reports.groups_per_state(_in_window(spark, tables_dir, 3, "hour_of_day", as_of))


def groups_per_us_state(spark: SparkSession, tables_dir: str, as_of: AsOf = REPORT_AS_OF) -> DataFrame:
    """Report 2 for US states only, each group name once."""
    return reports.groups_per_state(_in_window(spark, tables_dir, 3, "absolute", as_of), country="us", distinct=True)


def distinct_groups_per_state(spark: SparkSession, tables_dir: str, as_of: AsOf = REPORT_AS_OF) -> DataFrame:
    """Report 2 with distinct group names, any country."""
    return reports.groups_per_state(_in_window(spark, tables_dir, 3, "absolute", as_of), distinct=True)


def topic_counts(spark: SparkSession, tables_dir: str, as_of: AsOf = REPORT_AS_OF) -> DataFrame:
    """Topic listings per country over the six-hour window."""
    return reports.topic_counts(_in_window(spark, tables_dir, 6, "absolute", as_of))


def topic_ranks(spark: SparkSession, tables_dir: str, as_of: AsOf = REPORT_AS_OF) -> DataFrame:
    """Each country's topics ranked by falling count."""
    return reports.rank_topics(topic_counts(spark, tables_dir, as_of))


def top_topic_per_country(spark: SparkSession, tables_dir: str, as_of: AsOf = REPORT_AS_OF) -> DataFrame:
    """Report 3: each country's most listed topic."""
    return reports.top_topic_per_country(_in_window(spark, tables_dir, 6, "absolute", as_of))


def top_topic_per_country_hour_of_day(
    spark: SparkSession, tables_dir: str, as_of: AsOf = REPORT_AS_OF
) -> DataFrame:
    """Report 3 with clock-hour windows on any day."""
    return reports.top_topic_per_country(_in_window(spark, tables_dir, 6, "hour_of_day", as_of))


def top_topics_per_country_k(
    spark: SparkSession, tables_dir: str, as_of: AsOf = REPORT_AS_OF, k: int = 3
) -> DataFrame:
    """The ``k`` most listed topics of each country."""
    return reports.top_topics(topic_counts(spark, tables_dir, as_of), k)


def country_hourly_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages per country and UTC hour over the whole log."""
    return reports.country_hourly_counts(messages(spark, tables_dir))


def hot_group_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each group's messages per hour and its share of its country's messages that hour."""
    return reports.group_share(messages(spark, tables_dir))


def late_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages per arrival hour by lateness: what each hourly run could and could not count."""
    return reports.late_arrivals(messages(spark, tables_dir, keep=("partition", "offset", "timestamp")))


# --- documents and the report store ---------------------------------------------


def report_documents(spark: SparkSession, tables_dir: str, as_of: AsOf = REPORT_AS_OF) -> DataFrame:
    """The three report documents of one hour."""
    return documents.documents_for_hour(messages(spark, tables_dir), as_of)


def report_documents_hour_of_day(spark: SparkSession, tables_dir: str, as_of: AsOf = REPORT_AS_OF) -> DataFrame:
    """The three report documents of one hour, clock-hour windows on any day."""
    return documents.documents_for_hour(messages(spark, tables_dir), as_of, mode="hour_of_day")


def report_store_path(spark: SparkSession, tables_dir: str) -> str:
    """Where the report documents of a log are stored."""
    return f"{work_dir(spark, 'reports', tables_dir)}/store"


def hourly_report_batch(spark: SparkSession, tables_dir: str, as_of: AsOf = REPORT_AS_OF) -> DataFrame:
    """Build one hour's three documents from the whole log and store them; a rerun replaces them."""
    target = report_store_path(spark, tables_dir)
    as_of_ts = F.timestamp_millis(F.lit(windows.as_of_ms(as_of)))
    docs = documents.documents_for_hour(messages(spark, tables_dir), as_of)
    keyed = docs.select(*store.keys_of(as_of_ts, F.col("question")), "document")
    store.write_reports(keyed, target)
    key = keyed.select("question", "report_date", "report_hour").distinct()
    stored = store.read_reports(spark, target).join(key, ["question", "report_date", "report_hour"], "left_semi")
    return stored.select(
        "question",
        "report_date",
        "report_hour",
        F.get_json_object("document", "$.time_start").alias("time_start"),
        F.get_json_object("document", "$.time_end").alias("time_end"),
        "document",
    )


def _arrival_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return documents.arrival_counts(messages(spark, tables_dir, keep=("partition", "offset", "timestamp")))


def hourly_reports_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every hourly run's three documents in one pass, each from the records that had arrived."""
    hours = documents.log_hours(log_table(spark, tables_dir))
    docs = documents.documents_for_hours(_arrival_counts(spark, tables_dir), hours)
    target = f"{work_dir(spark, 'hourly_reports', tables_dir)}/store"
    store.write_reports(docs.select(*store.keys_of(F.col("as_of"), F.col("question")), "document"), target)
    stored = store.read_reports(spark, target)
    return _with_as_of(stored)


def _with_as_of(stored: DataFrame) -> DataFrame:
    """Stored documents keyed back by their report hour."""
    hours = F.unix_date("report_date").cast("long") * 24 + F.col("report_hour")
    as_of = F.timestamp_millis(hours * 3600000)
    return stored.select(
        as_of.alias("as_of"),
        "question",
        F.get_json_object("document", "$.time_start").alias("time_start"),
        F.get_json_object("document", "$.time_end").alias("time_end"),
        "document",
    )


def report_fetch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Answer each report request with the stored report of its number and hour."""
    requests = lookups.requests_for(_requests(spark, tables_dir), "report")
    valid = F.col("arg").isin("1", "2", "3")
    asked = requests.select(
        "request_id",
        F.when(valid, F.col("arg").cast("int")).alias("question"),
        F.timestamp_millis(hour_floor_ms(epoch_ms(F.col("requested_at")))).alias("report_hour"),
    )
    hours = asked.where(F.col("question").isNotNull()).select(F.col("report_hour").alias("as_of")).distinct()
    docs = documents.documents_for_hours(_arrival_counts(spark, tables_dir), hours)
    target = f"{work_dir(spark, 'report_fetch', tables_dir)}/store"
    store.write_reports(docs.select(*store.keys_of(F.col("as_of"), F.col("question")), "document"), target)
    stored = _with_as_of(store.read_reports(spark, target)).select(
        F.col("as_of").alias("report_hour"), "question", "document"
    )
    return documents.fetch_documents(asked, stored).select(
        "request_id",
        "question",
        "report_hour",
        "document",
        F.when(F.col("question").isNull(), F.lit("Wrong number of question")).alias("error"),
    )


def rolling_distinct_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct events and members per country for every report hour, from stored hourly sketches."""
    log = log_table(spark, tables_dir)
    summaries = rolling.SketchStore(f"{work_dir(spark, 'rolling_distinct_counts', tables_dir)}/sketches")
    summaries.add(parse.parse_rsvps(log))
    return rolling.distinct_counts(summaries.read(spark), documents.log_hours(log))


def trending_topics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each country's three topics that rose most above their share of the day before, for every report hour."""
    log = log_table(spark, tables_dir)
    return trends.trending_topics(trends.hourly_listings(parse.parse_log(log)), documents.log_hours(log))


def report_restatement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store every hour's reports as its run saw the log, then replace those that late messages made wrong."""
    root = work_dir(spark, "report_restatement", tables_dir)
    arrived = ["partition", "offset", "timestamp"]
    write_parsed_store(parse.parse_log(log_table(spark, tables_dir), keep=arrived), f"{root}/messages")
    parsed = spark.read.parquet(f"{root}/messages")
    docs = documents.documents_for_hours(documents.arrival_counts(parsed), documents.log_hours(parsed))
    store.write_reports(docs.select(*store.keys_of(F.col("as_of"), F.col("question")), "document"), f"{root}/store")
    return restate.restate_reports(spark, parsed, f"{root}/store", store.VersionedTable(f"{root}/changes"))


# --- stored event table ------------------------------------------------------------


def event_store_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert the log's event versions into the stored event table, replacing it."""
    root = work_dir(spark, "event_store", tables_dir)
    target = store.VersionedTable(f"{root}/event_store")
    current = target.read(spark)
    if current is None:
        current = _read_table(spark, tables_dir, "event_store")
    # The merge reads the log's keys and its rows: parse the log once, down to one version per key.
    newest = tables.latest_per_key(tables.event_versions(messages(spark, tables_dir)), ["group_id", "event_id"])
    newest.write.mode("overwrite").parquet(f"{root}/newest")
    merged = merge.merge_event_store(current, spark.read.parquet(f"{root}/newest"))
    target.replace(spark, merged)
    return target.read(spark)
