"""The service's answer to every lookup asked, built in one pass and stored for single-row reads.

A lookup service answers each request from a keyed table.  The same few
arguments are asked again and again, so the answers are built ahead: one JSON text per
distinct endpoint and argument.  They are stored by endpoint and by a hash of
the argument, sorted by argument, so reading one opens one small file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rsvpkit.functions.messages import numeric_id
from rsvpkit.schema import TABLE_COLUMNS
from rsvpkit.sources.store import VersionedTable

ENDPOINTS = ("q1", "q2", "q3", "q4", "q5")
# Files per endpoint among which the arguments are dealt.
BUCKETS = 16
# Null fields are part of an answer.
_JSON = {"ignoreNullFields": "false"}


def distinct_lookups(requests: DataFrame) -> DataFrame:
    """Each endpoint and argument asked, with its number of ``requests``; q1 has no argument."""
    asked = requests.where(F.col("endpoint").isin(*ENDPOINTS))
    arg = F.when(F.col("endpoint") != "q1", F.col("arg"))
    return asked.groupBy("endpoint", arg.alias("arg")).agg(F.count("*").alias("requests"))


def _texts(values: str) -> Column:
    """A JSON array of the group's texts, ascending by code point."""
    return F.to_json(F.sort_array(F.collect_list(values)))


def _objects(order: str, fields: list[str]) -> Column:
    """A JSON array of the group's rows as objects, ascending by one of their columns."""
    rows = F.sort_array(F.collect_list(F.struct(F.col(order).alias("_order"), F.struct(*fields).alias("_row"))))
    return F.to_json(F.transform(rows, lambda r: r["_row"]), _JSON)


def _answered(asked: DataFrame, key: Column, table: DataFrame, table_key: str, answer: Column) -> DataFrame:
    """Lookups with the answer that ``table`` gives for their key; only keys asked for are gathered."""
    keyed = asked.withColumn("_key", key)
    wanted = keyed.select("_key").where(F.col("_key").isNotNull()).distinct()
    found = table.join(wanted, F.col(table_key) == F.col("_key"), "left_semi")
    answers = found.groupBy(F.col(table_key).alias("_key")).agg(answer.alias("answer"))
    return keyed.join(answers, "_key", "left").select("endpoint", "arg", "requests", "answer")


def lookup_answers(requests: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """One row per distinct lookup: ``endpoint``, ``arg``, ``requests`` and its JSON ``answer``.

    ``tables`` are the four keyed tables by name.  Arguments match exactly; ids
    must be ASCII digits.  An argument that finds nothing, null included, is answered with ``[]``.
    """
    asked = distinct_lookups(requests)

    def of(endpoint: str) -> DataFrame:
        return asked.where(F.col("endpoint") == endpoint)

    # q1 is a single lookup over one list, so both meet in one aggregation rather than in a join.
    countries = tables["cities"].select("group_country").distinct().withColumn("requests", F.lit(0).cast("long"))
    listed = countries.unionByName(of("q1").select("requests"), allowMissingColumns=True)
    listed = listed.agg(F.sum("requests").alias("requests"), _texts("group_country").alias("answer")).where("requests > 0")
    by_id, by_group = TABLE_COLUMNS["event_by_event_id"], TABLE_COLUMNS["event_by_group_id"]
    in_city = TABLE_COLUMNS["groups_by_city_and_group_id"]
    number, text = numeric_id(F.col("arg")), F.col("arg")
    answered = [
        listed.select(F.lit("q1").alias("endpoint"), F.lit(None).cast("string").alias("arg"), "requests", "answer"),
        _answered(of("q2"), text, tables["cities"], "group_country", _texts("group_city")),
        _answered(of("q3"), number, tables["event_by_event_id"], "event_id", _objects("event_id", by_id)),
        _answered(of("q4"), text, tables["groups_by_city_and_group_id"], "group_city", _objects("group_id", in_city)),
        _answered(of("q5"), number, tables["event_by_group_id"], "group_id", _objects("event_id", by_group)),
    ]
    out = answered[0]
    for more in answered[1:]:
        out = out.unionByName(more)
    return out.withColumn("answer", F.coalesce("answer", F.lit("[]")))


def _bucket(arg: Column) -> Column:
    return F.pmod(F.xxhash64(arg), F.lit(BUCKETS)).cast("int")


class AnswerStore:
    """Stored answers under ``root``, which any process can read while another replaces them."""

    def __init__(self, root: str):
        self._table = VersionedTable(root)

    def replace(self, answers: DataFrame) -> None:
        """Puts ``answers`` in place of all stored ones at once."""
        dealt = answers.withColumn("bucket", _bucket(F.col("arg"))).repartition("endpoint", "bucket")
        self._table.replace(
            answers.sparkSession, dealt.sortWithinPartitions("endpoint", "bucket", "arg"), by=["endpoint", "bucket"]
        )

    def read(self, spark: SparkSession) -> DataFrame:
        """All stored answers; none before the first were stored."""
        stored = self._table.read(spark)
        if stored is None:
            return spark.createDataFrame([], "endpoint string, arg string, requests bigint, answer string")
        return stored.select("endpoint", "arg", "requests", "answer")

    def answer(self, spark: SparkSession, endpoint: str, arg: str | None = None) -> str | None:
        """The stored answer to one lookup, or None if it was never asked before the answers were built.

        The endpoint and the argument's bucket name one folder, and the sorted
        argument narrows the read within its file.
        """
        row = self.lookup(spark, endpoint, arg).first()
        return None if row is None else row["answer"]

    def lookup(self, spark: SparkSession, endpoint: str, arg: str | None = None) -> DataFrame:
        """The stored row of one lookup."""
        stored = self._table.read(spark)
        if stored is None:
            return self.read(spark)
        wanted = F.lit(None if endpoint == "q1" else arg).cast("string")
        same = F.col("arg").isNull() if endpoint == "q1" or arg is None else F.col("arg") == wanted
        return stored.where((F.col("endpoint") == endpoint) & (F.col("bucket") == _bucket(wanted)) & same)
