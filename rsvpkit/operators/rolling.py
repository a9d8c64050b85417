"""Distinct events and members over any window of hours, from stored hourly sketches.

Distinct counts can't be added up: an event seen in two hours counts once.  HyperLogLog
sketches can be merged instead, so each country's hour is read once and every
window that holds it takes it from the store.  Merging a sketch with itself changes
nothing, so messages that are loaded twice, or a load that is repeated after it
broke off, leave every estimate as it was.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rsvpkit.functions.messages import epoch_ms, hour_floor_ms, utc_date
from rsvpkit.operators.windows import SIX_HOURS
from rsvpkit.schema import HOUR_MS

# A sketch has 2**14 registers: a standard error of 0.8 %, in 16 KB at most.
REGISTER_BITS = 14
COUNTED = {"events": "event_id", "members": "member_id"}
STORED = "hour_ms long, group_country string, events binary, members binary, message_date date"


def hourly_sketches(rsvps: DataFrame) -> DataFrame:
    """One row per ``hour_ms`` and country: a sketch of its event ids and one of its member ids.

    Messages without a country or a valid time are left out; null ids count nowhere.
    """
    timed = rsvps.withColumn("hour_ms", hour_floor_ms(F.col("mtime"))).where("hour_ms is not null and group_country is not null")
    sketches = (F.hll_sketch_agg(column, REGISTER_BITS).alias(name) for name, column in COUNTED.items())
    return timed.groupBy("hour_ms", "group_country").agg(*sketches)


class SketchStore:
    """Hourly sketches in a shared folder, by UTC date; several loads may hold parts of one hour."""

    def __init__(self, path: str):
        self.path = path

    def add(self, rsvps: DataFrame) -> None:
        """Add messages to the summaries, whatever hours they belong to."""
        rows = hourly_sketches(rsvps).withColumn("message_date", utc_date(F.col("hour_ms")))
        rows.repartition("message_date").write.mode("append").partitionBy("message_date").parquet(self.path)

    def read(self, spark: SparkSession) -> DataFrame:
        """The stored sketches; filters on ``message_date`` prune folders."""
        return spark.read.schema(STORED).parquet(self.path)


def distinct_counts(sketches: DataFrame, report_hours: DataFrame, hours: int = SIX_HOURS) -> DataFrame:
    """Estimated distinct ``events`` and ``members`` per report hour ``as_of`` and country.

    A report hour covers the ``hours`` whole hours that end one hour before it.
    Each stored sketch goes to the few report hours that cover it, where Spark merges
    them before and after the shuffle.
    """
    covering = F.explode(F.sequence(F.lit(2), F.lit(hours + 1)))
    spread = sketches.select("*", covering.alias("later")).withColumn("as_of_ms", F.col("hour_ms") + F.col("later") * F.lit(HOUR_MS))
    # One row per report hour, a few thousand for a log of months.
    wanted = report_hours.select("as_of", epoch_ms(F.col("as_of")).alias("as_of_ms"))
    merged = (F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name) for name in COUNTED)
    return spread.join(wanted, "as_of_ms").groupBy("as_of", "group_country").agg(*merged)
