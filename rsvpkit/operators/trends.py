"""Topics that are listed more than their share of the day before.

A ranking by count names the same favourites hour after hour.  Here a topic's listings
in the report window are held against those of the 24 hours before it, relative to
all listings of the country, and ranked by the evidence of a rise (log-likelihood ratio).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rsvpkit.functions.messages import epoch_ms, hour_floor_ms
from rsvpkit.operators.windows import SIX_HOURS
from rsvpkit.schema import HOUR_MS

TOP = 3
DAY = 24


def hourly_listings(messages: DataFrame) -> DataFrame:
    """Listings per ``hour_ms``, country and topic; a topic listed twice in a message counts twice."""
    listed = messages.select(hour_floor_ms(F.col("mtime")).alias("hour_ms"), "group_country", F.explode("topic_names").alias("group_topic"))
    return listed.dropna().groupBy("hour_ms", "group_country", "group_topic").agg(F.count("*").alias("count"))


def trending_topics(listings: DataFrame, report_hours: DataFrame, top: int = TOP) -> DataFrame:
    """The topics of each report hour ``as_of`` and country with the highest ``score``, ranked from 1.

    ``count`` is a topic's listings in the six-hour window and ``expected`` what its share
    of window and day before together would give.  Only topics above that take part;
    scores that are equal to six decimals tie, to the lower topic.
    """
    covering = F.explode(F.sequence(F.lit(2), F.lit(1 + SIX_HOURS + DAY)))
    spread = listings.select("*", covering.alias("later")).withColumn("as_of_ms", F.col("hour_ms") + F.col("later") * F.lit(HOUR_MS))
    wanted = report_hours.select("as_of", epoch_ms(F.col("as_of")).alias("as_of_ms"))
    recent = F.col("later") <= 1 + SIX_HOURS
    counts = spread.join(wanted, "as_of_ms").groupBy("as_of", "group_country", "group_topic").agg(
        F.sum(F.when(recent, F.col("count")).otherwise(0)).alias("now"), F.sum(F.when(recent, 0).otherwise(F.col("count"))).alias("before")
    )
    country = Window.partitionBy("as_of", "group_country")
    now, before = F.col("now"), F.col("before")
    totals = counts.withColumn("all_now", F.sum("now").over(country)).withColumn("all_before", F.sum("before").over(country))
    rising = totals.where(now * F.col("all_before") > before * F.col("all_now"))
    expected = rising.withColumn("expected", F.col("all_now") * (now + before) / (F.col("all_now") + F.col("all_before")))
    fallen = F.when(before > 0, before * F.log(before / (now + before - F.col("expected")))).otherwise(0.0)
    scored = expected.withColumn("score", 2 * (now * F.log(now / F.col("expected")) + fallen))
    rank = F.row_number().over(country.orderBy(F.round("score", 6).desc(), "group_topic"))
    ranked = scored.withColumn("rank", rank).where(F.col("rank") <= top)
    return ranked.select("as_of", "group_country", "group_topic", "rank", now.alias("count"), "expected", "score")
