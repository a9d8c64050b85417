"""One spelling for every city, however the feed writes it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rsvpkit.operators.tables import city_pairs

_OUTER_SPACE = r"\A\p{IsWhite_Space}+|\p{IsWhite_Space}+\z"


def trimmed(text: Column) -> Column:
    """The text without leading and trailing white space of any script."""
    return F.regexp_replace(text, _OUTER_SPACE, "")


def canonical_cities(messages: DataFrame) -> DataFrame:
    """Each country and city as spelled in the cities table, with the canonical pair.

    Spellings that differ only in case or outer white space name the same city.  The
    country is written in lower case; of the city's trimmed spellings the one that most messages
    carry is chosen, ties going to the lower in code-point order.
    """
    spelled = city_pairs(messages).groupBy("group_country", "group_city").agg(F.count("*").alias("n"))
    spelled = spelled.select(
        "*", F.lower(trimmed(F.col("group_country"))).alias("canonical_country"), trimmed(F.col("group_city")).alias("city")
    )
    same = ["canonical_country", F.lower("city")]
    carried = spelled.withColumn("carried", F.sum("n").over(Window.partitionBy("canonical_country", "city")))
    chosen = F.first("city").over(Window.partitionBy(*same).orderBy(F.col("carried").desc(), "city"))
    return carried.select("group_country", "group_city", "canonical_country", chosen.alias("canonical_city"))
