"""Groups that share members, for recommending further groups."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Groups of one member that meet in one task; a member of more has them dealt to several blocks.
BLOCK = 1000


def attendance(rsvps: DataFrame) -> DataFrame:
    """Distinct ``member_id`` and ``group_id`` where the member said yes to any of the group's events."""
    yes = rsvps.where((F.col("response") == "yes") & F.col("member_id").isNotNull() & F.col("group_id").isNotNull())
    return yes.select("member_id", "group_id").distinct()


def shared_members(attends: DataFrame, block: int = BLOCK) -> DataFrame:
    """How many members two groups share: ``low``, ``high`` (the greater group id) and ``shared_members``.

    A member of many groups makes many pairs.  Such a member's groups are dealt to blocks, and
    every two blocks meet under a key of their own.
    """
    busy = attends.groupBy("member_id").agg(F.ceil(F.count("*") / block).cast("int").alias("blocks")).where("blocks > 1")
    dealt = attends.join(busy, "member_id", "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    own, every = F.pmod(F.xxhash64("group_id"), "blocks").cast("int"), F.sequence(F.lit(0), F.col("blocks") - 1)
    low = dealt.select("member_id", F.col("group_id").alias("low"), own.alias("a"), F.explode(every).alias("b"))
    high = dealt.select("member_id", F.col("group_id").alias("high"), own.alias("b"), F.explode(every).alias("a"))
    pairs = low.join(high, ["member_id", "a", "b"]).where("low < high")
    return pairs.groupBy("low", "high").agg(F.count("*").alias("shared_members"))


def related_groups(attends: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` groups whose attendees overlap most with each group's own.

    ``attends`` is as :func:`attendance` returns it.  ``similarity`` is the shared members' part of all who attend
    either group; ties go to the lower ``related_group_id``.
    """
    sizes = attends.groupBy("group_id").agg(F.count("*").alias("members"))
    pairs = shared_members(attends)
    both = pairs.select(F.col("low").alias("group_id"), F.col("high").alias("related_group_id"), "shared_members").unionByName(
        pairs.select(F.col("high").alias("group_id"), F.col("low").alias("related_group_id"), "shared_members")
    )
    related = sizes.select(F.col("group_id").alias("related_group_id"), F.col("members").alias("related_members"))
    either = F.col("members") + F.col("related_members") - F.col("shared_members")
    scored = both.join(sizes, "group_id").join(related, "related_group_id")
    scored = scored.withColumn("similarity", F.col("shared_members") / either)
    order = Window.partitionBy("group_id").orderBy(F.col("similarity").desc(), "related_group_id")
    ranked = scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("group_id", "related_group_id", "shared_members", "similarity", "rank")
