"""Mixing sources to target weights by Pareto order sampling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rsvpkit.llm.ordering import with_positions
from rsvpkit.llm.storage import saved

# Steps of preference in each doubling: documents within a step share one repeat rate.
STEPS_PER_DOUBLING = 8


def word_count(text: Column) -> Column:
    """The number of words, which are runs of characters other than ASCII white space; none in a null text."""
    # Each word but one at the very start follows white space, so counting starts needs no list of words.
    return F.coalesce(F.regexp_count(F.concat(F.lit(" "), text), F.lit(r"[\x20\x09-\x0D][^\x20\x09-\x0D]")), F.lit(0)).cast(
        "long"
    )


def shared_out(parts: DataFrame, whole: Sequence[str], amount: Column) -> DataFrame:
    """Adds ``given``: each part's share by ``weight`` of its whole's ``amount``, at most its ``cap``.

    What a part cannot take is shared again among the others by weight.  The
    outcome has a closed form: parts fill up in the order of cap to weight, and all
    before the first that stays below its cap are full.  ``parts`` has one row per
    part, never one per document.
    """
    fullness = F.coalesce(F.try_divide("cap", "weight"), F.lit(float("inf")))
    by_fullness = Window.partitionBy(*whole).orderBy("_fullness", *(c for c in parts.columns if c not in whole))
    before = by_fullness.rowsBetween(Window.unboundedPreceding, -1)
    onward = by_fullness.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    level = F.try_divide(amount - F.coalesce(F.sum("cap").over(before), F.lit(0.0)), F.sum("weight").over(onward))
    ranked = parts.withColumn("_fullness", fullness).withColumn("_level", level)
    # The level at which the first part stays below its cap, the highest such level, holds for all parts.
    open_level = F.max(F.when(F.col("_level") < F.col("_fullness"), F.col("_level"))).over(Window.partitionBy(*whole))
    given = F.least(F.col("cap"), F.coalesce(F.col("weight") * open_level, F.col("cap")))
    return ranked.withColumn("given", given).drop("_fullness", "_level")


def _uniform(*columns: str) -> Column:
    """A number above 0 and below 1 that depends on the values alone."""
    return (F.shiftrightunsigned(F.xxhash64(*columns), 12).cast("double") + 0.5) / float(1 << 52)


def mix_sources(
    documents: DataFrame,
    weights: Sequence[float],
    share: float,
    max_copies: int,
    preference: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """How often the mix takes every document.

    The sources, in code-point order with null last, weigh ``weights`` in turn,
    repeating.  They share ``share`` times the words of all documents by weight; a
    source's target stops at ``max_copies`` times its own words, and the
    excess goes to the others.  Within a source, the expected copies of a document grow
    in proportion to its ``preference`` (a positive number; null or absent: 1), with the same limit.

    The whole part of a document's expected copies is certain.  The rest is the
    chance of one more copy: documents are ranked by random odds divided by
    the odds of that chance (Pareto order sampling) and taken from the top until the
    source's target is met, to within half a document.

    Returns ``doc_id``, ``source``, ``size`` (words), ``source_size``, ``target`` (of the
    source), ``copies`` and ``taken`` (words taken, repeats counted).  A document without words is
    never taken.  Rows with equal ids are separate documents that are told apart by text; full copies of a
    row tie, and any of them may be the one taken more often.  The random numbers are hashes of id, text and
    ``seed``, so a rerun takes the same.
    """
    liking = F.coalesce(preference, F.lit(1.0)) if preference is not None else F.lit(1.0)
    level = F.round(F.log2(liking.cast("double")) * STEPS_PER_DOUBLING).cast("int")
    sized = saved(
        documents.select(
            "doc_id",
            "source",
            word_count(F.col("text")).alias("size"),
            F.coalesce(level, F.lit(0)).alias("level"),
            F.xxhash64("text").alias("text_hash"),
        ),
        "sizes",
    )
    parts = sized.groupBy("source", "level").agg(F.sum("size").alias("part_size"))
    sources = parts.groupBy("source").agg(F.sum("part_size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    in_turn = F.array(*(F.lit(float(w)) for w in weights))
    sources = sources.withColumn("source_no", place).select(
        "*",
        F.element_at(in_turn, (F.col("source_no") % len(weights) + 1).cast("int")).alias("weight"),
        (F.col("source_size") * float(max_copies)).alias("cap"),
        (F.sum("source_size").over(Window.partitionBy()) * float(share)).alias("all"),
    )
    targets = shared_out(sources, [], F.col("all")).select(
        F.col("source").alias("of_source"), "source_no", "source_size", F.col("given").alias("target")
    )
    parts = parts.join(targets, F.col("source").eqNullSafe(F.col("of_source"))).select(
        "of_source",
        F.col("level").alias("of_level"),
        "source_no",
        "source_size",
        "target",
        "part_size",
        (F.col("part_size") * float(max_copies)).alias("cap"),
        (F.col("part_size") * F.pow(F.lit(2.0), F.col("of_level") / STEPS_PER_DOUBLING)).alias("weight"),
    )
    rates = shared_out(parts, ["source_no"], F.col("target"))
    expected = F.coalesce(F.try_divide("given", "part_size"), F.lit(0.0))
    # A rate that is whole but for rounding is whole.
    expected = F.when(F.abs(expected - F.round(expected)) < 1e-9, F.round(expected)).otherwise(expected)
    certain = F.sum(F.floor(expected) * F.col("part_size")).over(Window.partitionBy("source_no"))
    columns = ["of_source", "of_level", "source_no", "source_size", "target"]
    rates = saved(rates.select(*columns, expected.alias("rate"), (F.col("target") - certain).alias("open")), "rates")
    return _sampled(sized, rates, seed)


def _sampled(sized: DataFrame, rates: DataFrame, seed: int) -> DataFrame:
    """Every document with its certain copies, and one more for those at the top of their source's order."""
    joined = sized.join(rates, F.col("source").eqNullSafe(F.col("of_source")) & (F.col("level") == F.col("of_level")))
    chance = F.col("rate") - F.floor("rate")
    luck = _uniform("doc_id", "text_hash", "seed")
    odds = luck / (1 - luck) * (1 - chance) / F.greatest(chance, F.lit(1e-12))
    ranked = joined.withColumn("seed", F.lit(seed)).select(
        "doc_id",
        "source",
        "size",
        "source_no",
        "source_size",
        "target",
        "open",
        F.floor("rate").alias("certain"),
        # Sources lie one after the other; odds from 0 to infinity become places from 0 to 1 within each.
        (F.col("source_no") + odds / (1 + odds) * 0.999).alias("place"),
        F.when(chance > 0, F.col("size")).otherwise(F.lit(0)).alias("in_order"),
    )
    placed, _, _ = with_positions(saved(ranked, "ranked"), "place", "doc_id", "in_order")
    placed = saved(placed, "placed")
    starts = placed.groupBy("source_no").agg(F.min("amount_before").alias("start"))
    middle = F.col("amount_before") - F.col("start") + F.col("in_order") / 2
    copies = F.col("certain") + F.when((F.col("in_order") > 0) & (middle < F.col("open")), 1).otherwise(0)
    return placed.join(starts, "source_no").select(
        "doc_id",
        "source",
        "size",
        "source_size",
        "target",
        F.when(F.col("size") > 0, copies).otherwise(0).cast("int").alias("copies"),
        F.when(F.col("size") > 0, copies * F.col("size")).otherwise(0).cast("long").alias("taken"),
    )
