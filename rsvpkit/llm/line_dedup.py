"""Removing lines that repeat an earlier line, word for word or nearly.

This is an exact set-similarity join over the sets of a line's words.  Words are
ordered by rarity, so that two similar lines must share one of the few rarest
words at their front.  Length, position and a 128-bit summary of each set rule
out nearly all other pairs, and the rest are verified.  All of it is DataFrame work.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rsvpkit.llm.storage import saved

SIMILARITY = 0.8
# Words are counted by hash bucket: a fixed number of counts, small enough to be a
# constant in the plan.  Words that are common in the corpus stand out in them.
COUNT_BUCKETS = 1 << 16
# Grades of rarity, which take the upper bits of a word's token.
GRADES, TOKEN_BITS = 128, 56
# Lines of a key that the others are compared with first: the earliest of each of this many parts.
HEADS = 4
# 64-bit cells of the filter that spares reading lines which nothing resembles.
FILTER_CELLS = 1 << 17

LINE = ["doc_id", "line_no"]
MATCH = ["match_doc_id", "match_line_no"]
# A set's size and the two halves of its summary.
SET = ["size", "bits", "more_bits"]


def _lines(documents: DataFrame) -> DataFrame:
    """Every line that has words: its place and its text."""
    lines = documents.where("doc_id is not null").select("doc_id", F.posexplode(F.split("text", "\n")).alias("line_no", "line"))
    return lines.where(F.col("line").rlike(r"\S"))


def _split(text: str) -> Column:
    """The words of a column in lower case, with empty ones wherever white space adjoins other white space."""
    words = F.lower(text)
    # Splitting at one fixed character is much cheaper than at a pattern.
    for space in "\t\n\x0b\f\r":
        words = F.replace(words, F.lit(space), F.lit(" "))
    return F.split(words, " ")


def _words() -> Column:
    """The 64-bit hashes of a line's distinct words."""
    codes = F.transform(_split("line"), lambda word: F.xxhash64(word))
    return F.array_remove(F.array_distinct(codes), F.xxhash64(F.lit("")))


def _bucket(code: Column) -> Column:
    return code.bitwiseAND(COUNT_BUCKETS - 1).cast("int")


def _rarity(documents: DataFrame) -> Column:
    """An array with a grade for each bucket, which grows with how often the bucket's words occur."""
    words = documents.select(F.explode(_split("text")).alias("word"))
    counts = words.groupBy(_bucket(F.xxhash64("word")).alias("bucket")).count().collect()
    grades = [0] * COUNT_BUCKETS
    for place, row in enumerate(sorted(counts, key=lambda row: (row["count"], row["bucket"]))):
        grades[row["bucket"]] = GRADES * place // len(counts)
    return F.split(F.lit(",".join(map(str, grades))), ",").cast("array<bigint>")


def _tokens(lines: DataFrame, grades: Column) -> DataFrame:
    """Each line's place and ``tokens``: a number for each distinct word, rarest first."""

    def token(code: Column) -> Column:
        # Without nulls, Spark sorts the array as plain numbers.
        grade = F.coalesce(F.get(grades, _bucket(code)), F.lit(0).cast("long"))
        return F.shiftleft(grade, TOKEN_BITS).bitwiseOR(F.shiftrightunsigned(code, 64 - TOKEN_BITS))

    # Explode_outer keeps later expressions from computing the tokens again.
    return lines.select(*LINE, F.explode_outer(F.array(F.sort_array(F.transform(_words(), token)))).alias("tokens"))


def _summary(half: int) -> Column:
    """Half 0 or 1 of 128 bits, each the parity of the tokens that fall on it: sets differ in at least as many tokens as bits."""

    def bit(token: Column) -> Column:
        own = F.shiftright(token, 6).bitwiseAND(1).bitwiseXOR(1 - half)
        return F.call_function("shiftleft", own, token.bitwiseAND(63).cast("int"))

    return F.aggregate("tokens", F.lit(0).cast("long"), lambda bits, token: bits.bitwiseXOR(bit(token)))


def _half(token: Column) -> Column:
    return (token.bitwiseAND(0xFFFFFFFF) - (1 << 31)).cast("int")


def _distinct_sets(lines: DataFrame) -> DataFrame:
    """The first line of each set of words, with the set's size, summary and prefix."""
    first = F.min(F.struct(*LINE, *SET, "prefix")).alias("line")
    return lines.groupBy("same_a", "same_b").agg(first).select("line.*")


def _keys() -> Column:
    """A key for each two of the three lowest, and of the three highest, tokens of a sorted prefix.

    Tokens are sorted by their hash here: the rarest ones are often words that
    only one copy has, and would keep it from meeting the others.
    """
    low = [F.get("prefix", F.lit(i)) for i in range(3)]
    high = [F.get("prefix", F.size("prefix") - i) for i in (3, 2, 1)]
    keys = F.array(*(F.xxhash64(a, b) for three in (low, high) for a, b in combinations(three, 2)))
    # Short prefixes give some keys twice, and one key without any token.
    return F.array_remove(F.array_distinct(keys), F.xxhash64(F.lit(None).cast("int")))


def _similar(*positions: str) -> Column:
    """Whether lengths, summaries and a shared word's positions, if given, allow the sets of ``x`` and ``y`` to be similar."""
    size, other = F.col("x.size"), F.abs("y.size")
    # Tokens that only one of the sets may have.  Before the rarest shared word, every token is one of these.
    spare = F.floor((size + other) * ((1 - SIMILARITY) / (1 + SIMILARITY)) + 1e-9)
    allowed = F.abs(size - other) <= spare
    allowed &= sum((F.bit_count(F.col(f"x.{bits}").bitwiseXOR(F.col(f"y.{bits}"))) for bits in SET[1:]), F.lit(0)) <= spare
    return allowed & (sum(map(F.col, positions), F.lit(0)) <= spare)


def _earlier() -> Column:
    return F.struct("y.doc_id", "y.line_no") < F.struct("x.doc_id", "x.line_no")


def _pairs(joined: DataFrame) -> DataFrame:
    """Each line of ``x`` with the line of ``y`` that it may match."""
    places = [F.col(f"x.{c}") for c in LINE] + [F.col(f"y.{c}").alias(m) for c, m in zip(LINE, MATCH, strict=True)]
    return joined.select(*places).distinct()


def _place_bit() -> tuple[Column, Column]:
    """The filter's cell and bit for a line."""
    place = f"pmod(xxhash64({', '.join(LINE)}), {64 * FILTER_CELLS})"
    return F.expr(f"{place} div 64"), F.expr(f"shiftleft(1L, cast({place} % 64 as int))")


def _wanted(lines: DataFrame) -> Column:
    """A condition that holds for all the given lines, and for few others as long as they are few."""
    cell, bit = _place_bit()
    rows = saved(lines.groupBy(cell.alias("id")).agg(F.bit_or(bit).alias("bits")), "cells")
    every = lines.sparkSession.range(0, FILTER_CELLS, 1, 1).join(rows, "id", "left")
    cells = F.array_sort(F.collect_list(F.struct("id", F.coalesce("bits", F.lit(0)).alias("bits"))))
    found = F.element_at(every.agg(cells["bits"]).scalar(), (cell + 1).cast("int"))
    return found.bitwiseAND(bit) != 0


def _verified(pairs: DataFrame, documents: DataFrame) -> DataFrame:
    """The lines that are similar enough to an earlier one, with the first such match among the pairs."""
    pairs = saved(pairs, "pairs")
    places = pairs.select(*LINE).union(pairs.select(*MATCH)).distinct()
    sets = _lines(documents).where(_wanted(places)).select(*LINE, _words().alias("own")).dropDuplicates(LINE)
    other = sets.select(*(F.col(c).alias(m) for c, m in zip(LINE, MATCH, strict=True)), F.col("own").alias("other"))
    both = pairs.join(sets, LINE).join(other, MATCH)
    shared = F.size(F.array_intersect("own", "other"))
    similar = both.where(shared >= SIMILARITY * (F.size("own") + F.size("other") - shared) - 1e-9)
    return similar.groupBy(*LINE).agg(F.min(F.struct(*MATCH)).alias("match"))


def repeated_lines(documents: DataFrame) -> DataFrame:
    """Lines with an earlier match: ``doc_id``, ``line_no`` from 0, and ``match``, the place of an earlier line.

    Earlier means a smaller ``doc_id``, or the same and a smaller line number.  A
    match has at least ``SIMILARITY`` of all distinct words of both lines, whatever
    their case and order.  Lines of any length are compared.
    """
    size = F.size("tokens")
    # Half of a token will do to find candidates.
    prefix = F.transform(F.slice("tokens", 1, size - F.ceil(size * SIMILARITY - 1e-9).cast("int") + 1), _half)
    same = [F.xxhash64("tokens").alias("same_a"), F.xxhash64(F.lit(1), "tokens").alias("same_b")]
    tokens = _tokens(_lines(documents), _rarity(documents))
    summaries = [_summary(half).alias(bits) for half, bits in enumerate(SET[1:])]
    lines = saved(tokens.select(*LINE, *same, size.alias("size"), *summaries, prefix.alias("prefix")), "lines")

    # Lines with the same words meet by the hash of their set; only the first goes on.
    first = lines.groupBy("same_a", "same_b").agg(F.min(F.struct(*LINE)).alias("match"), F.count("*").alias("copies"))
    copies = lines.select(*LINE, "same_a", "same_b").join(first.where("copies > 1"), ["same_a", "same_b"])
    copies = copies.where(F.struct(*LINE) > F.col("match")).select(
        *LINE, F.struct(*(F.col(f"match.{c}").alias(m) for c, m in zip(LINE, MATCH, strict=True))).alias("match")
    )
    sets = saved(_distinct_sets(lines), "sets")

    # Most lines of a family of near copies match one of the first lines that share a key with
    # them, which needs a fixed number of pairs per line, however large the family is.
    keyed = sets.withColumn("prefix", F.sort_array("prefix")).select(*LINE, *SET, F.explode(_keys()).alias("key"))
    # Both sides of the join are shuffled once.
    keyed = keyed.repartition("key")
    part, line = F.pmod(F.xxhash64(*LINE), F.lit(HEADS)), F.struct(*LINE, *SET)
    firsts = [F.min(F.when(part == i, line)).alias(f"head_{i}") for i in range(HEADS)]
    heads = keyed.groupBy("key").agg(*firsts, F.count("*").alias("n")).where("n > 1")
    heads = heads.select("key", F.explode(F.array_compact(F.array(*(f"head_{i}" for i in range(HEADS))))).alias("head")).select("key", "head.*")
    by_head = keyed.alias("x").join(heads.alias("y"), F.col("x.key") == F.col("y.key")).where(_earlier() & _similar())
    by_head = saved(_verified(_pairs(by_head), documents), "matches")

    # What is left is compared with every earlier line that shares a word of its prefix.  A line
    # that has its match gets a negative size, which is near no other: so both sides of the join
    # have the same rows, and Spark shuffles them once.
    found = sets.join(by_head.select(*LINE, F.lit(-1).alias("sign")), LINE, "left")
    found = found.withColumn("size", F.col("size") * F.coalesce("sign", F.lit(1)))
    index = found.select(*LINE, *SET, F.posexplode("prefix").alias("position", "token"))
    pairs = index.alias("x").join(index.alias("y"), F.col("x.token") == F.col("y.token"))
    pairs = pairs.where(_similar("x.position", "y.position") & _earlier())
    pairs = saved(_pairs(pairs), "candidates")
    # The first candidate settles most lines; only the others need all of theirs verified.
    nearest = pairs.groupBy(*LINE).agg(F.min(F.struct(*MATCH)).alias("match")).select(*LINE, "match.*")
    by_first = saved(_verified(nearest, documents), "matches")
    rest = _verified(pairs.join(by_first, LINE, "left_anti"), documents)
    return copies.unionByName(by_head).unionByName(by_first).unionByName(rest)


def without_repeated_lines(documents: DataFrame) -> DataFrame:
    """The documents without the lines that match an earlier line; the first of each stays.

    Adds ``removed_lines``, an array of each removed line's ``line_no`` and the
    ``match_doc_id`` and ``match_line_no`` of an earlier line, empty where nothing was
    removed; it takes the place of an input column of that name.  Blank lines stay, as
    do null texts and rows with a null ``doc_id``.  Rows that share a ``doc_id`` are
    one document to the join: a line goes from all of them if it matches an earlier
    line in any.
    """
    removed = repeated_lines(documents.select("doc_id", "text"))
    by_document = removed.groupBy("doc_id").agg(
        F.array_sort(F.collect_set(F.struct("line_no", "match.match_doc_id", "match.match_line_no"))).alias("removed_lines")
    )
    joined = documents.drop("removed_lines").join(saved(by_document, "removed"), "doc_id", "left")
    numbers = F.transform("removed_lines", lambda line: line["line_no"])
    kept = F.filter(F.split("text", "\n"), lambda line, i: ~F.array_contains(numbers, i))
    text = F.when(F.col("removed_lines").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n"))
    empty = F.array().cast(by_document.schema["removed_lines"].dataType)
    return joined.withColumn("text", text).withColumn("removed_lines", F.coalesce("removed_lines", empty))
