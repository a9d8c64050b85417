"""Global order over rows that never meet in one task: ranges, positions and running totals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Sampled keys per boundary: the share of a range then differs from the wished one by about a tenth.
SAMPLE_PER_RANGE = 100


def range_count(df: DataFrame) -> int:
    """As many ranges as the session has shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def splitters(df: DataFrame, key: Column, weight: Column, tie: Column, ranges: int) -> list:
    """Key values that cut the rows into ranges of about equal weight.

    Every row enters the sample with a chance in proportion to its weight,
    decided by a hash, so the same rows always give the same boundaries.  The
    expected size of the sample is fixed by the number of ranges.
    """
    rows = df.select(key.alias("k"), weight.cast("double").alias("w"), tie.alias("t")).where("k is not null")
    total = rows.agg(F.sum("w")).first()[0]
    if not total or ranges < 2:
        return []
    share = total / (ranges * SAMPLE_PER_RANGE)
    chance = (F.xxhash64("k", "t") / 2.0**64) + 0.5
    sample = sorted((r.k, max(r.w, share)) for r in rows.where(chance * share < F.col("w")).select("k", "w").collect())
    step, seen, bounds = sum(w for _, w in sample) / ranges, 0.0, []
    for value, w in sample:
        if seen + w >= step * (len(bounds) + 1) and len(bounds) < ranges - 1 and (not bounds or value > bounds[-1]):
            bounds.append(value)
        seen += w
    return bounds


def range_number(key: Column, bounds: list) -> Column:
    """How many boundaries lie at or below the key, by binary search; null keys come first."""

    def search(low: int, high: int) -> Column:
        if low == high:
            return F.lit(low)
        middle = (low + high) // 2
        return F.when(key >= F.lit(bounds[middle]), search(middle + 1, high)).otherwise(search(low, middle))

    return search(0, len(bounds))


def in_key_order(df: DataFrame, key: str, weight: Column) -> DataFrame:
    """Rows dealt to partitions by ranges of the key and sorted within each; ``range_no`` numbers them."""
    ranges = range_count(df)
    bounds = splitters(df, F.col(key), weight, F.col(key), ranges)
    dealt = df.withColumn("range_no", range_number(F.col(key), bounds))
    return dealt.repartitionById(ranges, "range_no").sortWithinPartitions("range_no", key)


def _lookup(values: list[int], index: Column) -> Column:
    return F.element_at(F.array(*(F.lit(int(v)).cast("long") for v in values)), (index + 1).cast("int"))


def _common_keys(df: DataFrame, key: str, bounds: list, fair: int) -> dict:
    """Which boundary values more than ``fair`` rows have, with their row counts."""
    if not bounds:
        return {}
    counts = df.where(F.col(key).isin(bounds)).groupBy(key).agg(F.count("*").alias("n"))
    return {r[key]: r["n"] for r in counts.where(F.col("n") > fair).collect()}


def with_positions(df: DataFrame, key: str, tie: str, amount: str) -> tuple[DataFrame, int, int]:
    """Adds ``rows_before`` and ``amount_before`` in the order of the key, and returns both totals.

    The key is cut into ranges at sampled splitters.  A key that more rows have
    than a range should hold gets cells of its own, among which its rows are dealt
    by a hash of ``tie``; rows with that key are then ordered by that hash first.
    All others are ordered by key, then ``tie``.  Null keys come first.  One small
    total per cell reaches the driver.  The rows are read several times, so
    ``df`` should be a saved table.
    """
    ranges = range_count(df)
    whole = df.agg(F.count("*").alias("n"), F.count(key).alias("keyed"), F.sum(amount).alias("a")).first()
    # Rows and amounts weigh alike, so that neither many small rows nor few large ones fill a range.
    weight = F.lit(1 / max(whole["n"], 1)) + F.coalesce(F.col(amount), F.lit(0)) / F.lit(float(whole["a"] or 1))
    bounds = splitters(df, F.col(key), weight, F.col(tie), ranges)
    fair = max(1, -(-whole["n"] // ranges))
    common = _common_keys(df, key, bounds, fair)
    unknown = whole["n"] - whole["keyed"]
    # Cells in key order: null keys, then at each boundary the cells of its common key, then the range above it.
    first, sizes = [0], [-(-unknown // fair) or 1]
    above, cells = [sizes[0]], sizes[0] + 1
    for value in bounds:
        own_cells = -(-common.get(value, 0) // fair)
        first.append(cells)
        sizes.append(own_cells or 1)
        above.append(cells + own_cells)
        cells += own_cells + 1
    place, salt = range_number(F.col(key), bounds), F.xxhash64(tie)
    own = F.col(key).isin(list(common)) if common else F.lit(False)
    cell = (
        F.when(F.col(key).isNull(), F.pmod(salt, F.lit(sizes[0])))
        .when(own, _lookup(first, place) + F.pmod(salt, _lookup(sizes, place)))
        .otherwise(_lookup(above, place))
    )
    df = df.withColumn("_cell", cell.cast("int"))
    totals = {
        r["_cell"]: (r["n"], r["a"])
        for r in df.groupBy("_cell").agg(F.count("*").alias("n"), F.sum(amount).alias("a")).collect()
    }
    rows_at, amount_at, rows, amounts = [], [], 0, 0
    for number in range(cells):
        rows_at.append(rows)
        amount_at.append(amounts)
        n, a = totals.get(number, (0, 0))
        rows, amounts = rows + n, amounts + (a or 0)
    earlier = Window.partitionBy("_cell").orderBy(key, tie).rowsBetween(Window.unboundedPreceding, -1)
    placed = df.select(
        *(c for c in df.columns if c != "_cell"),
        (F.count(F.lit(1)).over(earlier) + _lookup(rows_at, F.col("_cell"))).alias("rows_before"),
        (F.coalesce(F.sum(amount).over(earlier), F.lit(0)) + _lookup(amount_at, F.col("_cell"))).alias("amount_before"),
    )
    return placed, rows, amounts
