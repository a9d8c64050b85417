"""Table stores on shared files: keyed upsert tables, versioned tables and the report store.

Parquet has no in-place update, so upserts are kept as a log-structured set of
immutable slices and resolved on read:

* ``KeyedTable``: each micro-batch (or batch run) writes its own winners to
  ``<root>/<table>/batch_id=<n>``, overwriting that slice only, so a replayed
  batch rewrites identical files.  Reading applies the table's version rule
  across slices.  ``compact`` replaces the slices so far by their resolved rows,
  under a running stream.
* ``VersionedTable``: a whole table rewritten per run into ``v=<n>`` with a
  small pointer file naming the current version, so a reader never sees a
  half-written table and the old version stays until the pointer moves.
* the report store: one JSON document per (question, report_date,
  report_hour) partition, replaced by dynamic partition overwrite.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from rsvpkit.functions.messages import epoch_ms, utc_date, utc_hour
from rsvpkit.sources.pointer import Pointer

# The batch id under which the rows of a compacted base are read; every real batch has a higher one.
BASE_ID = -1


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its file system (local, HDFS, object store)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


class CompactionMismatch(RuntimeError):
    """A compacted table did not equal the table that it was to replace."""


class KeyedTable:
    """A keyed table kept as per-batch slices and resolved by a version rule on read.

    A compacted table also has a *base*: the resolved rows of all batches up to some
    id.  Readers then take the base and only the slices of later batches, so a batch
    that is replayed after it was compacted changes nothing.  A table therefore
    belongs to one stream checkpoint, whose batch ids never start again.
    """

    def __init__(self, root: str, name: str, resolve: Callable[[DataFrame], DataFrame]):
        self.path = f"{root}/{name}"
        self.name = name
        self._resolve = resolve
        self._base = Pointer(f"{self.path}.base")

    def write_slice(self, rows: DataFrame, batch_id: int) -> None:
        """Write one batch's rows; a replay of the same batch id overwrites the same slice."""
        rows.write.mode("overwrite").parquet(f"{self.path}/batch_id={batch_id}")

    def write_slice_by(self, rows: DataFrame, batch_id: int, column: str) -> None:
        """Write one batch's rows under ``<column>=<value>/batch_id=<n>`` folders.

        Readers that filter on ``column`` then open only the folders they need;
        dynamic partition overwrite makes a replayed batch rewrite exactly its
        own folders.
        """
        (
            rows.withColumn("batch_id", F.lit(batch_id))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(column, "batch_id")
            .parquet(self.path)
        )

    def batch_ids(self, spark: SparkSession) -> list[int]:
        """Batch ids of the slices written so far (folder names only, no data read)."""
        if not path_exists(spark, self.path):
            return []
        jvm = spark.sparkContext._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(self.path)
        fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        names = [status.getPath().getName() for status in fs.listStatus(hpath)]
        return sorted(int(n.split("=", 1)[1]) for n in names if n.startswith("batch_id="))

    def read_slice(self, spark: SparkSession, batch_id: int) -> DataFrame:
        """The rows of one slice."""
        return spark.read.parquet(f"{self.path}/batch_id={batch_id}")

    def _compacted(self, spark: SparkSession) -> tuple[int, str | None, int]:
        """The base's number, its folder and the last batch in it."""
        number, text = self._base.read(spark)
        if text is None:
            return number, None, BASE_ID
        last, folder = text.split(" ", 1)
        return number, folder, int(last)

    def slices(self, spark: SparkSession, before: int | None = None) -> DataFrame | None:
        """The base and all later slices (or those with batch id below ``before``), None when nothing is written."""
        _, folder, last = self._compacted(spark)
        if folder is not None:
            rows = self._after_base(spark, folder, last)
        elif not path_exists(spark, self.path):
            return None
        else:
            try:
                rows = spark.read.parquet(self.path)
            except AnalysisException:
                return None
        if before is not None:
            rows = rows.where(F.col("batch_id") < F.lit(before))
        return rows

    def read(self, spark: SparkSession) -> DataFrame | None:
        """The resolved table: one row per key under the version rule."""
        rows = self.slices(spark)
        return None if rows is None else self._resolve(rows.drop("batch_id"))

    def _after_base(self, spark: SparkSession, folder: str, last: int) -> DataFrame:
        """The base's rows, under ``BASE_ID``, and those of the slices after it; no other slice is opened."""
        base = spark.read.parquet(f"{self.path}.base/{folder}").withColumn("batch_id", F.lit(BASE_ID))
        later = [f"{self.path}/batch_id={b}" for b in self.batch_ids(spark) if b > last]
        if not later:
            return base
        return base.unionByName(spark.read.option("basePath", self.path).schema(base.schema).parquet(*later))

    def compact(self, spark: SparkSession, before: int | None = None) -> None:
        """Replaces all batches written so far (or those below ``before``) by one version per key.

        The new base is written beside the slices, read back and compared with the
        resolved table.  Only then does one step make it the table; until there, and
        if anything fails, readers keep the old one.  No batch below ``before`` may be in the
        middle of being written.  The replaced files stay for readers that have begun (see ``replaced``).
        """
        number, _, last = self._compacted(spark)
        written = [b for b in self.batch_ids(spark) if b > last and (before is None or b < before)]
        if not written:
            return
        fresh = f"rows-{uuid.uuid4().hex}"
        resolved = self._resolve(self.slices(spark, before=written[-1] + 1).drop("batch_id")).persist()
        try:
            resolved.write.parquet(f"{self.path}.base/{fresh}")
            if _digest(spark.read.parquet(f"{self.path}.base/{fresh}")) != _digest(resolved):
                raise CompactionMismatch(f"{self.path}.base/{fresh} differs from the table it was to replace")
        finally:
            resolved.unpersist()
        self._base.replace(spark, f"{written[-1]} {fresh}", number)

    def replaced(self, spark: SparkSession) -> list[str]:
        """Folders of slices that a base has replaced: whoever owns the table may delete them once no reader uses them."""
        last = self._compacted(spark)[2]
        return [f"{self.path}/batch_id={b}" for b in self.batch_ids(spark) if b <= last]


def _digest(rows: DataFrame) -> tuple:
    """A number of rows and two sums of their hashes, which do not depend on the rows' order."""
    columns = sorted(rows.columns)
    sums = [F.sum(F.xxhash64(F.lit(seed), *columns).cast("decimal(38,0)")) for seed in (1, 2)]
    return tuple(rows.agg(F.count("*"), *sums).first())


class VersionedTable:
    """A table replaced as a whole per run, behind a pointer to the current version."""

    def __init__(self, root: str):
        self.root = root
        self._current = Pointer(f"{root}/current")

    def read(self, spark: SparkSession) -> DataFrame | None:
        folder = self._current.read(spark)[1]
        return None if folder is None else spark.read.parquet(f"{self.root}/{folder}")

    def replace(self, spark: SparkSession, rows: DataFrame, by: Sequence[str] = ()) -> None:
        """Write ``rows`` as the next version, then move the pointer to it; a failure before that changes nothing.

        ``by`` names columns whose values become folders.
        """
        number, folder = self._current.read(spark)[0], f"rows-{uuid.uuid4().hex}"
        rows.write.partitionBy(*by).parquet(f"{self.root}/{folder}")
        self._current.replace(spark, folder, number)


# --- report store ----------------------------------------------------------

REPORT_KEYS = ["question", "report_date", "report_hour"]


def write_reports(documents: DataFrame, store: str) -> None:
    """Store documents keyed by question, UTC date and hour; a rerun replaces its hours.

    ``documents`` needs ``question``, ``report_date`` (DATE), ``report_hour``
    (INT) and ``document``.  Dynamic partition overwrite touches only the
    partitions present in ``documents``.
    """
    # Documents are small: one task per report key writes each key's single file.
    (
        documents.select("document", *REPORT_KEYS)
        .repartition(*REPORT_KEYS)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*REPORT_KEYS)
        .text(store)
    )


def read_reports(spark: SparkSession, store: str) -> DataFrame:
    """All stored documents with their keys; filters on the keys prune partitions."""
    stored = spark.read.option("basePath", store).text(store)
    if "question" not in stored.columns:  # a store that holds no report yet has no keys either
        return spark.createDataFrame([], "question int, report_date date, report_hour int, document string")
    return stored.select(
        F.col("question").cast("int").alias("question"),
        F.col("report_date").cast("date").alias("report_date"),
        F.col("report_hour").cast("int").alias("report_hour"),
        F.col("value").alias("document"),
    )


def keys_of(as_of_col: Column, question_col: Column) -> list[Column]:
    """Report-store key columns for a report hour: question, UTC date and UTC hour."""
    ms = epoch_ms(as_of_col)
    return [
        question_col.cast("int").alias("question"),
        utc_date(ms).alias("report_date"),
        utc_hour(ms).alias("report_hour"),
    ]


QUESTIONS = ("1", "2", "3")


def stored_report(spark: SparkSession, store: str, question: str, as_of_ts: Column) -> DataFrame:
    """The stored document of one question for the report hour ``as_of_ts``.

    ``question`` is the number as asked; anything but ``"1"``, ``"2"`` or
    ``"3"`` raises ``ValueError``.  A report never stored gives zero rows.
    The key filter prunes the store to one partition.
    """
    if question not in QUESTIONS:
        raise ValueError("Wrong number of question")
    ms = epoch_ms(as_of_ts)
    wanted = (
        (F.col("question") == F.lit(int(question)))
        & (F.col("report_date") == utc_date(ms))
        & (F.col("report_hour") == utc_hour(ms))
    )
    return read_reports(spark, store).where(wanted).select("document")
