"""A small text that readers always find whole, replaced in one step.

Every state of the text is a file of its own, numbered from 1, that gets its name only once
it is complete.  Readers take the highest number.  Of two writers that start from the same state
only one can take the next number, so no change is lost unseen.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class ChangedMeanwhile(RuntimeError):
    """Another writer replaced the text first."""


class Pointer:
    """The text kept in ``folder``, on any file system that Spark can reach."""

    def __init__(self, folder: str):
        self.folder = folder

    def _files(self, spark: SparkSession):
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self.folder)
        return path, path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def read(self, spark: SparkSession) -> tuple[int, str | None]:
        """The current number and text; ``(0, None)`` before the first."""
        folder, files = self._files(spark)
        if not files.exists(folder):
            return 0, None
        numbers = [s.getPath().getName() for s in files.listStatus(folder)]
        number = max((int(n) for n in numbers if n.isdigit()), default=0)
        if not number:
            return 0, None
        jvm = spark.sparkContext._jvm
        source = files.open(jvm.org.apache.hadoop.fs.Path(folder, str(number)))
        try:
            return number, jvm.org.apache.commons.io.IOUtils.toString(source, "UTF-8")
        finally:
            source.close()

    def replace(self, spark: SparkSession, text: str, seen: int) -> None:
        """Puts ``text`` in place of the state numbered ``seen``, or raises :class:`ChangedMeanwhile`."""
        folder, files = self._files(spark)
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        draft, target = path(folder, f".{uuid.uuid4().hex}"), path(folder, str(seen + 1))
        out = files.create(draft)
        out.write(bytearray(text.encode("utf-8")))
        out.close()
        if files.exists(target) or not files.rename(draft, target):
            files.delete(draft, False)
            raise ChangedMeanwhile(f"{self.folder} has moved past state {seen}")
