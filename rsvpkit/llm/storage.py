"""Intermediate tables and binary files in the folder that the whole cluster shares."""

from __future__ import annotations

import re
import uuid

import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession

from rsvpkit.session import checkpoint_root, settings

BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
# Rows go to Python in batches of a few megabytes.  Of long texts, a batch of Spark's usual
# size takes several times its bytes in the executor and in each of its Python workers.
SMALL_BATCHES = {BATCH_BYTES: str(4 << 20)}


def new_folder(spark: SparkSession, label: str) -> str:
    """A folder name under the shared checkpoint folder that no other run uses."""
    return f"{checkpoint_root(spark)}/llm/{label}-{uuid.uuid4().hex}"


def saved(df: DataFrame, label: str) -> DataFrame:
    """The rows of ``df`` written once and read back.

    Later jobs then read files that survive a lost executor instead of
    computing the rows again.
    """
    folder = new_folder(df.sparkSession, label)
    with settings(df.sparkSession, SMALL_BATCHES):
        df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def filesystem(uri: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """The store that a folder's address names, and the folder's path in it."""
    return pyarrow.fs.FileSystem.from_uri(re.sub(r"^file:/(?!/)", "file:///", uri))


class NewFile:
    """A binary file that appears under its name only when it is complete.

    A task that dies leaves nothing under that name, and a second attempt at
    the same task replaces the file with the same bytes.
    """

    def __init__(self, folder: str, name: str):
        self.name, self.size = name, 0
        self._store, self._folder = filesystem(folder)
        self._store.create_dir(self._folder, recursive=True)
        self._temporary = f"{self._folder}/.{name}.{uuid.uuid4().hex}"
        self._out = self._store.open_output_stream(self._temporary)

    def write(self, data: bytes) -> None:
        self._out.write(data)
        self.size += len(data)

    def commit(self) -> None:
        self._out.close()
        self._store.move(self._temporary, f"{self._folder}/{self.name}")
