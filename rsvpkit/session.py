"""Session helpers: the shared work folder and the recommended settings."""

from __future__ import annotations

import hashlib
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings the jobs are written for.  Adaptive execution lets Spark coalesce
# small shuffles, broadcast a side only once its real size is known, and split
# skewed join keys; UTC keeps any zone-dependent formatting stable.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


# Names a shared folder for stream checkpoints and written tables that outlives an application.
STATE_DIR = "spark.rsvpkit.state.dir"


def apply_recommended(spark: SparkSession) -> None:
    """Set the recommended SQL settings on a running session."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Session settings for the jobs run and the streams started inside; a stream keeps those it starts with."""
    before = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def checkpoint_root(spark: SparkSession) -> str:
    """This application's folder under the cluster's shared checkpoint folder.

    Spark gives each application its own subfolder of ``spark.checkpoint.dir``;
    jobs keep their stream checkpoints and written tables there, so an
    executor lost mid-run resumes from files every node can read, and a new
    application never picks up state an earlier one (or an earlier version
    of the code) left behind.  When the setting is absent on a local-mode
    session (a single machine) a fresh folder is made and set; a cluster
    session without it is an error.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root:
        configured = sc.getConf().get("spark.checkpoint.dir", None)
        if configured:
            sc.setCheckpointDir(configured)
        elif sc.master.startswith("local"):
            sc.setCheckpointDir(tempfile.mkdtemp(prefix="rsvpkit-"))
        else:
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder shared by the cluster "
                "before running jobs that keep state"
            )
        root = sc.getCheckpointDir()
    return root.rstrip("/")


def work_dir(spark: SparkSession, job: str, source: str) -> str:
    """The folder in which one job keeps its state and tables for one input.

    The same job over the same input maps to the same folder, so running a
    stream job again resumes from its own checkpoint.  With the setting
    ``STATE_DIR`` that also holds for a later application; without it the folder
    belongs to this application.
    """
    tag = hashlib.sha1(source.encode("utf-8")).hexdigest()[:12]
    root = spark.conf.get(STATE_DIR, None) or checkpoint_root(spark)
    return f"{root.rstrip('/')}/rsvpkit/{job}/{tag}"
