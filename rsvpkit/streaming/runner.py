"""Starting streaming queries with a checkpoint and a trigger.

``trigger=None`` (the default) processes everything available and stops
(``availableNow``), the mode for replays, back-fills and tests.  A live feed
passes ``{"processingTime": "1 second"}`` and keeps the returned query.
Either way the checkpoint records offsets (or finished files) and committed
batches, so a restart resumes exactly where the last committed batch ended.
"""

from __future__ import annotations

from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

# Keeps a stream's state on the executors' disks instead of in their memory.
DISK_STATE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
}

LIVE_TRIGGER = {"processingTime": "1 second"}


def start(writer: DataStreamWriter, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Start ``writer`` with its checkpoint; wait for the end when draining what is available."""
    chosen = trigger or {"availableNow": True}
    query = writer.option("checkpointLocation", checkpoint).trigger(**chosen).start()
    if "availableNow" in chosen or "once" in chosen:
        query.awaitTermination()
        if query.exception() is not None:
            raise RuntimeError(f"streaming query failed: {query.exception()}")
    return query
