"""Helpers for starting streaming queries that resume from a checkpoint."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from propensa.plans.workspace import Workspace
from propensa.runtime import use_default_settings
from propensa.session import STATE_STORE_SETTINGS

Sink = Callable[[DataStreamWriter], DataStreamWriter]


def start(
    stream_df: DataFrame,
    sink: Sink,
    name: str,
    workspace: Workspace,
    trigger_interval: str | None,
) -> StreamingQuery:
    """Start writing ``stream_df`` to ``sink``, checkpointing in the workspace under ``name``.

    With a ``trigger_interval``, such as ``"5 minutes"``, the query keeps running. Without one, it
    processes all available data and stops, to be restarted by a scheduler.
    """
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    writer = sink(stream_df.writeStream).trigger(**trigger)
    # A query copies the session configuration when it starts.
    with use_default_settings(stream_df.sparkSession, STATE_STORE_SETTINGS):
        return writer.start(
            checkpointLocation=workspace.table(f"stream_progress/{name}")
        )


def foreach_batch_sink(
    process_batch: Callable[[DataFrame, int], None], output_mode: str = "append"
) -> Sink:
    """Return a sink that calls ``process_batch`` with each micro-batch and its ID; a restart may replay a batch."""
    return lambda writer: writer.outputMode(output_mode).foreachBatch(process_batch)
