"""Utilities for starting, awaiting and stopping streaming jobs."""

import threading
import time
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import timedelta

from pyspark import InheritableThread
from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tiffin.functions.times import to_millis
from tiffin.sources.store import Batch

# Processes one micro-batch. Must be idempotent, because a batch can be replayed.
Sink = Callable[[DataFrame, Batch], object]

# Applied to each query's cloned session, so that a small cached batch writes few files and
# those files have statistics on their timestamp columns.
_BATCH_SETTINGS = {
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}
_POLL_SECONDS = 0.25
_UPKEEP_SECONDS = 600


@dataclass(frozen=True)
class Progress:
    """Checkpoint and trigger settings for a streaming job.

    With an ``interval`` the job runs until it is stopped. Without one, it processes the available input
    and terminates. Either way, restarting with the same ``checkpoint`` directory resumes where it left off.

    ``delivery_lag`` is the maximum time an older record may arrive after newer ones. The order of records
    within the available input never affects the result.
    """

    checkpoint: str
    interval: timedelta | None = None
    delivery_lag: timedelta = timedelta(hours=1)


class Job:
    """A group of streaming queries that run, fail and stop together."""

    def __init__(self, queries: Iterable["StreamingQuery | _Passes"] = ()) -> None:
        self.queries = list(queries)

    @classmethod
    def of(cls, *start_fns: Callable[[], "Job"]) -> "Job":
        """Start jobs in order and combine them. If one fails to start, stop those already started."""
        combined = cls()
        try:
            for start_fn in start_fns:
                combined.queries += start_fn().queries
        except BaseException:
            combined.stop()
            raise
        return combined

    def is_running(self) -> bool:
        """Return whether any query is active. If a query has failed, raise its exception."""
        running = any(query.isActive for query in self.queries)
        for query in self.queries:
            if (error := query.exception()) is not None:
                raise error
        return running

    def wait(self, stop_event: threading.Event | None = None) -> None:
        """Block until all queries terminate, one fails or ``stop_event`` is set, then stop any still active."""
        try:
            while self.is_running() and not (stop_event and stop_event.is_set()):
                for query in self.queries:
                    query.awaitTermination(_POLL_SECONDS)
        finally:
            self.stop()

    def stop(self) -> None:
        """Stop all queries. An unfinished micro-batch is replayed on restart."""
        for query in self.queries:
            if query.isActive:
                query.stop()


class _RepeatingQuery(InheritableThread):
    """A thread that reruns an available-now query and exposes it to ``Job`` as a single ``StreamingQuery``."""

    def __init__(
        self,
        start: Callable[[], Job],
        cleanup: Callable[[], None],
        interval: timedelta | None,
    ) -> None:
        super().__init__(
            self._repeat, args=(start(), start, cleanup, interval), daemon=True
        )
        self._stop_request = threading.Event()
        self._error: Exception | None = None
        self.start()

    @property
    def isActive(self) -> bool:
        return self.is_alive()

    def exception(self) -> Exception | None:
        return self._error

    def awaitTermination(self, timeout: float) -> None:
        self.join(timeout)

    def stop(self) -> None:
        self._stop_request.set()
        self.join()

    def _repeat(
        self,
        job: Job,
        start: Callable[[], Job],
        cleanup: Callable,
        interval: timedelta | None,
    ) -> None:
        next_cleanup_at = time.monotonic()
        try:
            while True:
                job.wait(self._stop_request)
                if (
                    not self._stop_request.is_set()
                    and time.monotonic() >= next_cleanup_at
                ):
                    cleanup()
                    next_cleanup_at = time.monotonic() + _UPKEEP_SECONDS
                if interval is None or self._stop_request.wait(
                    interval.total_seconds()
                ):
                    return
                job = start()
        except Exception as error:
            self._error = error


def start_writer(writer: DataStreamWriter, progress: Progress, name: str) -> Job:
    """Start a query that checkpoints to the ``name`` subdirectory of the job's checkpoint directory."""
    if progress.interval is None:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(
            processingTime=f"{to_millis(progress.interval)} milliseconds"
        )
    return Job(
        [writer.option("checkpointLocation", f"{progress.checkpoint}/{name}").start()]
    )


def start_batches(stream: DataFrame, sink: Sink, progress: Progress, name: str) -> Job:
    """Start a query that passes each micro-batch to ``sink``. The last batch may be replayed on restart."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        for key, value in _BATCH_SETTINGS.items():
            batch_df.sparkSession.conf.set(key, value)
        sink(
            batch_df,
            Batch(
                batch_df.sparkSession.sparkContext.getLocalProperty(
                    "sql.streaming.queryId"
                ),
                batch_id,
            ),
        )

    return start_writer(stream.writeStream.foreachBatch(process_batch), progress, name)


def start_batches_with_eviction(
    stream: DataFrame,
    sink: Sink,
    evict: Callable[[timedelta], None],
    progress: Progress,
    name: str,
) -> Job:
    """Like ``start_batches``, but periodically call ``evict`` with the delivery lag once all input has been read.

    Only Spark's available-now trigger signals that point, so a continuously running job reruns it in a loop.
    """

    def start() -> Job:
        return start_batches(stream, sink, Progress(progress.checkpoint), name)

    return Job(
        [
            _RepeatingQuery(
                start, lambda: evict(progress.delivery_lag), progress.interval
            )
        ]
    )


def start_and_catch_up(start: Callable[[Progress], Job], progress: Progress) -> Job:
    """Start a job and block until it has processed the existing backlog."""
    start(Progress(progress.checkpoint)).wait()
    return Job() if progress.interval is None else start(progress)


@contextmanager
def cached(*frames: DataFrame) -> Iterator[None]:
    """Persist DataFrames for reuse within a micro-batch, and unpersist them on exit."""
    for df in frames:
        df.persist()
    try:
        yield
    finally:
        for df in frames:
            df.unpersist()
