"""Shared runtime for streaming jobs: sources, sinks, checkpoint recovery and run modes."""

import json
import re
import threading
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from datetime import timedelta
from enum import StrEnum

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    lit,
    regexp_extract,
    replace,
    substring_index,
    url_decode,
    when,
)
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructField, StructType

from tillstream.functions.times import DAY, SECOND, from_micros
from tillstream.session import settings_applied, get_state_partitions, new_work_dir
from tillstream.sources import storage
from tillstream.sources.batch_log import BatchLog

# A job's input: a file path, or any replayable stream with the feed's columns, such as Kafka.
Source = str | DataFrame
BatchHandler = Callable[[DataFrame, int], None]

# Sentinel in epoch microseconds, tens of thousands of years past any timestamp a feed can hold.
END_OF_TIME = 2 * 10**18

_PARAMETERS_FILE = "parameters.json"
_POLL_INTERVAL_SECONDS = 10

# Defaults, applied unless the session overrides them.
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
}
# On local disk, the default checkpoint file manager spawns several shell commands per file written.
_LOCAL_SETTINGS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing."
        "FileSystemBasedCheckpointFileManager"
    ),
}
_QUERY_START_LOCK = threading.Lock()


class RunMode(StrEnum):
    """Controls when a run terminates.

    ``live`` keeps polling for new files. ``catch-up`` stops once all available files are processed,
    and the next run resumes from there. ``finish`` also marks the input complete, which closes all
    open windows and fires all pending timeouts; the checkpoint cannot be reused for new input.
    """

    LIVE = "live"
    CATCH_UP = "catch-up"
    FINISH = "finish"


@dataclass(frozen=True)
class FileSink:
    """A directory that Spark's file sink appends to with exactly-once semantics."""

    spark: SparkSession
    path: str
    schema: StructType

    def read(self) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(self.path)


@dataclass
class StreamJob:
    """A set of streaming queries that are registered first and then executed by :meth:`run`.

    Each output is a subdirectory of ``output_dir``, and all recovery state is stored in
    ``checkpoint_dir``. Input is Parquet, or headerless text files with ``text_input``.
    ``publish_every`` buffers results and emits them at that event-time interval, which produces
    fewer, larger files. A few outlier rows more than ``max_lead`` ahead of the rest of their feed
    do not advance its event time; they are held until event time catches up.
    """

    spark: SparkSession
    output_dir: str
    checkpoint_dir: str
    mode: RunMode = RunMode.CATCH_UP
    text_input: bool = False
    files_per_batch: int | None = None
    publish_every: timedelta | None = None
    max_lead: timedelta = DAY
    poll_every: timedelta = SECOND
    _stages: list[list[DataStreamWriter]] = field(
        default_factory=lambda: [[]], init=False
    )
    _consumed: dict[str, BatchLog] = field(default_factory=dict, init=False)
    _reads_callers_stream: bool = field(default=False, init=False)

    @classmethod
    def replay(cls, spark: SparkSession, name: str) -> "StreamJob":
        """Create a job that processes complete input in a new shared working directory.

        All input arrives in a single batch, so no rows are late.
        """
        work_dir = new_work_dir(spark, name)
        return cls(
            spark, f"{work_dir}/output", f"{work_dir}/checkpoint", RunMode.FINISH
        )

    def output(self, name: str, schema: str, daily_by: str | None = None) -> BatchLog:
        return BatchLog(self.spark, f"{self.output_dir}/{name}", schema, daily_by)

    def state(self, name: str, schema: str, daily_by: str | None = None) -> BatchLog:
        """Return a table in the checkpoint directory for state that later batches need."""
        return BatchLog(
            self.spark, f"{self.checkpoint_dir}/tables/{name}", schema, daily_by
        )

    def table(self, source: Source, schema: str) -> DataFrame:
        """Stream Parquet, partitioned or not, or conform the caller's stream to the schema."""
        if isinstance(source, DataFrame):
            self._reads_callers_stream = True
            return source.to(StructType.fromDDL(schema))
        target_schema = StructType.fromDDL(schema)
        sample_file = next(storage.list_data_files(self.spark, source), None)
        if sample_file is None and not storage.is_file(self.spark, source):
            # Spark runs partition discovery only when a stream starts, and not for glob patterns.
            return self.files(source, "parquet", schema).select(
                *map(_coalesce_with_partition_value, target_schema)
            )
        is_partitioned = sample_file and any(
            f"/{name}=" in f"/{sample_file.name}" for name in target_schema.names
        )
        return self.files(source, "parquet", schema, not is_partitioned).select(
            target_schema.names
        )

    def files(
        self, path: str, file_format: str, schema: str, recursive: bool = True
    ) -> DataFrame:
        """Stream a directory tree, glob or single file, reading each file once whatever its age."""
        if storage.is_file(self.spark, path):
            # Spark cannot stream a plain file path, so use a glob that matches only that file.
            path = re.sub(r"[^/]+$", r"{\g<0>}", path)
        reader = self.spark.readStream.schema(schema)
        reader = reader.options(maxFileAge="36500d", recursiveFileLookup=recursive)
        if self.files_per_batch and not self._has_ended():
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        return reader.load(path, file_format)

    def relay(self, batch_log: BatchLog, **options: object) -> DataFrame:
        """Stream a table written by the queries registered so far. Later queries run after them."""
        self._stages.append([])
        reader = self.spark.readStream.options(recursiveFileLookup=True, **options)
        return reader.schema(batch_log.schema).parquet(batch_log.path)

    def consume(self, batch_log: BatchLog) -> DataFrame:
        """Like :meth:`relay`, but for one consumer, deleting this run's batches once processed.

        This keeps the directory that Spark lists on every trigger small in long-running jobs.
        """
        self._consumed[batch_log.path] = batch_log
        path_suffix = substring_index("_metadata.file_path", "/batch_id=", -1)
        batch_id = substring_index(path_suffix, "/", 1).cast("bigint")
        stream = self.relay(batch_log, ignoreMissingFiles=True).withColumn(
            "_batch_id", batch_id
        )
        return stream.observe(batch_log.path, F.max("_batch_id").alias("last")).drop(
            "_batch_id"
        )

    def with_end(self, stream: DataFrame) -> DataFrame:
        """Add a sentinel row, null except for a far-future ``ts``, once the input is complete.

        Spark has no end-of-input signal, so without this row the final windows would never close.
        """
        storage.make_dir(self.spark, self._end_folder)
        end_marker_df = self.spark.readStream.text(self._end_folder)
        sentinel_df = end_marker_df.select(from_micros(END_OF_TIME).alias("ts"))
        return stream.unionByName(sentinel_df, allowMissingColumns=True)

    def append(
        self, name: str, stream: DataFrame, partition_by: Sequence[str] = ()
    ) -> FileSink:
        """Register a query that appends ``stream`` to the output ``name``."""
        path = f"{self.output_dir}/{name}"
        writer = stream.writeStream.format("parquet").partitionBy(*partition_by)
        self._declare(name, writer.option("path", path))
        return FileSink(self.spark, path, stream.schema)

    def each_batch(self, name: str, stream: DataFrame, handler: BatchHandler) -> None:
        """Register a query that calls ``handler`` on each batch of a stateless ``stream``."""
        self._declare(name, stream.writeStream.foreachBatch(handler))

    def each_release(
        self,
        name: str,
        stream: DataFrame,
        handler: BatchHandler,
        output_mode: str = "append",
    ) -> None:
        """Register a query that calls ``handler`` on each non-empty batch of a stateful ``stream``.

        The rows are staged as Parquet first, so state is updated once regardless of what the
        handler reads or skips. The handler also gets adaptive query execution, which stateful
        queries lack.
        """

        def stage_and_handle(batch_df: DataFrame, batch_id: int) -> None:
            with storage.scratch_folder(self.spark, self.checkpoint_dir) as temp_dir:
                batch_df.write.parquet(f"{temp_dir}/released")
                staged_df = self.spark.read.schema(batch_df.schema).parquet(
                    f"{temp_dir}/released"
                )
                if not staged_df.isEmpty():
                    handler(staged_df, batch_id)

        self._declare(
            name,
            stream.writeStream.outputMode(output_mode).foreachBatch(stage_and_handle),
        )

    def run(self, **parameters: object) -> None:
        """Run the registered queries. ``parameters`` are the settings stored state depends on."""
        stages, self._stages = self._stages, [[]]
        if self.mode != RunMode.FINISH and self._has_ended():
            raise ValueError(
                f"{self.checkpoint_dir} belongs to a finished run; use a new one"
            )
        self._pin(text_input=self.text_input, **parameters)

        if self.mode == RunMode.LIVE:
            writers = [writer for stage in stages for writer in stage]
            self._run_together(
                writers, processingTime=f"{self.poll_every.total_seconds()} seconds"
            )
            return
        # The end marker may share a batch with data only if all data is guaranteed to be in it.
        if (
            self.mode == RunMode.CATCH_UP
            or self.files_per_batch
            or self._reads_callers_stream
        ):
            self._catch_up(stages)
        if self.mode == RunMode.FINISH:
            # A restarted query applies its watermark only on new input, so each run adds a marker.
            marker_name = f"end-{uuid.uuid4().hex}" if self._has_ended() else "end"
            storage.write_note(
                self.spark, f"{self._end_folder}/{marker_name}", "end of input"
            )
            self._catch_up(stages)

    @property
    def _end_folder(self) -> str:
        return f"{self.checkpoint_dir}/end_of_input"

    def _has_ended(self) -> bool:
        return storage.exists(self.spark, f"{self._end_folder}/end")

    def _declare(self, name: str, writer: DataStreamWriter) -> None:
        location = f"{self.checkpoint_dir}/queries/{name}"
        self._stages[-1].append(writer.option("checkpointLocation", location))

    def _pinned(self) -> dict[str, str] | None:
        path = f"{self.checkpoint_dir}/{_PARAMETERS_FILE}"
        is_stored = storage.exists(self.spark, path)
        return (
            json.loads(storage.read_metadata(self.spark, path)) if is_stored else None
        )

    def _pin(self, **parameters: object) -> None:
        """Bind the checkpoint to these parameters, and the output to the checkpoint's batch IDs."""
        owner_path = f"{self.output_dir}/_checkpoint"
        if self._pinned() is None and storage.exists(self.spark, owner_path):
            raise ValueError(f"{self.output_dir} was written under another checkpoint")
        requested = {name: str(value) for name, value in parameters.items()}
        storage.write_note(
            self.spark,
            f"{self.checkpoint_dir}/{_PARAMETERS_FILE}",
            json.dumps(requested),
        )
        if (stored := self._pinned()) != requested:
            raise ValueError(
                f"cannot resume with {requested}: the checkpoint was made with {stored}"
            )
        storage.write_note(self.spark, owner_path, self.checkpoint_dir)

    def _catch_up(self, stages: list[list[DataStreamWriter]]) -> None:
        for writers in stages:
            self._run_together(writers, availableNow=True)

    def _run_together(self, writers: list[DataStreamWriter], **trigger: object) -> None:
        queries: list[StreamingQuery] = []
        try:
            # A query copies the session config when it starts, so the overrides are needed only here.
            with _QUERY_START_LOCK, settings_applied(
                self.spark, _build_stream_settings(self)
            ):
                for writer in writers:
                    queries.append(writer.trigger(**trigger).start())
            running = queries
            while running:
                running = [
                    query
                    for query in running
                    if not query.awaitTermination(_POLL_INTERVAL_SECONDS)
                ]
                self._drop_consumed(queries)
        finally:
            for query in queries:
                if query.isActive:
                    query.stop()

    def _drop_consumed(self, queries: list[StreamingQuery]) -> None:
        for query in queries if self._consumed else ():
            for progress in query.recentProgress:
                for path, metrics in progress.observedMetrics.items():
                    if path in self._consumed and metrics["last"] is not None:
                        self._consumed[path].drop_own_batches(
                            before=metrics["last"] + 1
                        )


def _coalesce_with_partition_value(column: StructField) -> Column:
    """Return a column's stored value, falling back to the ``name=value`` partition in its path."""
    value = regexp_extract("_metadata.file_path", f"/{column.name}=([^/]+)/", 1)
    # Decode twice: the value is escaped once as a directory name and again as part of a URI.
    for _ in range(2):
        value = url_decode(replace(value, lit("+"), lit("%2B")))
    partition_value = when(
        ~value.isin("", storage.NULL_PARTITION), value.try_cast(column.dataType)
    )
    return coalesce(column.name, partition_value).alias(column.name)


def _build_stream_settings(job: StreamJob) -> dict[str, str]:
    is_local = storage.is_local(job.spark, job.checkpoint_dir)
    defaults = _STATE_STORE_SETTINGS | (_LOCAL_SETTINGS if is_local else {})
    return {
        **{
            name: job.spark.conf.get(name, None) or value
            for name, value in defaults.items()
        },
        "spark.sql.shuffle.partitions": str(get_state_partitions(job.spark)),
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.streaming.noDataMicroBatches.enabled": "true",
    }
