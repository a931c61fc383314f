"""Archive the user behaviour feed to partitioned Parquet, with small-file compaction."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from tillstream.functions.fields import to_safe_dir_name
from tillstream.functions.times import to_local_date
from tillstream.operators.rows import get_schema_ddl
from tillstream.sources.feeds import USER_BEHAVIOR
from tillstream.sources.listed_table import ManifestTable
from tillstream.streaming.inputs import stream_feed
from tillstream.streaming.job import Source, StreamJob

_PARTITION_COLUMNS = ("event_day", "behavior")


def run_archive_behavior_feed(
    job: StreamJob,
    source: Source,
    *,
    file_bytes: int = 128 * 2**20,
    merge_every: int = 100,
) -> DataFrame:
    """Append all rows, including late data, to ``archive``, partitioned by UTC date and behaviour.

    Small files are compacted up to ``file_bytes`` every ``merge_every`` batches and at the end of
    the run. Return per-partition statistics computed by replaying the archive as a stream.
    """
    schema = f"{USER_BEHAVIOR.schema}, event_day date, folder string"
    archive = ManifestTable(
        job.spark, f"{job.output_dir}/archive", schema, ["event_day", "folder"]
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        output_df = batch_df.withColumns(
            {"event_day": to_local_date("ts"), "folder": to_safe_dir_name("behavior")}
        )
        archive.append_batch(output_df, batch_id)
        if (batch_id + 1) % merge_every == 0:
            archive.merge_small_files(file_bytes)

    events = stream_feed(job, USER_BEHAVIOR, source, ["behavior", "ts", "seq"])
    job.each_batch("archive", events, write_batch)
    job.run()
    archive.merge_small_files(file_bytes)
    return _replay(archive)


def archive_behavior_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the behaviour feed by date and behaviour, then replay it for partition statistics."""
    job = StreamJob.replay(spark, "archive_behavior_feed")
    return run_archive_behavior_feed(job, USER_BEHAVIOR.path(data_dir))


def _replay(archive: ManifestTable) -> DataFrame:
    partition_stats = (
        archive.stream()
        .groupBy(*_PARTITION_COLUMNS)
        .agg(
            count("*").alias("row_count"),
            F.min("seq").alias("first_seq"),
            F.max("seq").alias("last_seq"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )
    )
    job = StreamJob.replay(archive.spark, "archive_replay")
    stats_sink = job.output("contents", get_schema_ddl(partition_stats))
    job.each_release("contents", partition_stats, stats_sink.append, "update")
    job.run()
    return stats_sink.latest(*_PARTITION_COLUMNS)
