"""Read feeds as streams from Parquet or text files, and reject invalid rows.

Rejected rows are written to the output ``rejected/<feed>`` with a ``reason`` column.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    zeroifnull,
)

from tillstream.functions.fields import first_missing_reason, all_not_null
from tillstream.operators.ordered import ordered_scan, sum_before
from tillstream.session import checkpoint_dataframe
from tillstream.sources.feeds import ACCESS_LOG, LANDING_LINES, Feed
from tillstream.sources.lines import accepted, parse_csv, parse_requests, rejected
from tillstream.streaming.carried import CarryOverValue
from tillstream.streaming.job import Source, StreamJob

LINE_SCHEMA = "seq bigint, file_name string, line string"


def stream_feed(
    job: StreamJob, feed: Feed, source: Source, required_fields: Sequence[str]
) -> DataFrame:
    """Stream the feed's rows in which all ``required_fields`` are non-null.

    Include ``seq`` if the job depends on it. Other fields may be null, in text and tables alike.
    """
    if job.text_input:
        lines_df = _stream_text_lines(
            job, feed.name, source, numbered="seq" in required_fields
        )
        parsed_df = parse_csv(lines_df, feed, required_fields)
        job.append(f"rejected/{feed.name}", rejected(parsed_df).drop(*feed.fields))
        return accepted(parsed_df)

    df = job.table(source, feed.schema)
    incomplete_df = df.filter(~all_not_null(*required_fields)).withColumn(
        "reason", first_missing_reason(*required_fields)
    )
    job.append(f"rejected/{feed.name}", incomplete_df)
    return df.filter(all_not_null(*required_fields))


def stream_requests(
    job: StreamJob, source: Source, zone: str, numbered: bool = False
) -> DataFrame:
    """Stream parsed access log requests. Rows from text files have ``seq`` only if ``numbered``."""
    lines_df = stream_log_lines(job, source, numbered)
    parsed_df = parse_requests(lines_df, zone)
    job.append(
        f"rejected/{ACCESS_LOG.name}",
        rejected(parsed_df).select(*lines_df.columns, "reason"),
    )
    return accepted(parsed_df)


def stream_log_lines(
    job: StreamJob, source: Source, numbered: bool = True
) -> DataFrame:
    """Stream raw access log lines, with the source file or table name in ``file_name``."""
    if job.text_input:
        return _stream_text_lines(job, ACCESS_LOG.name, source, numbered)
    return job.table(source, ACCESS_LOG.schema).withColumn(
        "file_name", lit(ACCESS_LOG.name)
    )


def stream_landed_lines(
    job: StreamJob, source: Source, feed: Feed | None = None
) -> DataFrame:
    """Stream raw CSV lines with their feed and file name, for one ``feed`` or for all feeds.

    All text files are assigned to the given feed. If none is given, the feed is inferred from the
    file name up to the first dash or dot, as in ``logins-20240311.csv``.
    """
    if job.text_input:
        feed_name = (
            lit(feed.name) if feed else regexp_extract("file_name", r"^[^-.]*", 0)
        )
        return _stream_text_lines(
            job, LANDING_LINES.name, source, numbered=True
        ).withColumn("feed", feed_name)
    lines_df = job.table(source, LANDING_LINES.schema)
    return lines_df.filter(col("feed") == feed.name) if feed else lines_df


def _stream_text_lines(
    job: StreamJob, name: str, source: Source, numbered: bool
) -> DataFrame:
    """Stream lines of text files. If ``numbered``, stage them in a table to assign ``seq``."""
    lines_df = job.files(source, "text", "line string").select("_metadata.*", "line")
    if not numbered:
        return lines_df.select("file_name", "line")

    staging_table = job.state(f"{name}_lines", LINE_SCHEMA)
    line_count = CarryOverValue(job, f"{name}_line_count")

    def stage_lines(batch_df: DataFrame, batch_id: int) -> None:
        # Arrival order is by file modification time, then file path, then position in the file.
        split_keys = ["file_modification_time", "file_path", "file_block_start"]
        indexed_df = batch_df.withColumn("index", monotonically_increasing_id())
        splits_df = checkpoint_dataframe(
            indexed_df.groupBy(split_keys).agg(
                F.min("index").alias("first"), count("*").alias("lines")
            )
        )
        batch_line_count = splits_df.agg(zeroifnull(F.sum("lines"))).first()[0]
        previous_total = line_count.before(batch_id) or 0
        line_count.record(batch_id, previous_total + batch_line_count)

        offsets_df = ordered_scan(
            splits_df, [], split_keys, offset=sum_before(col("lines"))
        )
        seq = previous_total + col("offset") + col("index") - col("first")
        staging_table.append(
            indexed_df.join(offsets_df, split_keys).withColumn("seq", seq), batch_id
        )

    job.each_batch(f"{name}_lines", lines_df, stage_lines)
    return job.relay(staging_table)
