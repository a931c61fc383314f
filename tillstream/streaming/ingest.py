"""Incrementally load landed raw lines into typed tables. A rerun reads only new files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, octet_length

from tillstream.functions.fields import to_safe_dir_name, trim_padding
from tillstream.sources.feeds import (
    ACCESS_LOG,
    AD_CLICKS,
    LANDING_LINES,
    LOGINS,
    ORDER_EVENTS,
    RECEIPTS,
    USER_BEHAVIOR,
    Feed,
)
from tillstream.sources.lines import (
    REQUEST_SCHEMA,
    accepted,
    validate_csv,
    parse_csv,
    parse_requests,
    rejected,
)
from tillstream.streaming.inputs import (
    LINE_SCHEMA,
    stream_landed_lines,
    stream_log_lines,
)
from tillstream.streaming.job import FileSink, Source, StreamJob

QUARANTINE_SCHEMA = f"{LINE_SCHEMA}, reason string"

_FILE_KEYS = ["feed", "file_name"]
_FILE_REPORT_SCHEMA = "feed string, file_name string, accepted bigint, rejected bigint"
_MANIFEST_SCHEMA = (
    "feed string, file_name string, line_count bigint, blank_lines bigint, byte_count bigint, "
    "longest_line bigint"
)


class BadLineError(ValueError):
    """Raised in strict mode when a line cannot be parsed."""


def run_ingest(
    job: StreamJob, source: Source, *, feed: Feed, strict: bool = False
) -> DataFrame:
    """Load a feed's CSV lines into a table named after it, and malformed ones into ``quarantine``.

    With ``strict``, a malformed line fails the job before any of its batch is written.
    """
    parsed_df = parse_csv(stream_landed_lines(job, source, feed), feed)
    return _load_parsed_lines(
        job, parsed_df, feed.name, f"seq bigint, {feed.field_schema}", strict
    )


def run_ingest_access_log(
    job: StreamJob, source: Source, *, zone: str = "UTC", strict: bool = False
) -> DataFrame:
    """Load access log lines into ``requests``, and malformed ones into ``quarantine``.

    Timestamps are interpreted in the time zone ``zone``. With ``strict``, a malformed line fails
    the job before any of its batch is written.
    """
    parsed_df = parse_requests(stream_log_lines(job, source), zone)
    return _load_parsed_lines(job, parsed_df, "requests", REQUEST_SCHEMA, strict)


def run_quarantine_bad_lines(job: StreamJob, source: Source) -> DataFrame:
    """Validate all feeds, writing invalid lines to ``quarantine`` and counts to ``file_report``."""
    validated_df = validate_csv(stream_landed_lines(job, source))
    columns = ["seq", *_FILE_KEYS, "line", "reason"]
    quarantine = _append_partitioned_by_feed(
        job, "quarantine", rejected(validated_df).select(columns)
    )
    file_report = job.output("file_report", _FILE_REPORT_SCHEMA)

    def write_file_report(batch_df: DataFrame, batch_id: int) -> None:
        counts_df = batch_df.groupBy(_FILE_KEYS).agg(
            count_if(col("reason").isNull()).alias("accepted"),
            count("reason").alias("rejected"),
        )
        file_report.append(counts_df, batch_id)

    job.each_batch(
        "file_report", validated_df.select(*_FILE_KEYS, "reason"), write_file_report
    )
    job.run()
    return quarantine.read().select(columns)


def run_scan_text_log(job: StreamJob, source: Source) -> DataFrame:
    """Write landed lines to ``raw``, partitioned by feed, and file statistics to ``manifest``."""
    lines_df = stream_landed_lines(job, source)
    _append_partitioned_by_feed(job, "raw", lines_df)
    manifest = job.output("manifest", _MANIFEST_SCHEMA)

    def write_manifest(batch_df: DataFrame, batch_id: int) -> None:
        line_bytes = octet_length("line").cast("bigint")
        entries_df = batch_df.select(
            *_FILE_KEYS,
            lit(1).alias("line_count"),
            (trim_padding("line") == "").cast("int").alias("blank_lines"),
            line_bytes.alias("byte_count"),
            line_bytes.alias("longest_line"),
        )
        manifest.append(_aggregate_manifest(entries_df), batch_id)

    job.each_batch("manifest", lines_df, write_manifest)
    job.run()
    return _aggregate_manifest(manifest.read())


def scan_text_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a manifest with the line, blank line and byte counts of each landed file."""
    return run_scan_text_log(
        StreamJob.replay(spark, "scan_text_log"), LANDING_LINES.path(data_dir)
    )


def quarantine_bad_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the landed lines that do not match their feed's schema, with the rejection reason."""
    job = StreamJob.replay(spark, "quarantine_bad_lines")
    return run_quarantine_bad_lines(job, LANDING_LINES.path(data_dir))


def ingest_access_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the web server's access log into a typed table of requests."""
    job = StreamJob.replay(spark, "ingest_access_log")
    return run_ingest_access_log(job, ACCESS_LOG.path(data_dir))


def ingest_user_behavior(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the landed user behaviour lines into a typed table."""
    return _ingest_landed(spark, data_dir, USER_BEHAVIOR)


def ingest_logins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the landed login lines into a typed table."""
    return _ingest_landed(spark, data_dir, LOGINS)


def ingest_ad_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the landed ad click lines into a typed table."""
    return _ingest_landed(spark, data_dir, AD_CLICKS)


def ingest_order_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the landed order lines into a typed table. Create events have no transaction ID."""
    return _ingest_landed(spark, data_dir, ORDER_EVENTS)


def ingest_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the landed receipt lines into a typed table."""
    return _ingest_landed(spark, data_dir, RECEIPTS)


def _ingest_landed(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    job = StreamJob.replay(spark, f"ingest_{feed.name}")
    return run_ingest(job, LANDING_LINES.path(data_dir), feed=feed)


def _append_partitioned_by_feed(
    job: StreamJob, name: str, lines_df: DataFrame
) -> FileSink:
    """Append lines partitioned by feed, sanitizing feed names for use as directory names."""
    return job.append(
        name, lines_df.withColumn("folder", to_safe_dir_name("feed")), ["folder"]
    )


def _load_parsed_lines(
    job: StreamJob, parsed_df: DataFrame, name: str, schema: str, strict: bool
) -> DataFrame:
    table = job.output(name, schema)
    quarantine = job.output("quarantine", QUARANTINE_SCHEMA)

    def load_batch(batch_df: DataFrame, batch_id: int) -> None:
        rejected_df = rejected(batch_df).select("seq", "file_name", "line", "reason")
        if strict and (bad_row := rejected_df.orderBy("seq").first()):
            raise BadLineError(
                f"{bad_row.file_name}: {bad_row.reason} in {bad_row.line!r}"
            )
        table.append(accepted(batch_df), batch_id)
        quarantine.append(rejected_df, batch_id)

    job.each_batch(name, parsed_df, load_batch)
    job.run(table=name)
    return table.read()


def _aggregate_manifest(entries_df: DataFrame) -> DataFrame:
    sums = (
        F.sum(name).alias(name) for name in ("line_count", "blank_lines", "byte_count")
    )
    return entries_df.groupBy(_FILE_KEYS).agg(
        *sums, F.max("longest_line").alias("longest_line")
    )
