"""Parse raw text lines into typed records.

Every parser preserves its input columns and adds ``reason``, which holds the reject reason or null
for a valid line. No lines are dropped, so a job can route valid and rejected records separately.
"""

from collections.abc import Collection, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    get,
    lit,
    nullif,
    size,
    split,
    substring,
    try_make_timestamp,
    when,
)

from tillstream.functions.fields import from_epoch_seconds, to_integer, trim_padding
from tillstream.operators.rows import prevent_filter_pushdown
from tillstream.sources.feeds import CSV_FEEDS, Feed

REQUEST_SCHEMA = (
    "seq bigint, ip string, user_id string, ts timestamp, method string, url string"
)

# Field positions in a space-delimited access log line, and its dd/MM/yyyy:HH:mm:ss time format.
_REQUEST_FIELD_POSITIONS = {"ip": 0, "user_id": 1, "ts": 3, "method": 5, "url": 6}
_REQUEST_TIME_PATTERN = r"\A\d\d/\d\d/\d{4}:\d\d:\d\d:[0-5]\d\z"


def parse_csv(
    lines: DataFrame, feed: Feed, required_fields: Collection[str] | None = None
) -> DataFrame:
    """Parse ``line`` into the feed's fields. Quotes are literal and extra fields are ignored.

    A line with an invalid number is rejected. If ``required_fields`` is given, invalid numbers in
    other fields become null instead.
    """
    parsed = _split_fields(lines, ",", len(feed.fields)).withColumns(
        _parse_csv_fields(feed)
    )
    reason = _csv_reject_reason(
        feed, {name: col(name) for name in required_fields or feed.fields}
    )
    return _with_reject_reason(parsed, reason, feed.fields)


def validate_csv(lines: DataFrame, feeds: Sequence[Feed] = CSV_FEEDS) -> DataFrame:
    """Validate lines from multiple feeds in one pass, each against the schema of its ``feed``."""
    reason = when(~col("feed").isin([feed.name for feed in feeds]), "unknown_feed")
    for feed in feeds:
        reason = reason.when(
            col("feed") == feed.name, _csv_reject_reason(feed, _parse_csv_fields(feed))
        )
    return _with_reject_reason(
        _split_fields(lines, ",", max(len(feed.fields) for feed in feeds)), reason
    )


def parse_requests(lines: DataFrame, zone: str = "UTC") -> DataFrame:
    """Parse access log lines. Timestamps are read in ``zone``, ignoring the logged UTC offset."""
    field_count = max(_REQUEST_FIELD_POSITIONS.values()) + 1
    values = {name: _field(index) for name, index in _REQUEST_FIELD_POSITIONS.items()}
    # Servers log the user ID in one of two fields and a dash in the other.
    values["user_id"] = when(values["user_id"] == "-", _field(2)).otherwise(
        values["user_id"]
    )
    values["ts"] = _parse_request_time(values["ts"], zone)
    reason = (
        _field_count_reject_reason(field_count)
        .when(col("ts").isNull(), "bad_time")
        .when(col("url") == "", "empty_url")
    )
    return _with_reject_reason(
        _split_fields(lines, " ", field_count).withColumns(values), reason, values
    )


def accepted(parsed: DataFrame) -> DataFrame:
    return parsed.filter(col("reason").isNull()).drop("reason", "line", "file_name")


def rejected(parsed: DataFrame) -> DataFrame:
    return parsed.filter(col("reason").isNotNull())


def _split_fields(lines: DataFrame, separator: str, field_count: int) -> DataFrame:
    fields = {
        f"_field{index}": trim_padding(get("_fields", index))
        for index in range(field_count)
    }
    split_df = lines.withColumn("_fields", split("line", separator, field_count + 1))
    return split_df.withColumns(fields)


def _field(index: int) -> Column:
    return col(f"_field{index}")


def _with_reject_reason(
    parsed: DataFrame, reason: Column, fields: Iterable[str] = ()
) -> DataFrame:
    output_columns = [name for name in parsed.columns if not name.startswith("_field")]
    return prevent_filter_pushdown(
        parsed.select(*output_columns, reason.alias("reason")), *fields, "reason"
    )


def _parse_csv_fields(feed: Feed) -> dict[str, Column]:
    values = {}
    for index, (name, sql_type) in enumerate(feed.fields.items()):
        text = _field(index)
        if sql_type == "string":
            values[name] = nullif(text, lit("")) if name in feed.optional else text
        elif sql_type == "timestamp":
            values[name] = from_epoch_seconds(text)
        else:
            values[name] = to_integer(text, sql_type)
    return values


def _csv_reject_reason(feed: Feed, values: Mapping[str, Column]) -> Column:
    reason = _field_count_reject_reason(len(feed.fields))
    for name, sql_type in feed.fields.items():
        if name in values and sql_type in ("int", "bigint"):
            reason = reason.when(values[name].isNull(), "bad_number")
    return reason.when(values["ts"].isNull(), "bad_time")


def _field_count_reject_reason(field_count: int) -> Column:
    short_line_reason = when(trim_padding("line") == "", "blank").otherwise(
        "too_few_fields"
    )
    return when(size("_fields") < field_count, short_line_reason)


def _parse_request_time(text: Column, zone: str) -> Column:
    def extract_int(start: int, length: int = 2) -> Column:
        return substring(text, start, length).try_cast("int")

    timestamp = try_make_timestamp(
        years=extract_int(7, 4),
        months=extract_int(4),
        days=extract_int(1),
        hours=extract_int(12),
        mins=extract_int(15),
        secs=extract_int(18),
        timezone=lit(zone),
    )
    return when(text.rlike(_REQUEST_TIME_PATTERN), timestamp)
