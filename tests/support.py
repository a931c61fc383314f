"""Helpers to build small inputs and to compare results."""

from collections import Counter
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

START = datetime(2024, 3, 9, tzinfo=UTC)

# Disable AQE and automatic broadcast joins so that small tables are planned like large ones.
LARGE_TABLE_CONF = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def ts_at(seconds):
    """Return the timestamp ``seconds`` after ``START``, which is a UTC midnight."""
    return START + timedelta(seconds=seconds)


def make_arrow_table(schema, rows):
    fields = [
        (name, _ARROW_TYPES[sql_type])
        for name, sql_type in map(str.split, schema.split(", "))
    ]
    records = [dict(zip(dict(fields), row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, pa.schema(fields))


def make_df(spark, schema, rows):
    return spark.createDataFrame(make_arrow_table(schema, rows))


def add_sequence_numbers(feed, rows, start=0):
    """Prepend an arrival sequence number to each row if the feed is sequenced."""
    return (
        [(seq, *row) for seq, row in enumerate(rows, start)] if feed.sequenced else rows
    )


def make_feed_df(spark, feed, rows):
    return make_df(spark, feed.schema, add_sequence_numbers(feed, rows))


def write_feed(data_dir, feed, rows):
    pq.write_table(
        make_arrow_table(feed.schema, add_sequence_numbers(feed, rows)),
        feed.path(data_dir),
    )


def collect_rows(result, *columns, time_type=_ARROW_TYPES["timestamp"]):
    """Collect a DataFrame or Arrow table as a list of tuples, with timestamps in UTC."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    selected = table.select(columns).columns if columns else table.columns
    converted = (
        col.cast(time_type) if pa.types.is_timestamp(col.type) else col
        for col in selected
    )
    return list(zip(*(column.to_pylist() for column in converted), strict=True))


def assert_same_rows(actual, expected):
    """Assert that rows are equal as multisets, comparing floats to nine significant digits."""
    actual_counts = _to_multiset(actual)
    expected_counts = _to_multiset(expected)
    extra = list((actual_counts - expected_counts).elements())
    missing = list((expected_counts - actual_counts).elements())
    assert not extra and not missing, f"unexpected: {extra[:5]}\nmissing: {missing[:5]}"


def run_sql(data_dir, statement):
    """Run a DuckDB statement against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        return pa.table(connection.sql(statement))


def collect_shuffle_stats(df):
    """Execute ``df`` and return each shuffle's partitioning, partition count and rows written.

    The query must have been planned with adaptive execution disabled.
    """
    df.collect()
    nodes = [df._jdf.queryExecution().executedPlan()]
    shuffles = []
    while nodes:
        node = nodes.pop()
        nodes.extend(map(node.children().apply, range(node.children().size())))
        if node.nodeName() == "Exchange":
            rows_written = node.metrics().apply("shuffleRecordsWritten").value()
            shuffles.append(
                (
                    node.outputPartitioning().toString(),
                    node.numPartitions(),
                    rows_written,
                )
            )
    return shuffles


def _to_multiset(result):
    if isinstance(result, list):
        return Counter(tuple(map(_round_if_float, row)) for row in result)
    # Compare timestamps as epoch microseconds, because a window can end after datetime.max.
    table = result if isinstance(result, pa.Table) else result.toArrow()
    rows = collect_rows(table, time_type=pa.int64())
    return _to_multiset(rows) if pa.float64() in table.schema.types else Counter(rows)


def _round_if_float(value):
    if isinstance(value, datetime):
        return (value - datetime.fromtimestamp(0, UTC)) // timedelta(microseconds=1)
    return float(f"{value:.9g}") if isinstance(value, float) else value
