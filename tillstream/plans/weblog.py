"""URL and client metrics from the web server access log."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    min_by,
    sequence,
    struct,
    unix_micros,
    zeroifnull,
)

from tillstream.functions.times import MINUTE, bucket, micros, shift_timestamp
from tillstream.operators.graphs import page_rank
from tillstream.operators.journeys import count_page_transitions
from tillstream.operators.sliding import count_sliding
from tillstream.plans.leaderboards import URL_LEADERBOARD
from tillstream.plans.shoppers import SESSION_GAP
from tillstream.session import checkpoint_dataframe
from tillstream.sources.feeds import ACCESS_LOG
from tillstream.sources.lines import accepted, parse_requests

_PERIODS_PER_SLICE = 60


def read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and parse the access log, dropping malformed lines."""
    return accepted(parse_requests(ACCESS_LOG.read(spark, data_dir)))


def detect_request_floods(
    requests: DataFrame, period: timedelta = MINUTE, limit: int = 30
) -> DataFrame:
    """Return the IPs that exceed ``limit`` requests in any ``period``, with their peak count.

    Requests are pre-aggregated per IP and second. The rolling sum is partitioned into time slices
    that overlap by one period, so no task sorts more than one slice for an IP.
    """
    slice_width = _PERIODS_PER_SLICE * period
    primary_slice = bucket("ts", slice_width)
    slices = sequence(
        bucket(shift_timestamp("ts", -period), slice_width), primary_slice
    )
    lookahead_window = (
        Window.partitionBy("ip", "slice")
        .orderBy(unix_micros("ts"))
        .rangeBetween(Window.currentRow, micros(period) - 1)
    )
    return (
        requests.groupBy("ip", "ts")
        .count()
        .withColumn("slice", explode(slices))
        .withColumn("load", F.sum("count").over(lookahead_window))
        .filter(col("slice") == primary_slice)
        .groupBy("ip")
        .agg(
            min_by("ts", struct(-col("load"), "ts")).alias("peak_start"),
            F.max("load").alias("peak_requests"),
            F.sum("count").alias("requests"),
        )
        .filter(col("peak_requests") > limit)
    )


def compute_url_pagerank(
    requests: DataFrame, gap: timedelta = SESSION_GAP, damping: float = 0.85
) -> DataFrame:
    """Compute each URL's PageRank on the graph of page transitions made by client IPs."""
    requests = checkpoint_dataframe(requests.select("seq", "ip", "ts", "url"))
    transitions = checkpoint_dataframe(
        count_page_transitions(requests, "ip", "url", gap)
    )
    urls = requests.select(col("url").alias("node")).distinct()
    ranked = page_rank(urls, transitions.withColumnRenamed("moves", "weight"), damping)
    inbound_counts = transitions.groupBy(col("target").alias("node")).agg(
        F.sum("moves").alias("moves")
    )
    return ranked.join(inbound_counts, "node", "left").select(
        col("node").alias("url"), zeroifnull("moves").alias("moves_in"), "importance"
    )


def url_view_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests per URL in ten-minute windows sliding every five seconds."""
    counts = count_sliding(
        read_requests(spark, data_dir), URL_LEADERBOARD.windows, ["url"]
    )
    return counts.select("window_end", "url", col("count").alias("view_count"))


def url_leaderboard_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render the five most requested URLs in each window as a text report."""
    return URL_LEADERBOARD.render(URL_LEADERBOARD.rank(read_requests(spark, data_dir)))


def request_floods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the client IPs that exceed 30 requests in any 60-second period."""
    return detect_request_floods(read_requests(spark, data_dir))


def url_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score URLs by PageRank over visitors' page transitions."""
    return compute_url_pagerank(read_requests(spark, data_dir))
