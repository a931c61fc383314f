"""URL leaderboards published at window end and revised as late data arrives."""

from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_contains,
    col,
    collect_list,
    concat,
    desc,
    element_at,
    greatest,
    least,
    lit,
    posexplode,
    sort_array,
    struct,
    when,
)

from tillstream.functions.times import period_end
from tillstream.operators.ranking import top_n_per_group
from tillstream.operators.sliding import (
    SlidingWindows,
    explode_windows,
    merge_spans_into_runs,
    sum_spans,
    top_n_per_window,
)
from tillstream.session import checkpoint_dataframe

ARRIVAL_SCHEMA = (
    "url string, first_window bigint, first_open bigint, last_window bigint, "
    "corrected_at timestamp, count bigint"
)
REVISION_SCHEMA = (
    "window_end timestamp, revision int, published_at timestamp, rank int, url string, "
    "view_count bigint"
)


def count_arrivals(
    requests: DataFrame, windows: SlidingWindows, correction_interval: timedelta
) -> DataFrame:
    """Count requests by URL, window range and first window still open on arrival.

    A request is late for the windows before ``first_open``. Those are updated at ``corrected_at``,
    the next time the feed's ``clock`` passes a multiple of ``correction_interval``.
    """
    first_window = windows.first("ts")
    last_window = windows.last("ts")
    first_open = least(greatest(first_window, windows.first("clock")), last_window + 1)
    return requests.groupBy(
        "url",
        first_window.alias("first_window"),
        first_open.alias("first_open"),
        last_window.alias("last_window"),
        when(first_open > first_window, period_end("clock", correction_interval)).alias(
            "corrected_at"
        ),
    ).count()


def compute_leaderboard_revisions(
    arrivals: DataFrame, windows: SlidingWindows, top: int
) -> DataFrame:
    """Return every version of each window's leaderboard, from ``revision`` 0 to the final one.

    A correction is published only if it changes the leaderboard. Counts never decrease, so each
    revision can be built from the previous one and the ``top`` highest-ranked corrected URLs.
    """
    on_time = arrivals.withColumns({"first_window": col("first_open"), "late": lit(0)})
    late = arrivals.filter(col("corrected_at").isNotNull()).withColumns(
        {"last_window": col("first_open") - 1, "late": col("count"), "count": lit(0)}
    )
    spans = sum_spans(on_time.unionByName(late), windows, ["url"], ["count", "late"])
    runs = checkpoint_dataframe(
        merge_spans_into_runs(spans, ["url"], ["count", "late"])
    )

    columns = ["window_end", "published_at", "url", "count"]
    initial_rankings = top_n_per_window(
        runs.filter(col("count") > 0), windows, "url", top
    )
    initial_rankings = initial_rankings.withColumn(
        "published_at", col("window_end")
    ).select(columns)
    corrections = _compute_corrected_counts(
        late, runs.filter(col("late") > 0), windows
    ).select(columns)
    top_corrections = top_n_per_group(
        corrections, ["window_end", "published_at"], [desc("count"), "url"], top
    )
    return _compute_leaderboard_changes(
        initial_rankings.unionByName(top_corrections.select(columns)), top
    )


def _compute_corrected_counts(
    late: DataFrame, runs: DataFrame, windows: SlidingWindows
) -> DataFrame:
    """Return the cumulative count per window and URL after each correction that affects it."""
    keys = ["window_end", "url"]
    cumulative_late = F.sum("late").over(
        Window.partitionBy(*keys).orderBy("published_at")
    )
    # Force a sort-merge join: Spark's size estimates ignore the window explode, so it could
    # otherwise broadcast a side that is too large.
    initial_counts = explode_windows(runs, windows).select(*keys, "count").hint("merge")
    return (
        explode_windows(late, windows)
        .groupBy(*keys, col("corrected_at").alias("published_at"))
        .agg(F.sum("late").alias("late"))
        .join(initial_counts, keys)
        .withColumn("count", col("count") + cumulative_late)
    )


def _compute_leaderboard_changes(updates: DataFrame, top: int) -> DataFrame:
    # Negate counts so that an ascending sort orders entries by count descending, then by URL.
    entry = struct((-col("count")).alias("negated"), "url")
    sorted_updates = sort_array(collect_list(struct("published_at", "board")))
    history = aggregate(
        "updates", F.slice("updates", 1, 1), partial(_apply_update, top)
    )
    return (
        updates.groupBy("window_end", "published_at")
        .agg(sort_array(collect_list(entry)).alias("board"))
        .groupBy("window_end")
        .agg(sorted_updates.alias("updates"))
        .select("window_end", posexplode(history).alias("revision", "version"))
        .select(
            "window_end",
            "revision",
            "version.published_at",
            posexplode("version.board"),
        )
        .select(
            "window_end",
            "revision",
            "published_at",
            (col("pos") + 1).alias("rank"),
            "col.url",
            (-col("col.negated")).alias("view_count"),
        )
    )


def _apply_update(top: int, history: Column, update: Column) -> Column:
    current_board = element_at(history, -1)["board"]
    unchanged_entries = F.filter(
        current_board,
        lambda entry: ~array_contains(update["board"]["url"], entry["url"]),
    )
    new_board = F.slice(sort_array(concat(unchanged_entries, update["board"])), 1, top)
    new_history = array_append(history, update.withField("board", new_board))
    return when(new_board == current_board, history).otherwise(new_history)
