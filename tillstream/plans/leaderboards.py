"""Sliding window leaderboards, as ranked rows and as human-readable text reports."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat,
    format_string,
    lit,
    sort_array,
    struct,
)

from tillstream.functions.times import HOUR, MINUTE, SECOND, format_utc
from tillstream.operators.sliding import (
    SlidingWindows,
    count_event_spans,
    merge_spans_into_runs,
    top_n_per_window,
)


@dataclass(frozen=True)
class Leaderboard:
    """A leaderboard definition: the column to rank, the windows and the text report layout.

    ``header`` is a format string for the window end, and ``entry`` for the rank, item and count.
    """

    item: str
    windows: SlidingWindows
    top: int
    header: str
    entry: str
    footer: str

    def rank(self, views: DataFrame, within: Sequence[str] = ()) -> DataFrame:
        """Return the most viewed items per window, grouped by the ``within`` columns."""
        return self.rank_spans(
            count_event_spans(views, self.windows, [*within, self.item]), within
        )

    def rank_spans(self, spans: DataFrame, within: Sequence[str] = ()) -> DataFrame:
        runs = merge_spans_into_runs(spans, [*within, self.item])
        return top_n_per_window(runs, self.windows, self.item, self.top, within).select(
            "window_end", *within, "rank", self.item, col("count").alias("view_count")
        )

    def render(self, ranking: DataFrame) -> DataFrame:
        """Format the ranking as one text ``report`` per window."""
        header = format_string(self.header, format_utc("window_end"))
        entry = format_string(self.entry, "rank", self.item, "view_count").alias("text")
        entries = sort_array(collect_list(struct("rank", entry)))["text"]
        report = concat(header, array_join(entries, ""), lit(self.footer))
        return ranking.groupBy("window_end").agg(report.alias("report"))


# The standard leaderboards. Their labels mean time (时间), item (商品), views (浏览量) and visits (访问量).
ITEM_LEADERBOARD = Leaderboard(
    item="item_id",
    windows=SlidingWindows(HOUR, 5 * MINUTE),
    top=3,
    header="====================================\n时间：%s\n",
    entry="No%d:  商品ID=%d  浏览量=%d\n",
    footer="====================================\n\n",
)
URL_LEADERBOARD = Leaderboard(
    item="url",
    windows=SlidingWindows(10 * MINUTE, 5 * SECOND),
    top=5,
    header="时间:%s\n",
    entry="No.%d:URL=%s访问量:%d\n",
    footer="======================================",
)
