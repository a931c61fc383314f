"""Clickstream operators: sessionization, page transitions and funnels."""

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lag, struct

from tillstream.functions.times import bucket, micros, shift_timestamp
from tillstream.operators.joins import lookup_join
from tillstream.operators.ordered import ordered_scan, previous
from tillstream.operators.rows import union_all


def sessionize(
    events: DataFrame,
    keys: Sequence[str],
    gap: timedelta,
    count_conditions: Mapping[str, Column],
) -> DataFrame:
    """Return one row per session with ``first_ts``, ``last_ts`` and an event count per condition.

    Inactivity longer than ``gap`` ends a session. ``events`` is a batch DataFrame or a watermarked
    stream. Batch events are pre-aggregated into buckets of width ``gap``, which cannot contain a
    session boundary, so even a hot key has only one row per bucket to sort.
    """
    aggregations = [
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        *(
            count_if(condition).alias(name)
            for name, condition in count_conditions.items()
        ),
    ]
    if events.isStreaming:
        session_window = F.session_window("ts", f"{micros(gap)} microseconds")
        return (
            events.groupBy(*keys, session_window)
            .agg(*aggregations)
            .drop("session_window")
        )

    window = Window.partitionBy(*keys).orderBy("bucket")
    is_new_session = col("first_ts") > shift_timestamp(lag("last_ts").over(window), gap)
    return (
        events.groupBy(*keys, bucket("ts", gap).alias("bucket"))
        .agg(*aggregations)
        .withColumn("starts_anew", is_new_session)
        .withColumn("session", count_if("starts_anew").over(window))
        .groupBy(*keys, "session")
        .agg(
            F.min("first_ts").alias("first_ts"),
            F.max("last_ts").alias("last_ts"),
            *(F.sum(name).alias(name) for name in count_conditions),
        )
        .drop("session")
    )


def count_page_transitions(
    events: DataFrame, visitor_col: str, page_col: str, gap: timedelta
) -> DataFrame:
    """Count page transitions from ``source`` to ``target`` as ``moves``.

    A transition is two consecutive events of a visitor, ordered by ``ts`` and then ``seq``, that
    are on different pages and at most ``gap`` apart.
    """
    visits = events.select(visitor_col, "ts", "seq", col(page_col).alias("target"))
    lagged_df = ordered_scan(
        visits, [visitor_col], ["ts", "seq"], last=previous(struct("ts", "target"))
    )
    is_transition = (col("last.target") != col("target")) & (
        col("ts") <= shift_timestamp("last.ts", gap)
    )
    return (
        lagged_df.filter(is_transition)
        .groupBy(col("last.target").alias("source"), "target")
        .agg(count("*").alias("moves"))
    )


def count_funnel(
    events: DataFrame,
    keys: Sequence[str],
    cohort_col: str,
    stages: Mapping[str, Column],
) -> DataFrame:
    """Count, per cohort, the keys that reach each of the ordered ``stages``.

    A key reaches a stage with its earliest matching event at or after the time it reached the
    previous stage. Its cohort comes from its earliest first-stage event, with ties broken by the
    smallest cohort value.
    """
    (entry_stage, entry_condition), *remaining_stages = stages.items()
    first_cohort = (
        col(cohort_col)
        if cohort_col in keys
        else F.min(struct("ts", cohort_col))[cohort_col]
    )
    grouped_entries = events.filter(entry_condition).groupBy(*keys)
    reached_df = grouped_entries.agg(
        first_cohort.alias("_cohort"), F.min("ts").alias("_since")
    )
    stage_dfs = {entry_stage: reached_df}
    for stage, condition in remaining_stages:
        reached_df = stage_dfs[stage] = (
            lookup_join(events.filter(condition).select(*keys, "ts"), reached_df, keys)
            .filter(col("ts") >= col("_since"))
            .groupBy(*keys, "_cohort")
            .agg(F.min("ts").alias("_since"))
        )
    # Counting the timestamps keeps each stage's plan identical in both uses, so Spark runs it once.
    combined_df = union_all(
        stage_df.select(col("_cohort").alias(cohort_col), col("_since").alias(stage))
        for stage, stage_df in stage_dfs.items()
    )
    return combined_df.groupBy(cohort_col).agg(
        *(count(stage).alias(stage) for stage in stages)
    )
