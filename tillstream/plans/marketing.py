"""Attribute app installs to marketing channels."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    inline,
    lit,
    struct,
    when,
)

from tillstream.functions.fields import all_not_null
from tillstream.functions.times import DAY, HOUR, SECOND, shift_timestamp
from tillstream.operators.joins import as_of_join, lookup_join
from tillstream.operators.journeys import count_funnel
from tillstream.operators.markov import removal_effects
from tillstream.operators.ordered import following, ordered_scan, previous
from tillstream.operators.sliding import SlidingWindows
from tillstream.plans.traffic import has_behavior
from tillstream.session import checkpoint_dataframe
from tillstream.sources.feeds import MARKETING_EVENTS

# Behavior labels as spelled in the marketing feed, and the ID shared by all opted-out devices.
CLICK = "Click"
DOWNLOAD = "Download"
INSTALL = "Install"
UNINSTALL = "Unistall"
OPTED_OUT_DEVICE_ID = "00000000-0000-0000-0000-000000000000"

MARKETING_WINDOWS = SlidingWindows(HOUR, 10 * SECOND)

# Markov chain states. Channel names are prefixed so they cannot collide with the other three.
_START = "start"
_SUCCESS = "success"
_LOSS = "loss"
_VIA = "via "


def drop_behaviors(
    events: DataFrame, excluded: Sequence[str] = (UNINSTALL,)
) -> DataFrame:
    return events.filter(~has_behavior(*excluded))


def filter_trackable_events(events: DataFrame) -> DataFrame:
    """Drop events that have null fields or come from opted-out devices."""
    return events.filter(
        all_not_null(*MARKETING_EVENTS.fields) & (col("user_id") != OPTED_OUT_DEVICE_ID)
    )


def attribute_installs(events: DataFrame, lookback: timedelta = DAY) -> DataFrame:
    """Attribute each install to the user's last click within ``lookback``.

    Ties are broken by channel name, ascending.
    """
    deduped_events = checkpoint_dataframe(
        events.filter(has_behavior(CLICK, INSTALL))
        .groupBy("user_id", "ts", "behavior")
        .agg(F.min("channel").alias("channel"))
    )
    installs = deduped_events.filter(has_behavior(INSTALL)).select("user_id", "ts")
    clicks = deduped_events.filter(has_behavior(CLICK)).select(
        "user_id", "ts", "channel"
    )
    click = when(col("click.ts") >= shift_timestamp("ts", -lookback), col("click"))
    return as_of_join(installs, clicks, ["user_id"], before="click").select(
        "user_id",
        col("ts").alias("install_ts"),
        click["channel"].alias("click_channel"),
        click["ts"].alias("click_ts"),
    )


def compute_channel_funnel(events: DataFrame) -> DataFrame:
    """Count the users who reach each funnel stage in order, grouped by first-click channel."""
    stages = {
        "clicked": has_behavior(CLICK),
        "downloaded": has_behavior(DOWNLOAD),
        "installed": has_behavior(INSTALL),
        "uninstalled": has_behavior(UNINSTALL),
    }
    funnel = count_funnel(events, ["user_id"], "channel", stages)
    return funnel.withColumn("install_rate", col("installed") / col("clicked"))


def compute_channel_removal_effects(events: DataFrame) -> DataFrame:
    """Compute the share of installs lost by removing each channel from a Markov click-path model."""
    installs = (
        events.filter(has_behavior(INSTALL))
        .groupBy("user_id")
        .agg(F.min("ts").alias("install_ts"))
    )
    clicks = (
        events.filter(has_behavior(CLICK)).select("user_id", "ts", "channel").distinct()
    )
    has_installed = col("install_ts").isNotNull()
    paths = checkpoint_dataframe(
        lookup_join(clicks, installs, ["user_id"], "left")
        .filter(~has_installed | (col("ts") <= col("install_ts")))
        .withColumn("state", concat(lit(_VIA), "channel"))
        .withColumn("ending", when(has_installed, _SUCCESS).otherwise(_LOSS))
    )
    reach = paths.groupBy("state", "channel").agg(
        count_distinct("user_id").alias("users")
    )
    effects = removal_effects(_count_transitions(paths), _START, _SUCCESS)
    return reach.join(effects, "state").drop("state")


def exclude_uninstalls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return marketing events except uninstalls, which do not indicate interest in the app."""
    return drop_behaviors(MARKETING_EVENTS.read(spark, data_dir))


def install_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each install to a channel using last-click attribution with a one-day lookback."""
    return attribute_installs(
        filter_trackable_events(MARKETING_EVENTS.read(spark, data_dir))
    )


def marketing_channel_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the users who download, install and uninstall, per first-click channel."""
    return compute_channel_funnel(
        filter_trackable_events(MARKETING_EVENTS.read(spark, data_dir))
    )


def channel_removal_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the share of installs that would be lost without each channel."""
    return compute_channel_removal_effects(
        filter_trackable_events(MARKETING_EVENTS.read(spark, data_dir))
    )


def _count_transitions(paths: DataFrame) -> DataFrame:
    def build_transition(source: Column, target: Column) -> Column:
        return struct(source.alias("source"), target.alias("target"))

    state = col("state")
    with_adjacent_states = ordered_scan(
        paths,
        ["user_id"],
        ["ts", "channel"],
        last=previous(state),
        next=following(state),
    )
    incoming = build_transition(coalesce("last", lit(_START)), state)
    terminal = build_transition(state, when(col("next").isNull(), col("ending")))
    return (
        with_adjacent_states.select(inline(array(incoming, terminal)))
        .filter(all_not_null("target"))
        .groupBy("source", "target")
        .agg(count("*").alias("weight"))
    )
