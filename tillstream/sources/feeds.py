"""Schema definitions for all input tables."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class Feed:
    """An input table's name and fields, listed in the column order of its raw text files.

    A sequenced feed also has ``seq``, a unique sequence number that reflects arrival order.
    ``optional`` lists the string fields in which an empty value is parsed as null.
    """

    name: str
    fields: Mapping[str, str]
    sequenced: bool = True
    optional: tuple[str, ...] = ()

    def __str__(self) -> str:
        return self.name

    @property
    def field_schema(self) -> str:
        return ", ".join(f"{name} {sql_type}" for name, sql_type in self.fields.items())

    @property
    def schema(self) -> str:
        return (
            f"seq bigint, {self.field_schema}" if self.sequenced else self.field_schema
        )

    def path(self, data_dir: str) -> str:
        return f"{data_dir}/{self.name}.parquet"

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the table. Timestamps stored without a time zone are interpreted as UTC."""
        return spark.read.schema(self.schema).parquet(self.path(data_dir))


USER_BEHAVIOR = Feed(
    "user_behavior",
    dict(
        user_id="bigint",
        item_id="bigint",
        category_id="int",
        behavior="string",
        ts="timestamp",
    ),
)
LOGINS = Feed(
    "logins", dict(user_id="bigint", ip="string", event_type="string", ts="timestamp")
)
AD_CLICKS = Feed(
    "ad_clicks",
    dict(
        user_id="bigint",
        ad_id="bigint",
        province="string",
        city="string",
        ts="timestamp",
    ),
)
ORDER_EVENTS = Feed(
    "order_events",
    dict(order_id="bigint", event_type="string", tx_id="string", ts="timestamp"),
    optional=("tx_id",),
)
RECEIPTS = Feed(
    "receipts",
    dict(tx_id="string", pay_channel="string", ts="timestamp"),
    sequenced=False,
)
MARKETING_EVENTS = Feed(
    "marketing_events",
    dict(user_id="string", behavior="string", channel="string", ts="timestamp"),
    sequenced=False,
)
ACCESS_LOG = Feed("access_log", dict(line="string"))
LANDING_LINES = Feed(
    "landing_lines", dict(feed="string", file_name="string", line="string")
)
CLICK_REVIEWS = Feed(
    "click_reviews", dict(user_id="bigint", is_fraud="boolean"), sequenced=False
)
EVENTS = Feed(
    "events",
    dict(
        event_id="bigint",
        ts="timestamp",
        user_id="bigint",
        event_type="string",
        value="double",
    ),
    sequenced=False,
)

CSV_FEEDS = (USER_BEHAVIOR, LOGINS, AD_CLICKS, ORDER_EVENTS, RECEIPTS)
TYPED_FEEDS = (*CSV_FEEDS, MARKETING_EVENTS)
