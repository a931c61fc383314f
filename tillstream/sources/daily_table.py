"""Date-partitioned Parquet tables that batch jobs overwrite in whole days."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, collect_set, concat, lit

from tillstream.session import checkpoint_dataframe
from tillstream.sources.listed_table import ManifestTable
from tillstream.sources.storage import NULL_PARTITION


class DailyTable:
    """A table in which each run overwrites only the days that it covers.

    It is partitioned by the ``folders`` columns and ``day``, and is readable as a regular Parquet
    table. Unlike dynamic partition overwrite, a replacement is atomic, drops a day's stale
    partitions that the new run no longer produces, and skips unchanged days.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        day: str,
        folders: Sequence[str] = (),
    ):
        self._table = ManifestTable(spark, path, schema, [*folders, day])
        self._day = day

    def replace_days(self, df: DataFrame, days: DataFrame | None = None) -> None:
        """Overwrite the days present in ``df``, or all of ``days`` if given, with ``df``."""
        existing_df = self.read()
        day = col(self._day).cast("string")
        partition = concat(lit(f"{self._day}="), coalesce(day, lit(NULL_PARTITION)))
        if existing_df.isEmpty():
            self._table.replace(df, [])
            return

        df = checkpoint_dataframe(df.select(existing_df.columns))
        days = df if days is None else days
        target_df = existing_df.filter(
            partition.isin(days.agg(collect_set(partition)).first()[0])
        )
        diff_df = df.exceptAll(target_df).union(target_df.exceptAll(df))
        if changed_partitions := diff_df.agg(collect_set(partition)).first()[0]:
            self._table.replace(
                df.filter(partition.isin(changed_partitions)), changed_partitions
            )

    def read(self) -> DataFrame:
        return self._table.read()
