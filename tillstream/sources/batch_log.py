"""Append-only Parquet tables with one partition directory per micro-batch."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, max_by, struct, unix_date
from pyspark.sql.types import StructType

from tillstream.functions.times import to_local_date
from tillstream.sources import storage

# Historical data used to bootstrap a table is stored before the stream's batch 0.
INITIAL_LOAD_BATCH_ID = -1


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so it can eliminate joins with it."""
    return spark.createDataFrame([], schema).limit(0)


class BatchLog:
    """An append-only table with idempotent micro-batch writes.

    Spark retries a failed batch with the same ID and rows, so skipping an already published
    ``batch_id=N`` directory gives exactly-once output. With ``daily_by``, each batch is also
    partitioned by that column's UTC date, so a job rereads only the affected days.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, daily_by: str | None = None
    ):
        self.path = path
        self.schema = schema
        self._spark = spark
        self._columns = StructType.fromDDL(schema).fieldNames()
        self._daily_by = daily_by
        self._own = storage.NumberedDirWriter(spark)
        storage.make_dir(spark, path)

    def append(self, df: DataFrame, batch_id: int) -> None:
        df = df.select(self._columns)
        if self._daily_by:
            df = df.withColumn("day", to_local_date(self._daily_by))
        self._own.write(
            batch_id, df, self._folder(batch_id), ["day"] if self._daily_by else []
        )

    def has(self, batch_id: int) -> bool:
        return storage.is_published(self._spark, self._folder(batch_id))

    def drop_own_batches(self, before: int) -> None:
        """Delete the batches written by this instance whose ID is less than ``before``."""
        self._own.remove_before(before)

    def read(self) -> DataFrame:
        return self.history().select(self._columns)

    def history(self, days_of: DataFrame | None = None) -> DataFrame:
        """Read all rows with their ``batch_id``, optionally pruned to the dates in ``days_of``."""
        schema = f"{self.schema}, batch_id bigint, day date"
        df = self._spark.read.schema(schema).parquet(self.path)
        if days_of is not None:
            days = days_of.agg(
                collect_set(unix_date(to_local_date(self._daily_by)))
            ).first()[0]
            df = df.filter(unix_date("day").isin(days))
        return df.drop("day")

    def latest(self, *keys: str) -> DataFrame:
        """Return the latest row for each key, as determined by ``batch_id``."""
        values = struct(*(name for name in self._columns if name not in keys))
        latest_df = (
            self.history()
            .groupBy(*keys)
            .agg(max_by(values, "batch_id").alias("newest"))
        )
        return latest_df.select(*keys, "newest.*").select(self._columns)

    def batch(self, batch_id: int) -> DataFrame:
        return self.batches([batch_id])

    def batches(self, batch_ids: Iterable[int]) -> DataFrame:
        """Read the given batches without listing the table's other directories."""
        batch_dirs = list(map(self._folder, batch_ids))
        if not batch_dirs:
            return create_empty_df(self._spark, self.schema)
        return self._spark.read.schema(self.schema).parquet(
            *batch_dirs, recursiveFileLookup=True
        )

    def before(self, batch_id: int, *, days_of: DataFrame | None = None) -> DataFrame:
        """Read the rows of all batches before ``batch_id``."""
        if not any(map(self.has, reversed(range(INITIAL_LOAD_BATCH_ID, batch_id)))):
            return create_empty_df(self._spark, self.schema)
        return (
            self.history(days_of)
            .filter(col("batch_id") < batch_id)
            .select(self._columns)
        )

    def _folder(self, batch_id: int) -> str:
        return f"{self.path}/batch_id={batch_id}"
