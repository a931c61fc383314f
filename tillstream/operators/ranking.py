"""Top-N ranking within groups."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, xxhash64

from tillstream.session import get_shuffle_partitions


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    n: int,
    rank: str = "rank",
) -> DataFrame:
    """Return the top ``n`` rows of each group, ranked from 1. ``order`` must not produce ties.

    Spark limits each group to ``n`` rows before the shuffle, but only up to a threshold on ``n``.
    Above it, a salted first pass applies the limit, so a skewed group is never sorted in one task.
    """
    spark = df.sparkSession

    def limit_groups(input_df: DataFrame, *salt: Column) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*keys, *salt).orderBy(*order)
        )
        return input_df.withColumn(rank, row_number).filter(col(rank) <= n)

    if n > int(spark.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")):
        df = limit_groups(
            df, pmod(xxhash64(*df.columns), lit(get_shuffle_partitions(spark)))
        )
    return limit_groups(df)
