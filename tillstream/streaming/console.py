"""Print a job's output while it is being written."""

from pyspark.sql import DataFrame, SparkSession

from tillstream.session import get_shared_dir
from tillstream.sources.storage import scratch_folder


def watch_output(
    spark: SparkSession, folder: str, rows: int = 100, follow: bool = False
) -> None:
    """Print up to ``rows`` rows of an output, prefixed with its directory name.

    With ``follow``, keep running and do the same for each new batch.
    """
    label = folder.rstrip("/").rpartition("/")[2]

    def print_batch(batch_df: DataFrame, _: int) -> None:
        string_columns = (
            batch_df[name].cast("string")
            for name in batch_df.columns
            if name != "batch_id"
        )
        for row in batch_df.select(*string_columns).take(rows):
            print(f"{label}>", *row)

    stream = spark.readStream.schema(spark.read.parquet(folder).schema).parquet(folder)
    with scratch_folder(spark, get_shared_dir(spark)) as temp_dir:
        writer = stream.writeStream.foreachBatch(print_batch).option(
            "checkpointLocation", temp_dir
        )
        (
            writer if follow else writer.trigger(availableNow=True)
        ).start().awaitTermination()
