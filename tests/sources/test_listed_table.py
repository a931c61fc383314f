import pytest
from pyspark.sql.functions import lit

from tests.support import assert_same_rows
from tillstream.sources import storage
from tillstream.sources.listed_table import ManifestTable


@pytest.fixture
def table(spark, tmp_path):
    return ManifestTable(spark, f"{tmp_path}/a table", "id bigint, part int", ["part"])


def batch(spark, batch_id):
    return spark.range(10 * batch_id, 10 * batch_id + 10).withColumn("part", lit(1))


def test_interrupt_before_manifest_write_leaves_table_unchanged(
    spark, table, monkeypatch
):
    def raise_interrupt(*_):
        raise KeyboardInterrupt

    for batch_id in (0, 1):
        table.append_batch(batch(spark, batch_id), batch_id)
    operations = [
        lambda: table.append_batch(batch(spark, 2), 2),
        lambda: table.merge_small_files(10**6),
    ]
    for operation in operations:
        with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
            patch.setattr(storage, "write_note", raise_interrupt)
            operation()
    assert_same_rows(spark.read.parquet(table.path).select("id"), spark.range(20))

    for operation in operations * 2:
        operation()
    assert_same_rows(spark.read.parquet(table.path).select("id"), spark.range(30))
    assert len(table.read().inputFiles()) == 1


def test_compaction_respects_target_file_size(spark, table):
    for batch_id in range(12):
        table.append_batch(batch(spark, batch_id), batch_id)
    max_file_size = max(
        file.size for file in storage.list_data_files(spark, table.path)
    )
    table.merge_small_files(3 * max_file_size)
    assert len(table.read().inputFiles()) == 4
    assert_same_rows(table.read().select("id"), spark.range(120))
