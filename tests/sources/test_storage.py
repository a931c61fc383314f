import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import assert_true, col

from tests.support import assert_same_rows, ts_at, make_df
from tillstream.session import settings_applied, get_shared_dir, new_work_dir
from tillstream.sources import storage
from tillstream.sources.batch_log import BatchLog

SCHEMA = "key string, ts timestamp"


@pytest.fixture
def log(spark, tmp_path):
    return BatchLog(spark, f"{tmp_path}/log", SCHEMA, daily_by="ts")


def test_new_log_is_empty(log):
    assert log.read().count() == log.before(0).count() == log.before(5).count() == 0


def test_append_is_idempotent_per_batch_id(spark, log):
    for key in ("first", "repeat"):
        log.append(make_df(spark, SCHEMA, [(key, ts_at(0))]), 0)
    assert_same_rows(log.read(), [("first", ts_at(0))])


def test_failed_write_leaves_no_visible_rows(spark, log):
    df = make_df(spark, SCHEMA, [(key, ts_at(0)) for key in "abcd"]).repartition(4)
    with pytest.raises(PySparkException):
        log.append(df.filter(assert_true(col("key") != "d").isNull()), 0)
    assert not log.has(0) and log.read().count() == 0

    log.append(df, 0)
    assert log.read().count() == 4


@pytest.mark.parametrize("missing", ["_PUBLISHED", "day=2024-03-10/*.parquet"])
def test_partially_published_batch_is_rewritten(spark, log, tmp_path, missing):
    rows = [("a", ts_at(0)), ("b", ts_at(86400))]
    log.append(make_df(spark, SCHEMA, rows), 0)
    next((tmp_path / "log/batch_id=0").glob(missing)).unlink()
    assert not log.has(0)

    log.append(make_df(spark, SCHEMA, rows), 0)
    assert log.has(0)
    assert_same_rows(log.read(), rows)


def test_reads_by_batch_id_by_day_and_latest_per_key(spark, log):
    log.append(make_df(spark, SCHEMA, [("a", ts_at(0)), ("b", ts_at(86400))]), 0)
    log.append(make_df(spark, SCHEMA, []), 1)
    log.append(make_df(spark, SCHEMA, [("a", ts_at(1))]), 3)
    log.append(make_df(spark, SCHEMA, [("c", ts_at(2))]), 6)

    assert_same_rows(log.batches([1, 3]), [("a", ts_at(1))])
    assert_same_rows(
        log.before(6, days_of=log.batch(6)), [("a", ts_at(0)), ("a", ts_at(1))]
    )
    assert_same_rows(
        log.latest("key"), [("a", ts_at(1)), ("b", ts_at(86400)), ("c", ts_at(2))]
    )


def test_scratch_dir_cleanup_preserves_sibling_files(spark, tmp_path):
    (tmp_path / "kept").touch()
    with storage.scratch_folder(spark, str(tmp_path)) as scratch_dir:
        storage.write_note(spark, f"{scratch_dir}/note", "é")
        assert storage.read_metadata(spark, f"{scratch_dir}/note") == "é"
    assert [path.name for path in tmp_path.iterdir()] == ["kept"]


def test_work_dirs_are_unique_and_under_shared_dir(spark):
    first = new_work_dir(spark, "job")
    second = new_work_dir(spark, "job")
    assert first != second and first.startswith(get_shared_dir(spark))


def test_spark_conf_is_restored_on_exit(spark):
    conf_keys = ["spark.sql.shuffle.partitions", "spark.sql.files.minPartitionNum"]
    original_values = [spark.conf.get(key, None) for key in conf_keys]
    with settings_applied(spark, dict.fromkeys(conf_keys, "3")):
        assert spark.conf.get(conf_keys[1]) == "3"
    assert [spark.conf.get(key, None) for key in conf_keys] == original_values
