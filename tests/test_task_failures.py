"""Check that results are unchanged when tasks fail midway and are retried, as on executor loss."""

import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext
from tests.support import assert_same_rows, run_sql
from tillstream import catalog
from tillstream.plans.logins import (
    assign_failure_periods,
    find_failure_bursts,
    read_login_attempts,
)
from tillstream.reference_sql import load_reference_sql
from tillstream.sources.feeds import AD_CLICKS, LOGINS, USER_BEHAVIOR


def fail_first_attempt(df):
    """Make every task that reads ``df`` fail on its first attempt, after emitting its rows."""

    def yield_then_fail(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("simulated loss of a task")

    return df.mapInArrow(yield_then_fail, df.schema)


def run_reference_sql(data_dir, name):
    return run_sql(data_dir, load_reference_sql(catalog.discover_queries()[name]))


def test_plan_with_sampling_and_checkpointing_tolerates_task_retries(
    spark, awkward_dir
):
    bursts_df = find_failure_bursts(
        assign_failure_periods(
            fail_first_attempt(read_login_attempts(spark, awkward_dir))
        )
    )
    assert_same_rows(bursts_df, run_reference_sql(awkward_dir, "login_failure_bursts"))
