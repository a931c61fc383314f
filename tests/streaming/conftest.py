import pytest

from tests.streaming.site import JobHarness


@pytest.fixture
def site(spark, two_partitions, tmp_path):
    return JobHarness(spark, tmp_path)
