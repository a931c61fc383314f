from tests.support import collect_rows
from tillstream.streaming.carried import CarryOverRows


def test_carry_over_deletes_only_stale_snapshots_from_current_run(spark, site):
    for batch_ids in ([0, 1], [1, 2, 4, 5, 7]):
        carry_over = CarryOverRows(site.job(), "open", "id bigint")
        for batch_id in batch_ids:
            carry_over.record(batch_id, spark.range(batch_id, batch_id + 1))

    assert [collect_rows(carry_over.before(batch_id)) for batch_id in (0, 7, 8)] == [
        [],
        [(5,)],
        [(7,)],
    ]
    retained_dirs = sorted(
        path.name for path in (site.root / "checkpoint/tables/open").iterdir()
    )
    assert retained_dirs == [f"batch_id={batch_id}" for batch_id in (0, 1, 5, 7)]
