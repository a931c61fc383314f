from pyspark.sql.functions import lit

from tests.support import make_df, collect_rows
from tillstream.operators.bloom import FILTER_SCHEMA, flag_new_members
from tillstream.session import checkpoint_dataframe


def test_scalable_filter_has_no_false_negatives_and_few_false_positives(spark):
    filter_df = make_df(spark, FILTER_SCHEMA, [])
    n_seen = 0
    for period, n_members in enumerate([100, 3000, 60_000]):
        members_df = spark.range(n_members).withColumn("period", lit(period))
        flagged_df, updated_filter_df = flag_new_members(
            members_df, "id", "period", filter_df
        )
        new_members = [
            member for (member,) in collect_rows(flagged_df.filter("is_new"), "id")
        ]

        assert min(new_members) >= n_seen
        assert len(new_members) >= 0.999 * (n_members - n_seen)
        filter_df = checkpoint_dataframe(updated_filter_df)
        n_seen = n_members

    assert filter_df.select("blocks").distinct().count() == 3
    assert filter_df.count() * 64 < n_seen * 8
