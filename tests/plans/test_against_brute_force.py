"""Check exact queries that SQL cannot express against brute-force Python on the same tables."""

from collections import Counter, defaultdict
from datetime import timedelta
from itertools import pairwise

import pytest

from tests import by_hand
from tests.support import assert_same_rows, make_df, collect_rows, run_sql
from tillstream.plans.baskets import mine_association_rules, items_bought_together
from tillstream.plans.logins import login_attack_rings
from tillstream.plans.marketing import OPTED_OUT_DEVICE_ID, channel_removal_effects
from tillstream.plans.payments import filter_payments, reconcile_one_to_one
from tillstream.plans.weblog import url_importance
from tillstream.reference_sql import load_reference_sql
from tillstream.streaming.ingest import ingest_access_log


def test_each_receipt_is_matched_once_or_stored_as_unmatched(spark, data_dir, tmp_path):
    payments_sql = f"{load_reference_sql(filter_payments)} ORDER BY pay_ts, pay_seq"
    receipts_sql = "FROM receipts ORDER BY ts, pay_channel NULLS FIRST"
    unmatched = collect_rows(run_sql(data_dir, receipts_sql))
    expected = []
    for payment in collect_rows(run_sql(data_dir, payments_sql)):
        _, _, tx_id, pay_ts = payment
        candidates = (
            receipt for receipt in unmatched if receipt[0] == tx_id and receipt[2]
        )
        in_range = (
            receipt
            for receipt in candidates
            if abs(receipt[2] - pay_ts) <= timedelta(seconds=5)
        )
        if matched := next(in_range, None):
            unmatched.remove(matched)
        expected.append((*payment, *(matched[1:] if matched else (None, None))))

    reconciled_df = reconcile_one_to_one(
        spark, data_dir, store_dir=f"{tmp_path}/unbooked"
    )
    assert_same_rows(reconciled_df, expected)
    assert_same_rows(spark.read.parquet(f"{tmp_path}/unbooked"), unmatched)


def test_attack_rings_match_connected_components_of_users_and_ips(spark, data_dir):
    edges_sql = """
        SELECT user_id, ip FROM logins
        WHERE event_type = 'fail' AND user_id IS NOT NULL AND ip <> ''
    """
    expected = []
    for component in by_hand.components(collect_rows(run_sql(data_dir, edges_sql))):
        users = [node for node in component if isinstance(node, int)]
        expected += [
            (user, min(users), len(users), len(component) - len(users))
            for user in users
        ]
    assert_same_rows(login_attack_rings(spark, data_dir), expected)


def test_url_importance_matches_reference_pagerank(spark, data_dir):
    parsed = run_sql(data_dir, load_reference_sql(ingest_access_log))
    requests = sorted(collect_rows(parsed, "ip", "ts", "seq", "url"))
    transitions = Counter(
        (url, next_url)
        for (ip, ts, _, url), (next_ip, next_ts, _, next_url) in pairwise(requests)
        if ip == next_ip and url != next_url and next_ts - ts <= timedelta(minutes=30)
    )
    urls = list({url for *_, url in requests})
    inbound_counts = Counter(target for _, target in transitions.elements())

    result = url_importance(spark, data_dir).toArrow()
    assert dict(collect_rows(result, "url", "moves_in")) == {
        url: inbound_counts[url] for url in urls
    }
    importance = dict(collect_rows(result, "url", "importance"))
    assert importance == pytest.approx(by_hand.page_rank(urls, transitions), rel=1e-7)


def test_removal_effects_use_full_click_paths(spark, data_dir):
    valid_events_sql = (
        "SELECT DISTINCT * FROM marketing_events WHERE COLUMNS(*) IS NOT NULL"
    )
    events_by_user = defaultdict(list)
    for user, behavior, channel, ts in collect_rows(
        run_sql(data_dir, valid_events_sql)
    ):
        events_by_user[user].append((ts, channel, behavior))
    events_by_user.pop(OPTED_OUT_DEVICE_ID)

    transitions, user_counts = Counter(), Counter()
    for rows in map(sorted, events_by_user.values()):
        install_times = [ts for ts, _, behavior in rows if behavior == "Install"]
        cutoff_ts = min(install_times, default=rows[-1][0])
        path = [
            channel
            for ts, channel, behavior in rows
            if behavior == "Click" and ts <= cutoff_ts
        ]
        if path:
            transitions.update(pairwise([None, *path, bool(install_times)]))
            user_counts.update(set(path))

    result = channel_removal_effects(spark, data_dir).toArrow()
    assert dict(collect_rows(result, "channel", "users")) == user_counts
    effects = by_hand.removal_effects(transitions, start=None, goal=True)
    assert dict(collect_rows(result, "channel", "removal_effect")) == pytest.approx(
        effects
    )


def test_association_rules_cover_every_frequent_itemset(spark, data_dir):
    purchases_sql = "FROM user_behavior WHERE behavior = 'buy' AND COLUMNS('user_id|item_id') IS NOT NULL"
    buyers = defaultdict(set)
    for user, item in collect_rows(
        run_sql(data_dir, purchases_sql), "user_id", "item_id"
    ):
        buyers[item].add(user)
    frequent_itemsets = {(): set().union(*buyers.values())}
    num_buyers = len(frequent_itemsets[()])
    for item in sorted(buyers):
        for itemset, users in list(frequent_itemsets.items()):
            if len(users & buyers[item]) >= max(5, num_buyers / 1000):
                frequent_itemsets[(*itemset, item)] = users & buyers[item]

    expected = []
    for itemset, users in frequent_itemsets.items():
        for item in itemset if len(itemset) > 1 else ():
            antecedent = tuple(other for other in itemset if other != item)
            confidence = len(users) / len(frequent_itemsets[antecedent])
            lift = confidence * num_buyers / len(buyers[item])
            expected.append(
                (",".join(map(str, antecedent)), item, len(users), confidence, lift)
            )
    assert_same_rows(items_bought_together(spark, data_dir), expected)


def test_itemsets_require_five_buyers_and_sort_items_numerically(spark):
    purchases = [(user, item) for user in range(5) for item in (-1, 9, 10)]
    purchases += [(user, 77) for user in range(1, 10)] * 2
    purchases_df = make_df(spark, "user_id bigint, item_id bigint", purchases)
    rules = collect_rows(mine_association_rules(purchases_df))
    assert len(rules) == 9 and ("9,10", -1, 5, 1.0, 2.0) in rules
    assert mine_association_rules(purchases_df, least_share=0.51).count() == 0
    assert mine_association_rules(purchases_df.limit(0)).count() == 0
