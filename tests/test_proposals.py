"""Weight proposals and ad-group suggestions, against plain Python versions and on rows made up here."""

from collections import defaultdict

import pytest

from adpulse.operators.name_suggestions import suggest_adgroups
from adpulse.operators.rebalancing import rebalanced_weights
from adpulse.operators.spend import adgroup_names
from adpulse.plans import proposals, spend
from adpulse.sources.tables import Tables

NAMES = "account_id long, adgroup_id long, campaign_name string, adgroup_name string, is_current boolean"


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def plain(name):
    return (name or "").strip().lower()


@pytest.fixture(scope="module")
def weights(spark):
    current = spark.createDataFrame(
        [(1, 1, 50, 1, "a", 0), (1, 51, 100, 1, "b", 0), (1, 101, 120, 1, "c", 1), (1, 121, 121, 1, "never clicked", 0),
         (2, 1, 1, 1, "a", 0), (2, 2, 2, 1, "b", 0), (2, 3, 3, 1, "d", 0), (3, 1, 7, 1, "z", 0), (4, 1, 5, 1, "a", 1)],
        "map_master_id long, weight_start long, weight_end long, typetag_id long, keyword string, weight_locked int")
    epc = spark.createDataFrame(
        [(1, 1, "a", 0.3), (1, 1, "b", 0.1), (1, 1, "c", 9.0), (2, 1, "a", 1.0), (2, 1, "b", 1.0), (2, 1, "d", 2.0), (3, 1, "z", 0.0)],
        "map_master_id long, typetag_id long, keyword string, epc double")
    return {(r.map_master_id, r.keyword): r for r in rebalanced_weights(current, epc).collect()}


def test_weights_follow_earnings(weights):
    assert [weights[1, k].new_weight for k in ("a", "b", "c", "never clicked")] == [75, 25, 20, 1]
    assert weights[3, "z"].new_weight == 7 and weights[4, "a"].new_weight == 5


def test_fractions_keep_the_total(weights):
    assert [weights[2, k].target_weight for k in "abd"] == [0.75, 0.75, 1.5]
    assert [weights[2, k].new_weight for k in "abd"] == [1, 1, 1]


def test_suggestions_break_ties_and_show_current_names(spark):
    names = spark.createDataFrame(
        [(1, 5, "Yoga - Brand 3", "best shoes", True), (1, 4, "old", "name", False), (1, 4, "new", "name", True),
         (1, 3, "OLD ", "name", False), (1, 3, "x", "y", True), (1, 9, "été", "", True)], NAMES)
    wanted = spark.createDataFrame(
        [(1, "Yoga - Brand 3", "BEST SHOE"), (1, " Olds", "name"), (1, "ete", None), (2, "a", "b")],
        "account_id long, campaign_name string, adgroup_name string")
    got = {(r[0], r[1]): tuple(r)[3:] for r in suggest_adgroups(wanted, names).collect()}
    assert got == {(1, "Yoga - Brand 3"): (5, "Yoga - Brand 3", "best shoes", 1), (1, " Olds"): (3, "x", "y", 1),
                   (1, "ete"): (9, "été", "", 2), (2, "a"): (None, None, None, None)}


def test_suggestions_equal_a_full_comparison(spark, odd_root):
    t = Tables(spark, odd_root)
    by_account = defaultdict(list)
    for n in adgroup_names(t.adgroup, t.account).collect():
        by_account[n.account_id].append(n)
    unmatched = spend.resolve_adgroups(spark, odd_root).filter("adgroup_id IS NULL").collect()
    want = {}
    for u in unmatched:
        ranked = [(edits(plain(u.campaign_name), plain(n.campaign_name)) + edits(plain(u.adgroup_name), plain(n.adgroup_name)),
                   not n.is_current, n.adgroup_id) for n in by_account[u.account_id]]
        distance, _, adgroup_id = min(ranked, default=(None, None, None))
        want[tuple(u)[:3]] = (adgroup_id, distance)
    got = proposals.suggest_adgroup_names(spark, odd_root).collect()
    assert want and len(got) == len(want)
    assert {tuple(r)[:3]: (r.suggested_adgroup_id, r.distance) for r in got} == want
