"""Cost allocation and weight delivery on small tables made up here."""

import datetime as dt
from decimal import Decimal

import pytest

from adpulse.operators import click_costs
from adpulse.plans import allocation, delivery, spend
from adpulse.schemas import ACCOUNT, ADGROUP
from adpulse.sources.store import TableStore
from adpulse.sources.tables import Tables

DAY = dt.date(2026, 12, 1)


def test_spend_is_shared_and_cpc_fills_in(spark):
    clicks = spark.createDataFrame(
        [(n, 1, 7, 5, DAY, Decimal("0.2")) for n in range(4)]
        + [(4, 1, 7, 6, DAY, Decimal("0.3")), (5, 1, 0, 99, DAY, None), (6, 1, 7, 5, DAY + dt.timedelta(1), Decimal("0.2"))],
        "click_id long, status int, account_id long, adgroup_id long, date date, cpc decimal(18,4)")
    spent = spark.createDataFrame([(7, 5, DAY, Decimal("3")), (7, 6, DAY, None), (7, None, DAY, Decimal("9"))],
                                  "account_id long, adgroup_id long, date date, cost decimal(38,4)")
    got = {r.click_id: (r.cost, r.source) for r in click_costs.click_costs(clicks, spent).collect()}
    assert got == {**{n: (0.75, "spend") for n in range(4)}, 4: (0.3, "cpc"), 5: (None, None), 6: (0.2, "cpc")}


def test_midnights_of_all_time_zones():
    noon = 20_000 * 86400 + 43200  # begins a day 12 hours behind UTC and another one 12 hours ahead
    days = click_costs.dates_of_midnights([20_000 * 86400, noon])
    assert days == [dt.date(1970, 1, 1) + dt.timedelta(days=d) for d in (20_000, 20_001)]


@pytest.fixture(scope="module")
def allocated(spark, root):
    store = spend.run_import(spark, root)
    return store, allocation.run_allocation(store, Tables(spark, root)).toPandas()


def test_costs_add_up_to_the_spend(spark, root, allocated):
    store, costs = allocated
    per_day = allocation.adgroup_daily_spend_per_click(spark, root).toPandas()
    reachable = per_day[(per_day.paid_clicks > 0) & per_day.cost.notna()]
    assert len(costs) == per_day.paid_clicks.sum() and costs.click_id.is_unique
    assert costs[costs.source == "spend"].cost.sum() == pytest.approx(float(reachable.cost.sum()))
    assert per_day.cost.dropna().sum() == spend.stored_summary(store).agg({"cost": "sum"}).first()[0]


def test_days_leave_the_queue_only_after_their_costs_are_written(spark, root, allocated, monkeypatch):
    store, before = allocated
    tables = Tables(spark, root)
    allocation.run_allocation(store, tables)
    assert store.read("allocation_queue").count() == 0
    day = int(dt.datetime(2026, 12, 1, tzinfo=dt.timezone.utc).timestamp())
    store.write("allocation_queue", spark.createDataFrame([(day,)], spend.QUEUE_SCHEMA))

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched:
        patched.setattr(allocation.ops, "click_costs", stop)
        with pytest.raises(RuntimeError):
            allocation.run_allocation(store, tables)
    assert [r.date for r in store.read("allocation_queue").collect()] == [day]
    after = allocation.run_allocation(store, tables).toPandas()
    assert store.read("allocation_queue").count() == 0
    assert after.sort_values("click_id").cost.tolist() == pytest.approx(before.sort_values("click_id").cost.tolist(), nan_ok=True)


def test_summary_is_rewritten_only_for_the_dates_of_an_import(spark, tmp_path):
    def cost(file_id, day, amount):
        return (file_id, 1, day, 0, "c", "g", None, Decimal(amount), 1, 1, None)

    store = TableStore(spark, str(tmp_path))
    later = DAY + dt.timedelta(1)
    files = [spark.createDataFrame([(n,)], "file_id long") for n in (1, 2)]
    spend.merge_cost_rows(store, spark.createDataFrame([cost(1, DAY, 5), cost(1, later, 6)], spend.COST_SCHEMA), files[0])
    untouched = {p.name for p in (tmp_path / "cost_summary_by_date" / f"date={later}").iterdir()}
    for _ in range(2):  # a repeated import changes nothing
        spend.merge_cost_rows(store, spark.createDataFrame([cost(2, DAY, 7)], spend.COST_SCHEMA), files[1])
    assert {p.name for p in (tmp_path / "cost_summary_by_date" / f"date={later}").iterdir()} == untouched
    assert sorted((r.date, r.file_id, int(r.cost)) for r in spend.stored_summary(store).collect()) == [(DAY, 2, 7), (later, 1, 6)]
    # A file that comes again with another date leaves its old one.
    spend.merge_cost_rows(store, spark.createDataFrame([cost(1, DAY, 1)], spend.COST_SCHEMA), files[0])
    assert [(r.date, r.file_id) for r in spend.stored_summary(store).collect()] == [(DAY, 2)]


def test_clicks_are_shared_by_the_weights_in_force(spark):
    facts = spark.createDataFrame(
        [(3600, 1, 1, 0, None, 50), (7200, 1, 1, 5, "a", 60), (7200, 1, 2, 6, "x", 40), (10800, 2, 1, 5, "a", 8)],
        "hour long, adgroup_id long, typetag_id long, rev_keyword_id long, rev_keyword string, potential_clicks long")
    adgroup = spark.createDataFrame([(1, 1, "c", "g", [], None, [9, 9]), (2, 1, "c", "h", [], None, [9, 8])], ADGROUP)
    sets = spark.createDataFrame(
        [(1, 9, 7200, 1, 1, 1, "a", 30, None), (1, 9, 7200, 1, 2, 1, "b", 10, None), (2, 9, 10000, 1, 1, 1, "b", 1, None),
         (3, 9, 10900, 1, 1, 1, "late", 1, None)],
        "submission_id long, map_master_id long, submitted_at long, user_id long, pos int, typetag_id long, revkw string, "
        "weight long, weight_locked int")
    got = {tuple(r)[:3]: tuple(r)[3:] for r in delivery.weight_delivery(facts, adgroup, sets).collect()}
    assert got == {(9, 1, "a"): (68, 75.0), (9, 1, "b"): (0, 33.0), (9, 2, "x"): (40, 0.0)}


def test_delivery_totals_agree_per_map(spark, odd_root):
    totals = delivery.keyword_weight_delivery(spark, odd_root).groupBy("map_master_id").sum("clicks", "expected_clicks").collect()
    assert totals and all(r[1] == pytest.approx(r[2]) for r in totals)


def test_accounts_without_rows(spark):
    none = spark.createDataFrame([], ACCOUNT)
    adgroup = spark.createDataFrame([(1, 1, "c", "g", [], Decimal("0.5"), [])], ADGROUP)
    facts = spark.createDataFrame([(0, 1, None, None, None, 3, Decimal(2))],
                                  "hour long, adgroup_id long, revenue decimal(18,4), revshare decimal(9,4), cost decimal(18,4), "
                                  "potential_clicks long, revenue_estimate decimal(18,4)")
    row = delivery.revenue_statement(facts, adgroup, none).first()
    assert (row.month, row.account_id, row.potential_clicks, row.cost, row.unconfirmed_estimate) == (
        dt.date(1970, 1, 1), 0, 3, Decimal("1.5"), Decimal(2))
