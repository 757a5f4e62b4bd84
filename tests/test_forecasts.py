"""Features as of past dates, and the purchase forecast: its rows, labels, saved parts and quality."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from orderlens.functions.columns import is_test
from orderlens.operators import orders as O
from orderlens.plans import forecasts
from orderlens.plans.networks import CATEGORY_FEATURES
from orderlens.sources.tables import OrderTables, history_lines
from tests.conftest import sf_dir


def test_months_before_clamps_to_the_month_end():
    assert forecasts.months_before(date(2024, 8, 31), 6) == date(2024, 2, 29)
    assert forecasts.months_before(date(2023, 3, 15), 6) == date(2022, 9, 15)
    assert forecasts.months_before(date(2024, 6, 30), 6) == date(2023, 12, 30)


def test_category_purchase_forecast(spark, scratch_dir):
    d, out = sf_dir("sf0.01"), f"{scratch_dir}/purchase_forecast"
    rows = forecasts.category_purchase_forecast(spark, d, out_dir=out).checkpoint()
    t = OrderTables.load(spark, d)
    latest = O.latest_date(t.order_headers)
    cutoff = forecasts.months_before(latest, 6)
    dated = history_lines(t).where("order_date is not null").select("customer_id", "category_id", "order_date").checkpoint()
    customers = lambda lines: {r[0] for r in lines.select("customer_id").distinct().collect()}
    pairs = lambda lines: {tuple(r) for r in lines.select("customer_id", "category_id").distinct().collect()}
    before, after = (dated.where(F.col("order_date") <= F.lit(cutoff)), dated.where(F.col("order_date") > F.lit(cutoff)))
    known, later, ever = pairs(before), pairs(after), pairs(dated)
    got = rows.collect()
    grid = lambda ids: {(c, k) for c in ids for k in range(1, 9)}
    past = {(r.customer_id, r.category_id): r for r in got if r.as_of == cutoff}
    now = {(r.customer_id, r.category_id): r for r in got if r.as_of == latest}
    assert len(got) == len(past) + len(now)
    assert set(past) == grid(customers(before.where(is_test("customer_id")))) and set(now) == grid(customers(dated))
    assert all(r.bought == (k in later) and r.is_new == (k not in known) for k, r in past.items())
    assert all(r.bought is None and r.is_new == (k not in ever) for k, r in now.items())
    assert all(0 <= r.probability <= 1 for r in got)

    learned = customers(before.where(~is_test("customer_id")))
    share = {k: sum((c, k) in later for c in learned) / len(learned) for k in range(1, 9)}
    error = lambda guess: sum((guess(r) - r.bought) ** 2 for r in past.values())
    assert len(learned) >= 200 and error(lambda r: r.probability) < error(lambda r: share[r.category_id])
    reports = spark.read.json(f"{out}/reports").collect()
    assert {r.category_id for r in reports} == set(range(1, 9))
    assert all(r.training_share == pytest.approx(share[r.category_id]) for r in reports)
    assert {r[0] for r in spark.read.parquet(f"{out}/models").select("model").distinct().collect()} == set(range(1, 9))
