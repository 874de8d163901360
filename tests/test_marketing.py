"""Offers, rhythm and growth queries against plain versions and known populations."""

import datetime as dt
import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from basketworth.operators import assortment, growth, rhythm
from basketworth.plans import marketing
from basketworth.plans.outputs import read_current
from basketworth.sources.lines import LINE_SCHEMA

START = dt.datetime(2023, 1, 1)
CATALOG = ["MILK", "BREAD", "SODA", "CAFÉ", "TEA", "JAM"]


def line_table(spark, rows):
    """Lines from (household, basket, time, product, amount), one of them sent twice."""
    full = [(h, b, t, float(v), "x", p, 1, 1, START) for h, b, t, p, v in rows]
    return spark.createDataFrame([*full, *((*r[:-1], START + dt.timedelta(1)) for r in full[:1])], LINE_SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def history():
    """Made-up purchases, some baskets of a household at the same time, some products outside the catalog."""
    random.seed(4)
    rows, basket = [], 0
    for household in range(40):
        for _ in range(random.randrange(1, 7)):
            basket += 1
            time = START + dt.timedelta(days=random.randrange(12))
            rows += [(household, basket, time, p, 1) for p in random.choices(range(8), weights=range(9, 1, -1), k=random.randrange(1, 6))]
    return rows


@pytest.fixture(scope="module")
def products(spark):
    return spark.createDataFrame(list(enumerate(CATALOG)), "product_id bigint, commodity_desc string")


def test_bundles_equal_all_sets(spark, history, products):
    baskets = defaultdict(set)
    for _, basket, _, product, _ in history:
        if product < len(CATALOG):
            baskets[basket].add(CATALOG[product])
    counts = Counter(s for held in baskets.values() for size in range(1, 7) for s in combinations(sorted(held), size))
    n = len(baskets)
    expected = {s: (c, c / n / np.prod([counts[x,] / n for x in s])) for s, c in counts.items() if len(s) >= 3 and 20 * c >= n}
    got = {tuple(r.categories): (r.baskets, pytest.approx(r.lift)) for r in assortment.category_bundles(line_table(spark, history), products, one_in=20).collect()}
    assert expected and expected == got
    assert assortment.category_bundles(line_table(spark, history).limit(0), products).count() == 0


def test_sequences_equal_a_plain_search(spark, history, products):
    timed = defaultdict(lambda: defaultdict(set))
    latest = {b: max(t for _, c, t, _, _ in history if c == b) for _, b, _, _, _ in history}
    for household, basket, _, product, _ in history:
        if product < len(CATALOG):
            timed[household][latest[basket]].add(CATALOG[product])

    def shown(visits):
        found = {()}
        for _, held in sorted(visits.items()):
            found |= {(*s, c) for s in found for c in held if len(s) < 6}
        return found

    counts = Counter(s for visits in timed.values() for s in shown(visits))
    expected = {s: (c, c / counts[s[:-1]]) for s, c in counts.items() if len(s) >= 2 and 10 * c >= len(timed)}
    got = {tuple(r.sequence): (r.households, pytest.approx(r.follow_rate)) for r in assortment.purchase_sequences(line_table(spark, history), products).collect()}
    assert expected and max(map(len, expected)) >= 3 and expected == got
    assert assortment.purchase_sequences(line_table(spark, history).limit(0), products).count() == 0


def test_long_sequences_store_purchases_once(spark, history, products, monkeypatch):
    written, store = [], assortment.stored
    monkeypatch.setattr(assortment, "stored", lambda df, name: written.append(name) or store(df, name))
    found = assortment.purchase_sequences(line_table(spark, history), products).collect()
    assert max(len(r.sequence) for r in found) >= 3 and len(written) == 1


def test_offers_come_from_a_households_own_set_first(spark, products, scratch_dir):
    random.seed(9)
    rows = [(h, h, START + dt.timedelta(days=h * 7), p, 1) for h in range(60) for p in random.sample(range(3) if h % 2 else range(3, 6), k=2)]
    got = marketing.recommend_categories(line_table(spark, rows), products, scratch_dir).toPandas()
    assert got.groupby("household_key").size().eq(4).all()  # six categories, two of them bought
    for household, own in got.groupby("household_key"):
        first = own[own["rank"] == 1].iloc[0]
        assert first.category in (CATALOG[:3] if household % 2 else CATALOG[3:]) and first.score > 0
        assert (own[own["rank"] > 1].score == 0).all()
    take_up = read_current(spark, f"{scratch_dir}/take_up").first()
    assert take_up.households > 0 and 0 <= take_up.share_taking_up <= 1


def gaps(spark, lengths):
    """Households whose purchases follow ``lengths`` (a function of the household) over three years."""
    rows = []
    for household in range(600):
        day = float(np.random.default_rng(household).integers(0, 200))
        while day < 1095:
            rows.append((household, len(rows), START + dt.timedelta(days=int(day)), 1, 1))
            day += max(1.0, lengths(household))
    return rhythm.purchase_dates(line_table(spark, rows))


def test_median_wait_of_exponential_gaps(spark):
    random = np.random.default_rng(3)
    dates = gaps(spark, lambda household: random.exponential(100))
    got = rhythm.time_to_next_purchase(dates, rhythm.fit_return_time(dates)).toPandas()
    assert len(got) == 600 and (got.expected_days > 0).all() and np.isfinite(got.expected_days).all()
    assert abs(got.expected_days.median() / 69 - 1) < 0.1


def test_weekly_households_are_expected_sooner(spark):
    random = np.random.default_rng(5)
    dates = gaps(spark, lambda household: random.normal(7 if household % 2 else 30, 1))
    got = rhythm.time_to_next_purchase(dates, rhythm.fit_return_time(dates)).toPandas()
    weekly = got.household_key % 2 == 1
    for silent in range(6):
        assert got[weekly & (got.days_silent == silent)].expected_days.max() < got[~weekly & (got.days_silent == silent)].expected_days.min()


def test_nobody_came_back(spark):
    dates = rhythm.purchase_dates(line_table(spark, [(1, 1, START, 1, 1), (2, 2, START, 1, 1)]))
    assert [r.expected_days for r in rhythm.time_to_next_purchase(dates, rhythm.fit_return_time(dates)).collect()] == [None, None]


def test_intervals_hold_resampled_values(spark):
    random = np.random.default_rng(6)
    rows = [(h, h * 100 + k, START + dt.timedelta(days=int(random.integers(0, 28)) + 30 * (k > 0) * k), 1, round(float(random.gamma(2, 15)), 2))
            for h in range(80) for k in range(int(random.integers(1, 11)))]
    rows += [(900, 9000, START + dt.timedelta(days=200), 1, 5), (900, 9001, START + dt.timedelta(days=230), 1, 7)]
    lines = line_table(spark, rows)
    got = {r.cohort_size: r for r in growth.cohort_clv_intervals(lines).collect()}
    one = got[1]
    assert one.churn_low == one.churn_high == one.clv_churn_method and one.lifetime_low == one.lifetime_high == one.clv_lifetime_method
    many = got[max(got)]
    from basketworth.operators.descriptive import cohort_customer_summary
    own = cohort_customer_summary(lines).where(f"start_month = '{many.start_month}'").toPandas()
    draws = random.integers(0, len(own), (20_000, len(own)))
    sales, orders = own.avg_sales.to_numpy()[draws].mean(axis=1), own.frequency.to_numpy()[draws].mean(axis=1)
    churned = (own.frequency.to_numpy() <= 5)[draws].mean(axis=1)
    values = {"churn": sales * orders / (churned + 0.001) * 0.15, "lifetime": sales * orders * 5 / (own.time_days.max() / 365) * 0.15}
    for name, value in values.items():
        low, high = many[f"{name}_low"], many[f"{name}_high"]
        assert (value < low).mean() <= 0.04 and (value <= low).mean() >= 0.01
        assert (value > high).mean() <= 0.04 and (value >= high).mean() >= 0.01
