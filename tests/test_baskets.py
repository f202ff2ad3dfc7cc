"""Products bought together, against SQL and a plain count of pairs."""

import random
from collections import Counter

import pytest

from lakekit.operators.baskets import bought_together
from lakekit.plans import sales
from tests.conftest import assert_matches_sql


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_whole_table(spark, folder, request):
    data_dir = request.getfixturevalue(folder)
    assert_matches_sql(sales.products_bought_together(spark, data_dir), data_dir, sales.PRODUCTS_BOUGHT_TOGETHER_SQL)


def plain(lines, top):
    orders = {}
    for order, product in lines:
        if order is not None and product is not None:
            orders.setdefault(order, set()).add(product)
    held = Counter(p for products in orders.values() for p in products)
    pairs = Counter((a, b) for products in orders.values() for a in products for b in products if a != b)
    for product in held:
        best = sorted((-n, b) for (a, b), n in pairs.items() if a == product)[:top]
        for rank, (n, companion) in enumerate(best, 1):
            yield product, rank, companion, -n, held[product], -n / held[product]


@pytest.mark.parametrize("large", [1, 6, 25, 1000])
def test_large_orders_give_the_same_companions(spark, large):
    """Made-up orders of very different size: some with most products, some with one."""
    rng = random.Random(large)
    lines = [(None, 1), (7, None), (900, 5), (900, 5)]
    for order, size in enumerate([60, 45, 30, 30] + [rng.randint(1, 8) for _ in range(60)]):
        lines += [(order, rng.randint(1, 70)) for _ in range(size)]
    frame = spark.createDataFrame(lines, "o long, p long")
    got = sorted(map(tuple, bought_together(frame, "o", "p", top=4, large=large).collect()))
    assert got == sorted(plain(lines, 4))


def test_no_lines(spark):
    assert bought_together(spark.createDataFrame([], "o long, p long"), "o", "p").collect() == []


def test_many_pairs_are_spread_over_more_tasks(spark, monkeypatch):
    from lakekit.operators import baskets

    monkeypatch.setattr(baskets, "PAIRS", 20)
    lines = [(order, (order * step) % 23) for order in range(40) for step in range(1, 5)]
    found = bought_together(spark.createDataFrame(lines, "o long, p long"), "o", "p", top=3)
    assert "hashpartitioning(product" in (plan := found._jdf.queryExecution().executedPlan().toString())
    assert ", 25), REPARTITION_BY_NUM" in plan
    assert sorted(map(tuple, found.collect())) == sorted(plain(lines, 3))
