"""Receipts, repair times and the sales mart on made-up rows and the given tables."""

from __future__ import annotations

import itertools
import os
from collections import Counter
from dataclasses import replace

import pytest
from conftest import assert_same_rows, data_path, duck, rows_of

from shoplens.functions.facts import parts_of
from shoplens.operators import baskets, repairs
from shoplens.sources.tables import SALES, read_repair_log


@pytest.mark.parametrize("per_group", [3, 100])
def test_pairs_of_a_huge_receipt(spark, tables, per_group):
    """Made-up receipts: one holds 90 products, others a few of them, some lines lack an id or repeat."""
    held = {1: range(90), 2: [3, 5], 3: [5, 3, 3], 4: [7], 5: [88, 89, 3]}
    lines = [("S", None, "ST", f"P{p}", 1, b) for b, products in held.items() for p in products]
    lines += [("S", None, "ST", None, 1, 2), ("S", None, "ST", "P1", 1, None), *lines[:30]]
    t = replace(tables, sales=spark.createDataFrame(lines, SALES))
    sets = [{f"P{p}" for p in products} for products in held.values()]
    single = Counter(p for s in sets for p in s)
    pairs = Counter(pair for s in sets for pair in itertools.combinations(sorted(s), 2))
    want = [(a, b, n, single[a], single[b], n * 5 / (single[a] * single[b])) for (a, b), n in pairs.items()]
    assert_same_rows(rows_of(baskets.products_bought_together(t, per_group)), want)


def test_receipts_with_one_product_are_left_out_before_dealing(spark):
    """Made-up items: the filter on the number of products stands below the step that deals them by group."""
    items = spark.createDataFrame([(1, "P1"), (2, "P1"), (2, "P2")], "basket_id long, product_id string")
    pairs = baskets._pairs_in_receipts(items, 100, 3)
    plan = pairs._jdf.queryExecution().optimizedPlan().toString()
    assert "Filter (n_products" in plan[plan.index("RepartitionByExpression") :]
    assert rows_of(pairs) == [("P1", "P2")]


def test_receipts_are_dealt_into_parts_of_bounded_size(spark, tables):
    """Made-up lines: ten times as many of them make more tasks, not larger ones."""
    lines = spark.range(20_000).selectExpr("id % 5000 AS basket_id", "concat('P', id % 7) AS product_id")
    for table in (lines.where("basket_id < 500"), lines):
        parts = parts_of(table, per_part=200)
        sizes = [len(part) for part in baskets._items(table, parts).rdd.glom().collect()]
        assert max(sizes) < 400 and sum(sizes) == table.distinct().count()


@pytest.mark.parametrize(
    "analysis,sql",
    [
        (repairs.repair_turnaround, repairs.REPAIR_TURNAROUND_SQL),
        (repairs.reconcile_claim_status, repairs.RECONCILE_CLAIM_STATUS_SQL),
    ],
)
def test_repair_log_analyses_equal_sql(spark, tables, table_set, analysis, sql):
    con = duck(table_set)
    con.execute(f"CREATE VIEW repair_log AS SELECT * FROM '{os.path.join(data_path(table_set), 'repair_log.parquet')}'")
    log = read_repair_log(spark, data_path(table_set))
    want = con.execute(sql).fetchall()
    assert_same_rows(rows_of(analysis(tables, log)), want)
    twice = replace(tables, sales=tables.sales.union(tables.sales), warranty=tables.warranty.union(tables.warranty))
    assert_same_rows(rows_of(analysis(twice, log.union(log))), want)


def test_repair_history_from_any_batches(spark, table_set, tmp_path):
    """Batches out of order and replayed give the history that SQL states over the whole log."""
    source = os.path.join(data_path(table_set), "repair_log.parquet")
    con = duck(table_set)
    con.execute(f"CREATE VIEW repair_log AS SELECT * FROM '{source}'")
    want = con.execute(repairs.REPAIR_HISTORY_SQL).fetchall()
    log = read_repair_log(spark, data_path(table_set))
    table, quarantine = str(tmp_path / "history"), str(tmp_path / "quarantine")
    late, early = log.where("change_id % 3 = 0"), log.where("change_id % 3 != 0")
    for batch in (late, early, late, log.limit(0)):
        history = repairs.build_repair_history(spark, batch, table, quarantine)
    assert_same_rows(rows_of(history), want)
    held_back = con.execute("SELECT COUNT(*) FROM (SELECT DISTINCT * FROM repair_log WHERE claim_id IS NULL OR changed_at IS NULL)").fetchone()[0]
    assert spark.read.parquet(quarantine).count() == held_back


def test_status_intervals_of_one_long_history(spark):
    """A made-up claim with most changes of the log, some at the same time."""
    times = [f"2024-01-{1 + i // 40:02d} {i // 2 % 20:02d}:00:00" for i in range(400)]
    rows = [(i, "C1" if i % 8 else "C2", t, None) for i, t in enumerate(times)]
    changes = spark.createDataFrame(rows, "change_id long, claim_id string, changed_at string, repair_status string")
    found = repairs.status_intervals(changes).collect()
    assert len(found) == len(rows)
    following = {}
    for i, claim, t, _ in sorted(rows, key=lambda r: (r[2], r[0]), reverse=True):
        row = next(r for r in found if r.change_id == i)
        assert (row.valid_from, row.valid_to) == (t, following.get(claim))
        following[claim] = t
