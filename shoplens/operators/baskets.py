"""Analyses of receipts: what customers buy together."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.expressions import with_scalars
from shoplens.functions.facts import parts_of
from shoplens.sources.tables import Tables


def _items(lines: DataFrame, parts: int) -> DataFrame:
    """The distinct known products of each receipt, dealt by receipt into ``parts`` tasks."""
    known = lines.where(F.col("basket_id").isNotNull() & F.col("product_id").isNotNull())
    return known.select("basket_id", "product_id").repartition(parts, "basket_id").distinct()


def _pairs_in_receipts(items: DataFrame, per_group: int, n_tasks: int) -> DataFrame:
    """(product_a, product_b) for every receipt and two of its products, the smaller one first.

    A receipt with more than ``per_group`` products is dealt into as many parts as it takes.  Each
    two of its parts meet in a group of their own, and so does each part alone, so a group never
    holds many more than twice ``per_group`` products and a huge receipt is spread over many tasks.
    Receipts with a single product have no pair and are left out before the rest is dealt.
    """
    n_products = F.count(F.lit(1)).over(Window.partitionBy("basket_id"))
    met = (
        items.withColumn("n_products", n_products)
        .where(F.col("n_products") > 1)
        .withColumn("parts", F.ceil(F.col("n_products") / per_group).cast("int"))
        .withColumn("part", F.pmod(F.hash("product_id"), "parts"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .select("basket_id", F.least("part", "other").alias("i"), F.greatest("part", "other").alias("j"), "product_id", "part")
        .repartition(n_tasks, "basket_id", "i", "j")
        .groupBy("basket_id", "i", "j")
        .agg(F.sort_array(F.collect_list(F.struct("product_id", "part"))).alias("held"))
        .where(F.size("held") > 1)
    )
    return (
        met.select("i", "j", "held", F.posexplode("held").alias("place", "a"))
        .select("i", "j", "a", F.explode(F.slice("held", F.col("place") + 2, F.size("held"))).alias("b"))
        .where((F.col("i") == F.col("j")) | (F.col("a.part") != F.col("b.part")))
        .select(F.col("a.product_id").alias("product_a"), F.col("b.product_id").alias("product_b"))
    )


def products_bought_together(t: Tables, per_group: int = 100) -> DataFrame:
    """Pairs of products held by the same receipts, and how much more often than chance.

    A receipt holds the distinct known product ids of its lines.  ``lift`` is
    the number of receipts with both products over the number expected if
    customers chose them independently.  Pairs are counted within tasks before
    they are shuffled.  The number of tasks follows that of the lines, so the
    memory of one task does not grow with the table.
    """
    n_tasks = parts_of(t.sales)
    items = _items(t.sales, n_tasks)
    pairs = _pairs_in_receipts(items, per_group, n_tasks).groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("receipts"))
    single = items.groupBy("product_id").agg(F.count(F.lit(1)).alias("receipts"))
    counted = pairs.join(single.withColumnsRenamed({"product_id": "product_a", "receipts": "receipts_a"}), "product_a").join(
        single.withColumnsRenamed({"product_id": "product_b", "receipts": "receipts_b"}), "product_b"
    )
    all_receipts = items.select("basket_id").distinct().agg(F.count(F.lit(1)).alias("n"))
    lift = F.col("receipts").cast("double") * F.col("n") / (F.col("receipts_a").cast("double") * F.col("receipts_b"))
    return with_scalars(counted, all_receipts).select(
        "product_a", "product_b", "receipts", "receipts_a", "receipts_b", lift.alias("lift")
    )


PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH items AS (SELECT DISTINCT basket_id, product_id FROM retail_sales WHERE basket_id IS NOT NULL AND product_id IS NOT NULL),
single AS (SELECT product_id, COUNT(*) AS n FROM items GROUP BY product_id),
pairs AS (SELECT a.product_id AS product_a, b.product_id AS product_b, COUNT(*) AS receipts
          FROM items a JOIN items b ON a.basket_id = b.basket_id AND a.product_id < b.product_id GROUP BY 1, 2)
SELECT product_a, product_b, receipts, a.n AS receipts_a, b.n AS receipts_b,
       receipts::DOUBLE * (SELECT COUNT(DISTINCT basket_id) FROM items) / (a.n::DOUBLE * b.n) AS lift
FROM pairs JOIN single a ON a.product_id = product_a JOIN single b ON b.product_id = product_b
"""
