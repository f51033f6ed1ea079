"""Warranty claim analyses.

Claims are reduced to one row per ``sale_id`` (or per ``sale_id`` and date)
before they meet the sales lines, and the sales side is reduced to the keys an
analysis groups on before it meets the dimensions.  A line that several claims
name is weighted by the claim count instead of being repeated, so neither a
popular sale nor a hot product is replicated through a shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.expressions import as_date, exact_percent, period_start, price_band, with_scalars, year_range
from shoplens.functions.facts import claims_per_sale, pairs
from shoplens.sources.tables import Tables
from shoplens.sources.workspace import run_folder


def stores_without_claims(t: Tables) -> DataFrame:
    """Stores whose id is not among the stores of claimed sales, with SQL ``NOT IN`` semantics.

    The claimed set holds, per claim, the store of each sales row with its
    ``sale_id`` or a null when the claim names no sale; one null in it makes
    the answer 0, exactly as ``NOT IN`` does.
    """
    claimed = t.warranty.select("sale_id").distinct()
    claimed_stores = claimed.join(t.sales.select("sale_id", "store_id"), "sale_id", "left").select("store_id").distinct()
    has_null = claimed_stores.agg(F.max(F.col("store_id").isNull().cast("int")).alias("has_null"))
    free = t.stores.join(
        claimed_stores.where(F.col("store_id").isNotNull()), "store_id", "left_anti"
    ).agg(F.count(F.lit(1)).alias("n"))
    return with_scalars(free, has_null).select(
        F.when(F.coalesce(F.col("has_null"), F.lit(0)) == 1, F.lit(0).cast("bigint"))
        .otherwise(F.col("n"))
        .alias("count")
    )


STORES_WITHOUT_CLAIMS_SQL = """
SELECT COUNT(*) AS "count" FROM stores
WHERE store_id NOT IN (SELECT s.store_id FROM warranty w LEFT JOIN retail_sales s ON w.sale_id = s.sale_id)
"""


def claim_free_stores(t: Tables) -> DataFrame:
    """Stores with no claim on any of their sales; claims that resolve to no store are ignored."""
    claimed_lines = t.sales.join(claims_per_sale(t.warranty).select("sale_id"), "sale_id", "left_semi")
    return (
        t.stores.join(claimed_lines.select("store_id"), "store_id", "left_anti")
        .agg(F.count(F.lit(1)).alias("count"))
    )


CLAIM_FREE_STORES_SQL = """
SELECT COUNT(*) AS "count" FROM stores st
WHERE NOT EXISTS (SELECT 1 FROM retail_sales s JOIN warranty w ON w.sale_id = s.sale_id
                  WHERE s.store_id = st.store_id)
"""


def claim_status_share(t: Tables, status: str = "Warranty Void") -> DataFrame:
    """Percent of all claim rows with ``status``, 2 places, rounded half away from zero."""
    return t.warranty.agg(
        exact_percent(
            F.count_if(F.col("repair_status") == F.lit(status)), F.count(F.lit(1)), 2
        ).alias("warranty_void_percentage")
    )


CLAIM_STATUS_SHARE_SQL = """
SELECT CAST((20000 * COUNT(*) FILTER (WHERE repair_status = 'Warranty Void') + COUNT(*)) // NULLIF(2 * COUNT(*), 0)
            AS DOUBLE) / 100 AS warranty_void_percentage
FROM warranty
"""


def claims_in_year(t: Tables, year: int = 2020) -> DataFrame:
    """Claim rows filed in one calendar year (a date range, so it reaches the scan)."""
    return t.warranty.where(year_range("claim_date", year)).agg(F.count(F.lit(1)).alias("warranty_claim"))


CLAIMS_IN_YEAR_SQL = """
SELECT COUNT(*) AS warranty_claim FROM warranty
WHERE claim_date >= DATE '2020-01-01' AND claim_date < DATE '2021-01-01'
"""


def claims_within_days(t: Tables, days: int = 180) -> DataFrame:
    """Claim-sale pairs on one ``sale_id`` with at most ``days`` days from sale to claim.

    Both sides are first counted per (sale_id, date), so repeated rows multiply
    counts instead of pairs and a hot ``sale_id`` cannot blow up the join.
    """
    claims = (
        t.warranty.where(F.col("sale_id").isNotNull() & F.col("claim_date").isNotNull())
        .groupBy("sale_id", "claim_date")
        .agg(F.count(F.lit(1)).alias("m"))
    )
    lines = (
        t.sales.where(F.col("sale_date").isNotNull())
        .groupBy("sale_id", "sale_date")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return (
        claims.join(lines, "sale_id")
        .where(F.datediff("claim_date", "sale_date") <= F.lit(days))
        .agg(F.coalesce(F.sum(F.col("m") * F.col("n")), F.lit(0)).cast("bigint").alias("count"))
    )


CLAIMS_WITHIN_DAYS_SQL = """
SELECT COUNT(*) AS "count" FROM warranty w JOIN retail_sales s ON w.sale_id = s.sale_id
WHERE w.claim_date - s.sale_date <= 180
"""


def claims_on_recent_launches(t: Tables, as_of: dt.date | str | None = None, years: int = 2) -> DataFrame:
    """Per name of products launched since ``as_of`` minus ``years``: claims and line-claim pairs.

    ``no_claim`` counts pairs that have a claim; ``count`` counts all pairs, so
    a line with k claims counts max(k, 1) times.  Only names with a claim.
    """
    recent = t.products.where(F.col("launch_date") >= period_start(as_of, years)).select(
        "product_id", "product_name"
    )
    lines = t.sales.select("sale_id", "product_id").join(recent.select("product_id"), "product_id", "left_semi")
    weighted = lines.join(claims_per_sale(t.warranty), "sale_id", "left").withColumn(
        "k", F.coalesce(F.col("n_claims"), F.lit(0))
    )
    per_product = weighted.groupBy("product_id").agg(
        F.sum("k").alias("no_claim"), F.sum(pairs(F.col("k"))).alias("pairs")
    )
    return (
        per_product.join(recent, "product_id")
        .groupBy("product_name")
        .agg(F.sum("no_claim").cast("bigint").alias("no_claim"), F.sum("pairs").cast("bigint").alias("count"))
        .where(F.col("no_claim") > 0)
    )


CLAIMS_ON_RECENT_LAUNCHES_SQL = """
SELECT p.product_name, COUNT(w.claim_id) AS no_claim, COUNT(*) AS "count"
FROM retail_sales s JOIN products p ON s.product_id = p.product_id
LEFT JOIN warranty w ON w.sale_id = s.sale_id
WHERE p.launch_date >= DATE '2022-12-31'
GROUP BY p.product_name HAVING COUNT(w.claim_id) > 0
"""


def _recent_claims_per_product(t: Tables, as_of, years: int) -> DataFrame:
    recent = claims_per_sale(t.warranty, where=F.col("claim_date") >= period_start(as_of, years))
    return (
        t.sales.select("sale_id", "product_id")
        .join(recent, "sale_id")
        .groupBy("product_id")
        .agg(F.sum("n_claims").alias("n"))
    )


def claims_per_category(t: Tables, as_of: dt.date | str | None = None, years: int = 2) -> DataFrame:
    """Claims dated since ``as_of`` minus ``years``, per category name reached through sale and product."""
    per_product = _recent_claims_per_product(t, as_of, years)
    return (
        per_product.join(t.products.select("product_id", "category_id"), "product_id")
        .join(t.category.select("category_id", "category_name"), "category_id")
        .groupBy("category_name")
        .agg(F.sum("n").cast("bigint").alias("total_claims"))
    )


CLAIMS_PER_CATEGORY_SQL = """
SELECT c.category_name, COUNT(*) AS total_claims
FROM warranty w JOIN retail_sales s ON w.sale_id = s.sale_id
JOIN products p ON s.product_id = p.product_id JOIN category c ON p.category_id = c.category_id
WHERE w.claim_date >= DATE '2022-12-31'
GROUP BY c.category_name
"""


def most_claimed_category(t: Tables, as_of: dt.date | str | None = None, years: int = 2) -> DataFrame:
    """The category names with the most recent claims, ties kept."""
    per_category = claims_per_category(t, as_of, years)
    top = per_category.agg(F.max("total_claims").alias("top"))
    return (
        with_scalars(per_category, top)
        .where(F.col("total_claims") == F.col("top"))
        .select("category_name", "total_claims")
    )


MOST_CLAIMED_CATEGORY_SQL = f"""
WITH c AS ({CLAIMS_PER_CATEGORY_SQL})
SELECT * FROM c WHERE total_claims = (SELECT MAX(total_claims) FROM c)
"""


def claims_per_price_band(
    t: Tables, as_of: dt.date | str | None = None, years: int = 5, bounds: tuple[float, float] = (500, 1000)
) -> DataFrame:
    """Claims dated since ``as_of`` minus ``years``, per price band of the claimed product."""
    per_product = _recent_claims_per_product(t, as_of, years)
    return (
        per_product.join(t.products.select("product_id", "price"), "product_id")
        .groupBy(price_band(F.col("price"), *bounds).alias("price_segment"))
        .agg(F.sum("n").cast("bigint").alias("total_claim"))
    )


CLAIMS_PER_PRICE_BAND_SQL = """
SELECT CASE WHEN p.price < 500 THEN 'Less Expenses Product'
            WHEN p.price BETWEEN 500 AND 1000 THEN 'Mid Range Product'
            ELSE 'Expensive Product' END AS price_segment,
       COUNT(*) AS total_claim
FROM warranty w JOIN retail_sales s ON w.sale_id = s.sale_id JOIN products p ON s.product_id = p.product_id
WHERE w.claim_date >= DATE '2019-12-31'
GROUP BY 1
"""


def claim_risk_per_country(t: Tables) -> DataFrame:
    """100 x claims / units per country, where units are summed after the claim join.

    A line with k claims counts its units k times (once when unclaimed);
    ``risk`` is 0 when the units are null or zero.
    """
    weighted = t.sales.select("sale_id", "store_id", "quantity").join(
        claims_per_sale(t.warranty), "sale_id", "left"
    ).withColumn("k", F.coalesce(F.col("n_claims"), F.lit(0)))
    per_store = weighted.groupBy("store_id").agg(
        F.sum(F.col("quantity") * pairs(F.col("k"))).alias("units"), F.sum("k").alias("claims")
    )
    per_country = (
        per_store.join(t.stores.select("store_id", "country"), "store_id")
        .groupBy("country")
        .agg(
            F.sum("units").cast("bigint").alias("total_unit_sold"),
            F.sum("claims").cast("bigint").alias("total_claim"),
        )
    )
    risk = F.when(
        F.col("total_unit_sold").isNull() | (F.col("total_unit_sold") == 0), F.lit(0.0)
    ).otherwise(F.lit(100.0) * F.col("total_claim") / F.col("total_unit_sold"))
    return per_country.withColumn("risk", risk).orderBy(F.col("risk").desc_nulls_first())


CLAIM_RISK_PER_COUNTRY_SQL = """
SELECT st.country, SUM(s.quantity) AS total_unit_sold, COUNT(w.claim_id) AS total_claim,
       COALESCE(100.0::DOUBLE * COUNT(w.claim_id) / NULLIF(SUM(s.quantity), 0), 0) AS risk
FROM retail_sales s JOIN stores st ON s.store_id = st.store_id
LEFT JOIN warranty w ON w.sale_id = s.sale_id
GROUP BY st.country
"""


def claim_probability_per_country(t: Tables) -> DataFrame:
    """Per country, the percent of sales lines whose ``sale_id`` has at least one claim."""
    claimed = claims_per_sale(t.warranty).select("sale_id", F.lit(1).alias("claimed"))
    per_store = (
        t.sales.select("sale_id", "store_id")
        .join(claimed, "sale_id", "left")
        .groupBy("store_id")
        .agg(F.count(F.lit(1)).alias("lines"), F.count("claimed").alias("claimed_lines"))
    )
    return (
        per_store.join(t.stores.select("store_id", "country"), "store_id")
        .groupBy("country")
        .agg(
            F.sum("lines").cast("bigint").alias("purchases"),
            F.sum("claimed_lines").cast("bigint").alias("claimed_purchases"),
        )
        .withColumn("claim_pct", F.lit(100.0) * F.col("claimed_purchases") / F.col("purchases"))
    )


CLAIM_PROBABILITY_PER_COUNTRY_SQL = """
SELECT st.country, COUNT(*) AS purchases,
       COUNT(*) FILTER (WHERE s.sale_id IN (SELECT sale_id FROM warranty WHERE sale_id IS NOT NULL)) AS claimed_purchases,
       100.0::DOUBLE * COUNT(*) FILTER (WHERE s.sale_id IN (SELECT sale_id FROM warranty WHERE sale_id IS NOT NULL))
         / COUNT(*) AS claim_pct
FROM retail_sales s JOIN stores st ON s.store_id = st.store_id
GROUP BY st.country
"""


def paid_repair_share(t: Tables, status: str = "Paid Repaired") -> DataFrame:
    """Per store, the percent of its claim-line pairs with ``status``; stores with none are absent."""
    per_store = (
        t.sales.select("sale_id", "store_id")
        .join(claims_per_sale(t.warranty, status), "sale_id")
        .groupBy("store_id")
        .agg(F.sum("n_status").alias("paid_repaired"), F.sum("n_claims").alias("total_repaired"))
    )
    return (
        per_store.join(t.stores.select("store_id", "store_name"), "store_id")
        .where(F.col("paid_repaired") > 0)
        .select(
            "store_id",
            "store_name",
            F.col("paid_repaired").cast("bigint").alias("paid_repaired"),
            F.col("total_repaired").cast("bigint").alias("total_repaired"),
            exact_percent(F.col("paid_repaired"), F.col("total_repaired"), 2).alias("percentage_paid_repaired"),
        )
    )


PAID_REPAIR_SHARE_SQL = """
SELECT store_id, store_name, paid_repaired, total_repaired,
       CAST((20000 * paid_repaired + total_repaired) // (2 * total_repaired) AS DOUBLE) / 100 AS percentage_paid_repaired
FROM (SELECT st.store_id, st.store_name,
             COUNT(*) FILTER (WHERE w.repair_status = 'Paid Repaired') AS paid_repaired, COUNT(*) AS total_repaired
      FROM warranty w JOIN retail_sales s ON w.sale_id = s.sale_id JOIN stores st ON s.store_id = st.store_id
      GROUP BY st.store_id, st.store_name) g
WHERE paid_repaired > 0
"""


def top_paid_repair_store(t: Tables, status: str = "Paid Repaired") -> DataFrame:
    """The stores with the highest unrounded paid share, ties on the exact ratio kept."""
    shares = paid_repair_share(t, status).withColumn(
        "_ratio", F.col("paid_repaired").cast("decimal(20,0)") / F.col("total_repaired").cast("decimal(20,0)")
    )
    best = shares.agg(F.max("_ratio").alias("_best"))
    return (
        with_scalars(shares, best)
        .where(F.col("_ratio") == F.col("_best"))
        .drop("_ratio", "_best")
    )


TOP_PAID_REPAIR_STORE_SQL = f"""
WITH s AS ({PAID_REPAIR_SHARE_SQL})
SELECT * FROM s WHERE paid_repaired * (SELECT total_repaired FROM s ORDER BY paid_repaired::DOUBLE / total_repaired DESC LIMIT 1)
                    = (SELECT paid_repaired FROM s ORDER BY paid_repaired::DOUBLE / total_repaired DESC LIMIT 1) * total_repaired
"""


def consecutive_claims(t: Tables, max_gap_days: int = 30) -> DataFrame:
    """Per product, neighbouring claim pairs (by date) at most ``max_gap_days`` apart.

    Claims are reduced to (product, claim day, count) first: a day with c
    claims holds c - 1 same-day pairs, and consecutive claim days form one
    pair.  The window then runs over at most one row per calendar day of a
    product, so even a product with a third of all claims stays small.
    Null dates sort last and never form a counted pair, so they drop out.
    """
    claims = (
        t.warranty.where(F.col("sale_id").isNotNull() & F.col("claim_date").isNotNull())
        .groupBy("sale_id", "claim_date")
        .agg(F.count(F.lit(1)).alias("m"))
    )
    lines = (
        t.sales.where(F.col("product_id").isNotNull())
        .groupBy("sale_id", "product_id")
        .agg(F.count(F.lit(1)).alias("r"))
    )
    per_day = (
        claims.join(lines, "sale_id")
        .groupBy("product_id", "claim_date")
        .agg(F.sum(F.col("m") * F.col("r")).alias("c"))
        .join(t.products.select("product_id"), "product_id", "left_semi")
    )
    w = Window.partitionBy("product_id").orderBy("claim_date")
    gap = F.datediff(F.lead("claim_date").over(w), F.col("claim_date"))
    same_day = (F.col("c") - 1) if max_gap_days >= 0 else F.lit(0)
    return (
        per_day.select("product_id", same_day.alias("same_day"), (gap <= F.lit(max_gap_days)).alias("near_next"))
        .groupBy("product_id")
        .agg(
            (F.sum("same_day") + F.count_if(F.col("near_next"))).cast("bigint").alias("sequential_claims_count")
        )
        .where(F.col("sequential_claims_count") > 0)
        .orderBy(F.col("sequential_claims_count").desc())
    )


CONSECUTIVE_CLAIMS_SQL = """
WITH j AS (SELECT s.product_id, w.claim_date FROM warranty w JOIN retail_sales s ON w.sale_id = s.sale_id
           JOIN products p ON s.product_id = p.product_id),
o AS (SELECT product_id, claim_date,
             LEAD(claim_date) OVER (PARTITION BY product_id ORDER BY claim_date NULLS LAST) AS nxt FROM j)
SELECT product_id, COUNT(*) AS sequential_claims_count FROM o WHERE nxt - claim_date <= 30 GROUP BY product_id
"""


def above_average_claim_products(t: Tables) -> DataFrame:
    """Products with strictly more claims than the mean of claimed products in their category.

    A product's count is its joined (line, claim) rows.  The category mean
    covers only its products with a claim; the global mean covers every
    product-id group of claimed lines, null and unknown ids included.  The
    price mean covers the whole category.
    """
    per_product = (
        t.sales.select("sale_id", "product_id")
        .join(claims_per_sale(t.warranty), "sale_id")
        .groupBy("product_id")
        .agg(F.sum("n_claims").cast("bigint").alias("total_claims"))
    )
    global_avg = per_product.agg(F.avg("total_claims").alias("global_avg_claims"))
    claimed_products = t.products.join(per_product, "product_id")
    category_claims = claimed_products.groupBy("category_id").agg(F.avg("total_claims").alias("category_avg_claims"))
    category_price = t.products.groupBy("category_id").agg(F.avg("price").alias("category_avg_price"))
    return (
        claimed_products.where(F.col("category_id").isNotNull())
        .join(category_claims, "category_id")
        .join(category_price, "category_id")
        .where(F.col("total_claims") > F.col("category_avg_claims"))
        .transform(lambda df: with_scalars(df, global_avg))
        .select(
            "product_id", "product_name", "price", "category_avg_price", "total_claims", "global_avg_claims"
        )
    )


ABOVE_AVERAGE_CLAIM_PRODUCTS_SQL = """
WITH per_product AS (SELECT s.product_id, COUNT(*) AS total_claims
                     FROM retail_sales s JOIN warranty w ON w.sale_id = s.sale_id GROUP BY s.product_id),
cp AS (SELECT p.*, pp.total_claims FROM products p JOIN per_product pp ON p.product_id = pp.product_id),
cat_claims AS (SELECT category_id, AVG(total_claims) AS m FROM cp GROUP BY category_id),
cat_price AS (SELECT category_id, AVG(price) AS category_avg_price FROM products GROUP BY category_id)
SELECT cp.product_id, cp.product_name, cp.price, cat_price.category_avg_price, cp.total_claims,
       (SELECT AVG(total_claims) FROM per_product) AS global_avg_claims
FROM cp JOIN cat_claims ON cp.category_id = cat_claims.category_id
JOIN cat_price ON cp.category_id = cat_price.category_id
WHERE cp.total_claims > cat_claims.m
"""


def claimed_sales_per_product(t: Tables) -> DataFrame:
    """Distinct claimed sale ids per product id as written (null is a group), most first.

    A recursive re-derivation over equal sale ids only re-adds the same rows,
    so under set semantics this closed form is its fixed point.
    """
    claimed = t.sales.select("sale_id", "product_id").join(
        claims_per_sale(t.warranty).select("sale_id"), "sale_id", "left_semi"
    )
    return (
        claimed.groupBy("product_id")
        .agg(F.count_distinct("sale_id").alias("propagated_claim_count"))
        .orderBy(F.col("propagated_claim_count").desc())
    )


CLAIMED_SALES_PER_PRODUCT_SQL = """
SELECT product_id, COUNT(DISTINCT sale_id) AS propagated_claim_count
FROM retail_sales WHERE sale_id IN (SELECT sale_id FROM warranty WHERE sale_id IS NOT NULL)
GROUP BY product_id
"""


def claim_propagation(t: Tables, days: int = 90, basket_col: str = "basket_id") -> DataFrame:
    """Per product, the distinct claims its claims lead to through receipts, directly or in chains.

    A node is a claim with a sales line of its ``sale_id``.  Node a leads to b
    when their lines share a receipt, have different products, b's claim is
    strictly later than a's and 0 to ``days`` days after a's sale.

    Claims alike in receipt, product and day are reached together, so the
    search runs on (source product, receipt, product, day) rows.  A claim of the
    frontier covers the days ``[max(claim + 1, sale), sale + days]`` of its
    receipt, which count as one more interval open at the first day and one less
    after the last.  Those changes are summed per day before running sums tell
    how many intervals are open: no window holds more rows than the calendar
    has days, however many claims a receipt has.  A product is reached on a day
    if more intervals are open than its own.

    Rising claim dates rule out cycles, so the rounds end once nothing new is
    reached.  Each round is stored in the shared folder, which cuts the lineage.
    """
    spark = t.sales.sparkSession
    folder = run_folder(spark, "claim-propagation")
    claimed = (
        t.warranty.where(F.col("sale_id").isNotNull() & F.col("claim_date").isNotNull())
        .select("claim_id", "claim_date", "sale_id")
        .join(t.sales.select("sale_id", "sale_date", "product_id", F.col(basket_col).alias("basket")), "sale_id")
        .where(F.col("basket").isNotNull() & F.col("product_id").isNotNull())
        .select("basket", "product_id", F.col("claim_date").alias("day"), "sale_date", "claim_id")
    )
    several = claimed.groupBy("basket").agg(F.min("product_id").alias("a"), F.max("product_id").alias("b")).where("a < b")
    claimed.join(several, "basket", "left_semi").distinct().write.parquet(f"{folder}/claims")
    claimed = spark.read.parquet(f"{folder}/claims")
    place = ["basket", "product_id", "day"]

    new = claimed.select(F.col("product_id").alias("source"), *place).distinct()
    round_no = 0
    while True:
        step = _reached_next(new.join(claimed.select(*place, "sale_date").distinct(), place), claimed.select(*place).distinct(), days)
        if round_no:
            step = step.join(spark.read.parquet(f"{folder}/reached"), ["source", *place], "left_anti")
        step.write.parquet(f"{folder}/reached/round={round_no}")
        new = spark.read.parquet(f"{folder}/reached/round={round_no}")
        if new.isEmpty():
            break
        round_no += 1
    return (
        spark.read.parquet(f"{folder}/reached")
        .join(claimed, place)
        .select(F.col("source").alias("product_id"), "claim_id")
        .distinct()
        .groupBy("product_id")
        .agg(F.count(F.lit(1)).alias("propagated_claim_count"))
    )


def _reached_next(frontier: DataFrame, places: DataFrame, days: int) -> DataFrame:
    """(source, basket, product_id, day) of every place one step after the frontier's claims."""
    receipt = ["source", "basket"]
    first = F.greatest(F.date_add("day", 1), F.col("sale_date"))
    after = F.date_add("sale_date", days + 1)
    changes = (
        frontier.where(F.col("sale_date").isNotNull() & (first < after))
        .withColumn("changes", F.array(F.struct(first.alias("on"), F.lit(1).alias("n")), F.struct(after.alias("on"), F.lit(-1).alias("n"))))
        .select(*receipt, "product_id", F.inline("changes"))
        .groupBy(*receipt, "product_id", F.col("on").alias("day"))
        .agg(F.sum("n").alias("change"))
    )

    def open_on(asked: DataFrame, changes: DataFrame, keys: list[str], name: str) -> DataFrame:
        """``asked``, distinct by ``keys`` and day, with the number of intervals open on that day."""
        rows = changes.withColumn("asked", F.lit(False)).unionByName(asked.withColumns({"change": F.lit(0), "asked": F.lit(True)}), True)
        so_far = Window.partitionBy(*keys).orderBy("day")
        return rows.withColumn(name, F.sum("change").over(so_far)).where("asked").drop("asked", "change")

    per_receipt = changes.groupBy(*receipt, "day").agg(F.sum("change").alias("change"))
    asked = per_receipt.select(*receipt).distinct().join(places.select("basket", "day").distinct(), "basket")
    busy = open_on(asked, per_receipt, receipt, "open").where(F.col("open") > 0)
    products = open_on(busy.join(places, ["basket", "day"]), changes, [*receipt, "product_id"], "own")
    return products.where(F.col("open") > F.col("own")).select(*receipt, "product_id", "day")


CLAIM_PROPAGATION_SQL = """
WITH RECURSIVE nodes AS (
  SELECT DISTINCT w.claim_id, w.claim_date, s.sale_date, s.product_id, s.basket_id
  FROM warranty w JOIN retail_sales s ON w.sale_id = s.sale_id
  WHERE s.basket_id IS NOT NULL AND s.product_id IS NOT NULL),
edges AS (
  SELECT a.claim_id AS ac, a.claim_date AS acd, a.sale_date AS asd, a.product_id AS ap, a.basket_id AS ab,
         b.claim_id AS bc, b.claim_date AS bcd, b.sale_date AS bsd, b.product_id AS bp
  FROM nodes a JOIN nodes b ON a.basket_id = b.basket_id AND a.product_id <> b.product_id
   AND b.claim_date > a.claim_date AND b.claim_date - a.sale_date BETWEEN 0 AND 90),
reach(sc, scd, ssd, sp, bk, dc, dcd, dsd, dp) AS (
  SELECT ac, acd, asd, ap, ab, bc, bcd, bsd, bp FROM edges
  UNION
  SELECT r.sc, r.scd, r.ssd, r.sp, r.bk, e.bc, e.bcd, e.bsd, e.bp
  FROM reach r JOIN edges e ON e.ab = r.bk AND e.ac = r.dc AND e.acd = r.dcd AND e.asd = r.dsd AND e.ap = r.dp)
SELECT sp AS product_id, COUNT(DISTINCT dc) AS propagated_claim_count FROM reach GROUP BY sp
"""


def claim_development(
    t: Tables, as_of: dt.date | str | None = None, ages: tuple[int, ...] = (30, 90, 180, 365)
) -> DataFrame:
    """How the share of claimed lines grows with age, per category and month of sale.

    A line counts as claimed at an age if the first claim on its sale came no
    later than that many days after the sale.  So one date per sale serves all
    ages, and lines are counted per product and month before products join.
    Ages that a month has not reached by ``as_of`` are left out.
    """
    first = t.warranty.where(F.col("sale_id").isNotNull()).groupBy("sale_id").agg(F.min("claim_date").alias("first_claim"))
    lag = F.datediff("first_claim", "sale_date")
    counts = (
        t.sales.where(F.col("sale_date").isNotNull() & F.col("product_id").isNotNull())
        .select("sale_id", "product_id", "sale_date")
        .join(first, "sale_id", "left")
        .groupBy("product_id", F.trunc("sale_date", "month").alias("sale_month"))
        .agg(F.count(F.lit(1)).alias("lines"), *(F.count_if(lag <= age).alias(f"by_{age}") for age in ages))
    )
    by_age = F.array(*(F.struct(F.lit(age).alias("age_days"), F.col(f"by_{age}").alias("claimed_lines")) for age in ages))
    return (
        counts.join(t.products.select("product_id", "category_id"), "product_id")
        .groupBy("category_id", "sale_month")
        .agg(F.sum("lines").alias("lines"), *(F.sum(f"by_{age}").alias(f"by_{age}") for age in ages))
        .select("category_id", "sale_month", "lines", F.inline(by_age))
        .where(F.date_add(F.last_day("sale_month"), F.col("age_days")) <= F.lit(as_date(as_of)))
        .select(
            "category_id",
            "sale_month",
            "age_days",
            "lines",
            "claimed_lines",
            (F.lit(100.0) * F.col("claimed_lines") / F.col("lines")).alias("claimed_pct"),
        )
    )


CLAIM_DEVELOPMENT_SQL = """
WITH f AS (SELECT sale_id, MIN(claim_date) AS first_claim FROM warranty GROUP BY sale_id),
l AS (SELECT p.category_id, date_trunc('month', s.sale_date)::DATE AS sale_month, f.first_claim - s.sale_date AS lag
      FROM retail_sales s JOIN products p ON s.product_id = p.product_id LEFT JOIN f ON f.sale_id = s.sale_id
      WHERE s.sale_date IS NOT NULL)
SELECT category_id, sale_month, age_days, COUNT(*) AS lines, COUNT(*) FILTER (WHERE lag <= age_days) AS claimed_lines,
       100.0::DOUBLE * COUNT(*) FILTER (WHERE lag <= age_days) / COUNT(*) AS claimed_pct
FROM l, (VALUES (30), (90), (180), (365)) a(age_days)
WHERE last_day(sale_month) + age_days <= DATE '2024-12-31'
GROUP BY 1, 2, 3
"""


def store_claim_excess(t: Tables, as_of: dt.date | str | None = None, warranty_days: int = 365) -> DataFrame:
    """Claimed lines of each store against those that its products lead to expect.

    Only lines whose warranty has run out by ``as_of`` count.  Lines are first
    added up per store and product, so the products' shares join a table far
    smaller than the sales.  ``chance_spread`` is the standard deviation of the
    claimed lines if claims were chance.
    """
    first = t.warranty.where(F.col("sale_id").isNotNull()).groupBy("sale_id").agg(F.min("claim_date").alias("first_claim"))
    sold = (
        t.sales.where(F.col("store_id").isNotNull() & F.col("product_id").isNotNull())
        .where(F.col("sale_date") <= F.date_sub(F.lit(as_date(as_of)), warranty_days))
        .join(first, "sale_id", "left")
        .groupBy("store_id", "product_id")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count_if(F.datediff("first_claim", "sale_date") <= warranty_days).alias("claimed_lines"),
        )
    )
    shares = sold.groupBy("product_id").agg((F.sum("claimed_lines") / F.sum("lines")).alias("share"))
    expected = F.col("lines") * F.col("share")
    return (
        sold.join(shares, "product_id")
        .groupBy("store_id")
        .agg(
            F.sum("lines").alias("lines"),
            F.sum("claimed_lines").alias("claimed_lines"),
            F.sum(expected).alias("expected_lines"),
            F.sqrt(F.sum(expected * (1 - F.col("share")))).alias("chance_spread"),
        )
        .select(
            "store_id", "lines", "claimed_lines", "expected_lines",
            F.try_divide("claimed_lines", "expected_lines").alias("ratio"), "chance_spread",
        )
    )


STORE_CLAIM_EXCESS_SQL = """
WITH f AS (SELECT sale_id, MIN(claim_date) AS first_claim FROM warranty GROUP BY sale_id),
l AS (SELECT s.store_id, s.product_id, COALESCE(f.first_claim - s.sale_date <= 365, FALSE)::INT AS claimed
      FROM retail_sales s LEFT JOIN f ON f.sale_id = s.sale_id
      WHERE s.store_id IS NOT NULL AND s.product_id IS NOT NULL AND s.sale_date <= DATE '2024-12-31' - 365),
p AS (SELECT product_id, AVG(claimed) AS share FROM l GROUP BY product_id)
SELECT store_id, COUNT(*) AS lines, SUM(claimed)::BIGINT AS claimed_lines, SUM(share) AS expected_lines,
       CASE WHEN SUM(share) > 0 THEN SUM(claimed) / SUM(share) END AS ratio, sqrt(SUM(share * (1 - share))) AS chance_spread
FROM l JOIN p ON l.product_id = p.product_id GROUP BY store_id
"""
