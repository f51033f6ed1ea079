"""Repair analyses over ``repair_log``, the history of each claim's repair status."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions.ranking import Order
from shoplens.functions.slices import group_medians, with_recent_rows
from shoplens.sources.store import ensure_folder
from shoplens.sources.tables import REPAIR_LOG, Tables

#: Statuses of a finished repair.
DONE = ("Paid Repaired", "Completed")
DAY_MICROS = 86_400_000_000
#: Parts of the stored repair history; a batch rewrites only those that hold its claims.
HISTORY_PARTS = 64


def repair_times(repair_log: DataFrame, done: tuple[str, ...] = DONE) -> DataFrame:
    """Per claim of the log, the days from its first status to its first finished repair, null while there is none."""
    finished = F.when(F.col("repair_status").isin(*done), F.col("changed_at"))
    times = (
        repair_log.where(F.col("claim_id").isNotNull() & F.col("changed_at").isNotNull())
        .groupBy("claim_id")
        .agg(F.min("changed_at").alias("opened"), F.min(finished).alias("repaired"))
    )
    days = (F.unix_micros("repaired") - F.unix_micros("opened")) / F.lit(float(DAY_MICROS))
    return times.select("claim_id", days.alias("days"))


def repair_turnaround(t: Tables, repair_log: DataFrame, done: tuple[str, ...] = DONE) -> DataFrame:
    """How long repairs take, per store and per product category.

    A claim belongs once to each store and each category among the sales lines
    that its records name, so repeated rows of any table change nothing.  The
    medians come from ranks spread over the cluster, so a store with a third of
    all claims is no burden for a single task.
    """
    claim_sales = t.warranty.where(F.col("sale_id").isNotNull()).select("claim_id", "sale_id").distinct()
    claims = claim_sales.join(repair_times(repair_log, done), "claim_id")
    lines = t.sales.select("sale_id", "store_id", "product_id").join(
        t.products.select("product_id", "category_id"), "product_id", "left"
    )
    places = F.array(
        F.struct(F.lit("store").alias("level"), F.col("store_id").alias("id")),
        F.struct(F.lit("category").alias("level"), F.col("category_id").alias("id")),
    )
    times = (
        claims.join(lines, "sale_id")
        .select("claim_id", "days", F.inline(places))
        .where(F.col("id").isNotNull())
        .distinct()
    )
    totals = times.groupBy("level", "id").agg(
        F.count(F.lit(1)).alias("claims"), F.count("days").alias("repaired"), F.avg("days").alias("mean_days")
    )
    medians = group_medians(times, ["level", "id"], "days", "median_days")
    return totals.join(medians, ["level", "id"], "left").select(
        "level", "id", "claims", "repaired", "mean_days", "median_days"
    )


REPAIR_TURNAROUND_SQL = """
WITH log AS (SELECT claim_id, MIN(changed_at) AS opened,
                    MIN(changed_at) FILTER (WHERE repair_status IN ('Paid Repaired', 'Completed')) AS repaired
             FROM repair_log WHERE changed_at IS NOT NULL GROUP BY claim_id),
held AS (SELECT DISTINCT w.claim_id, s.store_id, p.category_id
         FROM warranty w JOIN retail_sales s ON w.sale_id = s.sale_id LEFT JOIN products p ON p.product_id = s.product_id),
places AS (SELECT DISTINCT claim_id, 'store' AS level, store_id AS id FROM held WHERE store_id IS NOT NULL
           UNION ALL SELECT DISTINCT claim_id, 'category', category_id FROM held WHERE category_id IS NOT NULL),
times AS (SELECT level, id, (epoch_us(repaired) - epoch_us(opened)) / 86400000000.0 AS days
          FROM places JOIN log ON places.claim_id = log.claim_id)
SELECT level, id, COUNT(*) AS claims, COUNT(days) AS repaired, AVG(days) AS mean_days, quantile_cont(days, 0.5) AS median_days
FROM times GROUP BY level, id
"""


def reconcile_claim_status(t: Tables, repair_log: DataFrame) -> DataFrame:
    """Claims whose newest status in the claims feed and in the repair log differ, or that one of them lacks.

    Both tables are reduced to the newest row per claim before they meet.
    """
    newest = F.max(F.struct("received_at", "repair_status")).alias("w")
    feed = t.warranty.groupBy("claim_id").agg(newest)
    last = F.max(F.struct("changed_at", "change_id", "repair_status")).alias("l")
    log = repair_log.where(F.col("claim_id").isNotNull() & F.col("changed_at").isNotNull()).groupBy("claim_id").agg(last)
    differs = ~F.col("w.repair_status").eqNullSafe(F.col("l.repair_status"))
    problem = (
        F.when(F.col("l").isNull(), F.lit("missing in repair_log"))
        .when(F.col("w").isNull(), F.lit("missing in warranty"))
        .when(differs, F.lit("status differs"))
    )
    return (
        feed.join(log, "claim_id", "full")
        .select(
            "claim_id",
            problem.alias("problem"),
            F.col("w.repair_status").alias("warranty_status"),
            "w.received_at",
            F.col("l.repair_status").alias("log_status"),
            "l.changed_at",
        )
        .where(F.col("problem").isNotNull())
    )


RECONCILE_CLAIM_STATUS_SQL = """
WITH w AS (SELECT claim_id, repair_status, received_at FROM warranty
           QUALIFY ROW_NUMBER() OVER (PARTITION BY claim_id ORDER BY received_at DESC) = 1),
l AS (SELECT claim_id, repair_status, changed_at FROM repair_log WHERE claim_id IS NOT NULL AND changed_at IS NOT NULL
      QUALIFY ROW_NUMBER() OVER (PARTITION BY claim_id ORDER BY changed_at DESC, change_id DESC) = 1)
SELECT COALESCE(w.claim_id, l.claim_id) AS claim_id,
       CASE WHEN l.claim_id IS NULL THEN 'missing in repair_log' WHEN w.claim_id IS NULL THEN 'missing in warranty'
            ELSE 'status differs' END AS problem,
       w.repair_status AS warranty_status, w.received_at, l.repair_status AS log_status, l.changed_at
FROM w FULL JOIN l ON w.claim_id = l.claim_id
WHERE w.claim_id IS NULL OR l.claim_id IS NULL OR w.repair_status IS DISTINCT FROM l.repair_status
"""


def status_intervals(changes: DataFrame) -> DataFrame:
    """Each status change with the time from which it held (``valid_from``) and that of the claim's next change (``valid_to``).

    The last change of a claim holds on: its ``valid_to`` is null.  Replayed changes count once.
    """
    latest_first = [Order("changed_at", True), Order("change_id", True)]
    following = with_recent_rows(changes.distinct(), ["claim_id"], latest_first, 1, lambda w: {"valid_to": F.lag("changed_at").over(w)})
    return following.select("change_id", "claim_id", "repair_status", F.col("changed_at").alias("valid_from"), "valid_to")


def _replace_parts(rows: DataFrame, table: str) -> None:
    """Store ``rows`` in place of the partitions (``part``) that they belong to."""
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("part").parquet(table)


def build_repair_history(spark: SparkSession, changes: DataFrame, table: str, quarantine: str) -> DataFrame:
    """Work a batch of ``repair_log`` rows into the stored history of repair statuses; returns the history.

    A claim had the status of the row with ``valid_from <= time < valid_to``.  Late changes split the
    interval they fall into, so batches in any split or order, or replayed, give the same
    table.  Changes without a claim or a time go to the table ``quarantine``, each once.
    """
    for folder in (table, quarantine):
        ensure_folder(spark, folder)
    changes = changes.select(REPAIR_LOG.fieldNames())
    usable = F.col("claim_id").isNotNull() & F.col("changed_at").isNotNull()
    held_back = spark.read.schema(REPAIR_LOG).parquet(quarantine).drop("part").unionByName(changes.where(~usable)).distinct()
    _replace_parts(held_back.withColumn("part", F.lit(0)), quarantine)

    part = F.pmod(F.hash("claim_id"), F.lit(HISTORY_PARTS))
    new = changes.where(usable)
    touched = [row.part for row in new.select(part.alias("part")).distinct().collect()]
    known = _stored_history(spark, table).where(F.col("part").isin(touched))
    known = known.select("change_id", "claim_id", F.col("valid_from").alias("changed_at"), "repair_status")
    _replace_parts(status_intervals(known.unionByName(new)).withColumn("part", part), table)
    return read_repair_history(spark, table)


def _stored_history(spark: SparkSession, table: str) -> DataFrame:
    schema = "change_id long, claim_id string, repair_status string, valid_from timestamp, valid_to timestamp, part int"
    return spark.read.schema(schema).parquet(table)


def read_repair_history(spark: SparkSession, table: str) -> DataFrame:
    """The stored history: one row per status change."""
    return _stored_history(spark, table).drop("part")


REPAIR_HISTORY_SQL = """
SELECT change_id, claim_id, repair_status, changed_at AS valid_from,
       LEAD(changed_at) OVER (PARTITION BY claim_id ORDER BY changed_at, change_id) AS valid_to
FROM (SELECT DISTINCT * FROM repair_log WHERE claim_id IS NOT NULL AND changed_at IS NOT NULL) changes
"""
