"""The whole workload in one run: load, audit, quarantine, flag claims, recompute every analysis.

Everything goes under one warehouse folder:

- ``<warehouse>/<table>.parquet``: the five typed raw tables;
- ``<warehouse>/audits/<audit>``: key, reference and width findings;
- ``<warehouse>/quarantine/{sales,claims}/{clean,quarantine}``;
- ``<warehouse>/fraud_log``: flagged claims, stored as batch ``batch_id``;
- ``<warehouse>/claims``: the current-claims table, merged with all records;
- ``<warehouse>/results/<analysis>``: one table per analysis.

The analyses run on the typed copy, so every result table reflects the same
load.  Rerunning with the same warehouse and batch id replaces, never doubles.

No step after the load needs another one's output, so several run at the same
time: the last tasks of one leave cores free that the next can use.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from multiprocessing.pool import ThreadPool

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.operators import approx, claims, keystone, monitoring, pricing, quality, sales, summaries, trends
from shoplens.sources.store import load_retail_tables
from shoplens.sources.tables import load_tables

ANALYSES = [
    sales.stores_per_country,
    sales.units_per_store,
    sales.sales_in_month,
    sales.top_store_by_units,
    sales.distinct_products_sold,
    sales.best_weekday_per_store,
    sales.weakest_product_per_country,
    sales.weakest_product_per_country_year,
    sales.high_volume_months,
    sales.store_influence,
    sales.store_influence_claimed,
    claims.stores_without_claims,
    claims.claim_free_stores,
    claims.claim_status_share,
    claims.claims_in_year,
    claims.claims_within_days,
    claims.claims_on_recent_launches,
    claims.claims_per_category,
    claims.most_claimed_category,
    claims.claims_per_price_band,
    claims.claim_risk_per_country,
    claims.claim_probability_per_country,
    claims.paid_repair_share,
    claims.top_paid_repair_store,
    claims.consecutive_claims,
    claims.above_average_claim_products,
    claims.claimed_sales_per_product,
    claims.claim_propagation,
    pricing.category_average_price,
    pricing.price_claim_correlation,
    pricing.price_tier_rolling_revenue,
    pricing.price_tier_calendar_revenue,
    pricing.city_day_price_outliers,
    pricing.premium_heavy_categories,
    pricing.premium_claim_share,
    trends.store_yearly_growth,
    trends.store_running_revenue,
    trends.recent_running_revenue,
    trends.product_lifecycle_units,
    trends.product_lifecycle_stages,
    trends.weekday_moving_average,
    trends.country_monthly_sales,
    keystone.keystone_products,
    keystone.keystone_diagnostics,
    monitoring.claim_lag_profile,
    monitoring.flag_claims_by_store,
    summaries.store_scorecard,
    summaries.product_claim_summary,
    approx.approx_distinct_products_sold,
    approx.approx_city_day_median_price,
    approx.approx_premium_price_threshold,
    quality.claims_backlog_by_status,
    monitoring.flag_claims_as_batch,
]

AUDITS = [quality.audit_primary_keys, quality.audit_foreign_keys, quality.audit_lengths]


def nightly_refresh(
    spark: SparkSession, source: str, warehouse: str, batch_id: int = 0, at_once: int = 4
) -> DataFrame:
    """Run the whole workload from the raw tables under ``source``, ``at_once`` steps at a time; rows stored per output table."""
    base = warehouse.rstrip("/")
    load_retail_tables(spark, source, base).collect()
    t = load_tables(spark, base)
    sales, claim_records = f"{base}/quarantine/sales", f"{base}/quarantine/claims"

    def kept(analysis: Callable[..., DataFrame], folder: str) -> Callable[[], None]:
        return lambda: analysis(t).write.mode("overwrite").parquet(f"{base}/{folder}/{analysis.__name__}")

    steps = [
        lambda: quality.quarantine_invalid_sales(t, f"{sales}/clean", f"{sales}/quarantine"),
        lambda: quality.quarantine_invalid_claims(t, f"{claim_records}/clean", f"{claim_records}/quarantine"),
        lambda: monitoring.append_flag_log(monitoring.flag_claims(t), f"{base}/fraud_log", batch_id),
        lambda: quality.upsert_claims(spark, t.warranty, f"{base}/claims"),
        *(kept(audit, "audits") for audit in AUDITS),
        *(kept(analysis, "results") for analysis in ANALYSES),
    ]
    with ThreadPool(at_once) as pool:
        pool.map(lambda step: step(), steps, chunksize=1)

    stored = [
        *((f"audits/{audit.__name__}", f"{base}/audits/{audit.__name__}") for audit in AUDITS),
        ("quarantine/sales", f"{sales}/quarantine"),
        ("quarantine/claims", f"{claim_records}/quarantine"),
        ("fraud_log", f"{base}/fraud_log"),
        *((f"results/{analysis.__name__}", f"{base}/results/{analysis.__name__}") for analysis in ANALYSES),
    ]
    counts = [
        spark.read.parquet(path).agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("n_rows"))
        for name, path in stored
    ]
    return reduce(DataFrame.unionByName, counts)
