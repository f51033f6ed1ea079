"""Runnable jobs: each reads the five tables stored under ``path`` and runs one analysis.

Every function takes ``(spark, path)`` and returns a DataFrame, so a scheduler
or notebook can run any analysis by name at default parameters.  Jobs that
store tables write them into a new folder under the session's shared
checkpoint folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from shoplens.operators import (
    approx,
    baskets,
    claims,
    keystone,
    monitoring,
    predictions,
    pricing,
    quality,
    repairs,
    sales,
    summaries,
    trends,
)
from shoplens.sources import store
from shoplens.sources.tables import Tables, load_tables
from shoplens.sources import tables as source_tables
from shoplens.sources.workspace import checkpoint_root, run_folder
from shoplens.streaming import claims as claim_stream
from shoplens.streaming import sales as sales_stream


def _over_tables(analysis: Callable[[Tables], DataFrame]) -> Callable[[SparkSession, str], DataFrame]:
    """The job that loads the tables under a path and runs ``analysis`` at its default parameters."""

    def job(spark: SparkSession, path: str) -> DataFrame:
        return analysis(load_tables(spark, path))

    job.__name__, job.__doc__ = analysis.__name__, analysis.__doc__
    return job


approx_city_day_median_price = _over_tables(approx.approx_city_day_median_price)
approx_distinct_products_sold = _over_tables(approx.approx_distinct_products_sold)
approx_premium_price_threshold = _over_tables(approx.approx_premium_price_threshold)
products_bought_together = _over_tables(baskets.products_bought_together)
above_average_claim_products = _over_tables(claims.above_average_claim_products)
store_claim_excess = _over_tables(claims.store_claim_excess)
launch_impact = _over_tables(trends.launch_impact)
claim_development = _over_tables(claims.claim_development)
claim_free_stores = _over_tables(claims.claim_free_stores)
claim_probability_per_country = _over_tables(claims.claim_probability_per_country)
claim_propagation = _over_tables(claims.claim_propagation)
claim_risk_per_country = _over_tables(claims.claim_risk_per_country)
claim_status_share = _over_tables(claims.claim_status_share)
claimed_sales_per_product = _over_tables(claims.claimed_sales_per_product)
claims_in_year = _over_tables(claims.claims_in_year)
claims_on_recent_launches = _over_tables(claims.claims_on_recent_launches)
claims_per_category = _over_tables(claims.claims_per_category)
claims_per_price_band = _over_tables(claims.claims_per_price_band)
claims_within_days = _over_tables(claims.claims_within_days)
consecutive_claims = _over_tables(claims.consecutive_claims)
most_claimed_category = _over_tables(claims.most_claimed_category)
paid_repair_share = _over_tables(claims.paid_repair_share)
stores_without_claims = _over_tables(claims.stores_without_claims)
top_paid_repair_store = _over_tables(claims.top_paid_repair_store)
keystone_diagnostics = _over_tables(keystone.keystone_diagnostics)
keystone_products = _over_tables(keystone.keystone_products)
claim_lag_profile = _over_tables(monitoring.claim_lag_profile)
flag_claims = _over_tables(monitoring.flag_claims)
flag_claims_as_batch = _over_tables(monitoring.flag_claims_as_batch)
flag_claims_by_store = _over_tables(monitoring.flag_claims_by_store)
claim_risk_scores = _over_tables(predictions.claim_risk_scores)
forecast_store_units = _over_tables(predictions.forecast_store_units)
category_average_price = _over_tables(pricing.category_average_price)
city_day_price_outliers = _over_tables(pricing.city_day_price_outliers)
premium_claim_share = _over_tables(pricing.premium_claim_share)
premium_heavy_categories = _over_tables(pricing.premium_heavy_categories)
price_claim_correlation = _over_tables(pricing.price_claim_correlation)
price_tier_calendar_revenue = _over_tables(pricing.price_tier_calendar_revenue)
price_tier_rolling_revenue = _over_tables(pricing.price_tier_rolling_revenue)
audit_foreign_keys = _over_tables(quality.audit_foreign_keys)
audit_lengths = _over_tables(quality.audit_lengths)
audit_primary_keys = _over_tables(quality.audit_primary_keys)
claims_backlog_by_status = _over_tables(quality.claims_backlog_by_status)
dedupe_sales = _over_tables(quality.dedupe_sales)
best_weekday_per_store = _over_tables(sales.best_weekday_per_store)
distinct_products_sold = _over_tables(sales.distinct_products_sold)
high_volume_months = _over_tables(sales.high_volume_months)
sales_in_month = _over_tables(sales.sales_in_month)
store_influence = _over_tables(sales.store_influence)
store_influence_claimed = _over_tables(sales.store_influence_claimed)
stores_per_country = _over_tables(sales.stores_per_country)
top_store_by_units = _over_tables(sales.top_store_by_units)
units_per_store = _over_tables(sales.units_per_store)
weakest_product_per_country = _over_tables(sales.weakest_product_per_country)
weakest_product_per_country_year = _over_tables(sales.weakest_product_per_country_year)
product_claim_summary = _over_tables(summaries.product_claim_summary)
store_scorecard = _over_tables(summaries.store_scorecard)
country_monthly_sales = _over_tables(trends.country_monthly_sales)
product_lifecycle_stages = _over_tables(trends.product_lifecycle_stages)
product_lifecycle_units = _over_tables(trends.product_lifecycle_units)
recent_running_revenue = _over_tables(trends.recent_running_revenue)
store_running_revenue = _over_tables(trends.store_running_revenue)
store_yearly_growth = _over_tables(trends.store_yearly_growth)
weekday_moving_average = _over_tables(trends.weekday_moving_average)


def load_retail_tables(spark: SparkSession, path: str) -> DataFrame:
    """Load the five raw tables with declared schemas into a new warehouse folder; rows stored per table."""
    return store.load_retail_tables(spark, path, run_folder(spark, "warehouse"))


def scan_table(spark: SparkSession, path: str, name: str = "warranty") -> DataFrame:
    """Every row of one of the five tables as stored."""
    return source_tables.scan_table(load_tables(spark, path), name)


def run_sql(spark: SparkSession, path: str, statement: str = source_tables.CLAIMS_PER_CATEGORY_AND_COUNTRY) -> DataFrame:
    """Result of any SQL query over the five tables."""
    return source_tables.run_sql(load_tables(spark, path), statement)


def scan_sales(spark: SparkSession, path: str) -> DataFrame:
    """Every sales line as stored."""
    return source_tables.scan_sales(load_tables(spark, path))


def repair_statuses(spark: SparkSession, path: str) -> DataFrame:
    """Distinct repair statuses of the claims."""
    return source_tables.repair_statuses(load_tables(spark, path))


def sales_row_count(spark: SparkSession, path: str) -> DataFrame:
    """Number of sales rows."""
    return source_tables.sales_row_count(load_tables(spark, path))


def sales_for_product(spark: SparkSession, path: str) -> DataFrame:
    """All sales lines of the default product, filtered at the scan."""
    return source_tables.sales_for_product(load_tables(spark, path))


def write_clustered_sales(spark: SparkSession, path: str) -> DataFrame:
    """Store the sales lines in the clustered layout and read them back."""
    return store.write_clustered_sales(load_tables(spark, path).sales, run_folder(spark, "clustered-sales"))


def sales_for_product_clustered(spark: SparkSession, path: str) -> DataFrame:
    """One product's sales lines, from the clustered copy of the table, which is written on first use."""
    return store.sales_for_product_clustered(spark, _clustered_copy(spark, path))


def clustered_sales_lookups(spark: SparkSession, path: str) -> DataFrame:
    """Sales lines of a store, of a month and of large quantities, from the clustered copy of the table."""
    return store.clustered_sales_lookups(spark, _clustered_copy(spark, path))


def _clustered_copy(spark: SparkSession, path: str) -> str:
    source = source_tables.table_path(path, "retail_sales")
    return store.clustered_copy(load_tables(spark, path).sales, source, checkpoint_root(spark))


def quarantine_invalid_sales(spark: SparkSession, path: str) -> DataFrame:
    """Split sales into a clean table and quarantined rows with reasons; returns the quarantine."""
    folder = run_folder(spark, "sales-quarantine")
    return quality.quarantine_invalid_sales(load_tables(spark, path), f"{folder}/clean", f"{folder}/quarantine")


def quarantine_invalid_claims(spark: SparkSession, path: str) -> DataFrame:
    """Set aside claims naming no sale or exceeding widths; returns the quarantine."""
    folder = run_folder(spark, "claims-quarantine")
    return quality.quarantine_invalid_claims(load_tables(spark, path), f"{folder}/clean", f"{folder}/quarantine")


def upsert_claims(spark: SparkSession, path: str) -> DataFrame:
    """Merge all claim records into a new stored claims table; returns its current state."""
    return quality.upsert_claims(spark, load_tables(spark, path).warranty, run_folder(spark, "claims"))


def append_flag_log(spark: SparkSession, path: str) -> DataFrame:
    """Flag the claims and store the flags as batch 0 of a new fraud log; returns the log."""
    flags = monitoring.flag_claims(load_tables(spark, path))
    return monitoring.append_flag_log(flags, run_folder(spark, "fraud-log"), batch_id=0)


def ingest_sales_stream(spark: SparkSession, path: str) -> DataFrame:
    """Stream the sales under ``path`` into a new stored sales table; returns the stored rows."""
    stream = source_tables.read_table_stream(spark, path, "retail_sales")
    return sales_stream.ingest_sales_stream(spark, stream, run_folder(spark, "sales-ingest"))


def flag_claims_stream(spark: SparkSession, path: str) -> DataFrame:
    """Stream the claims under ``path`` through the claim flag streams; returns the flags."""
    stream = source_tables.read_table_stream(spark, path, "warranty")
    t = load_tables(spark, path)
    return claim_stream.flag_claims_stream(spark, stream, t.sales, run_folder(spark, "claim-flags"))


def repair_turnaround(spark: SparkSession, path: str) -> DataFrame:
    """Repair times per store and category, from the repair log under ``path``."""
    return repairs.repair_turnaround(load_tables(spark, path), source_tables.read_repair_log(spark, path))


def reconcile_claim_status(spark: SparkSession, path: str) -> DataFrame:
    """Claims on which the claims feed and the repair log under ``path`` disagree."""
    return repairs.reconcile_claim_status(load_tables(spark, path), source_tables.read_repair_log(spark, path))


def build_repair_history(spark: SparkSession, path: str) -> DataFrame:
    """Store the status history of all repairs under ``path`` in a new table; returns it."""
    folder = run_folder(spark, "repair-history")
    return repairs.build_repair_history(spark, source_tables.read_repair_log(spark, path), f"{folder}/history", f"{folder}/quarantine")


def build_sales_mart(spark: SparkSession, path: str) -> DataFrame:
    """Store every sales line with its details in the shared folder, replacing the earlier mart; returns the stored rows."""
    return summaries.build_sales_mart(load_tables(spark, path), f"{checkpoint_root(spark)}/sales-mart")


def nightly_refresh(spark: SparkSession, path: str) -> DataFrame:
    """The whole workload into a new warehouse folder; rows stored per result table."""
    from shoplens.plans.nightly import nightly_refresh as refresh

    return refresh(spark, path, run_folder(spark, "nightly"))
