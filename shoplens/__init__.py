"""Retail sales and warranty analytics on Spark.

The library reads five raw tables -- ``category``, ``products``, ``stores``,
``retail_sales`` and ``warranty`` -- and computes store and product rankings,
growth and rolling revenue, product lifecycles, price tiers and outliers, claim
risk and lift, data-quality audits, a clustered sales layout and claim
monitoring, all as lazy Spark DataFrames.
"""

from shoplens.sources.tables import Tables, load_tables

__all__ = ["Tables", "load_tables"]
