"""Declared schemas of the five retail tables and how to read them.

Every table is read with an explicit flat schema; nothing is inferred.  The
bundle ``Tables`` carries the five DataFrames through the analyses, so a job
reads its inputs once and Catalyst prunes the columns each analysis needs.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

CATEGORY = T.StructType(
    [
        T.StructField("category_id", T.StringType()),
        T.StructField("category_name", T.StringType()),
    ]
)
PRODUCTS = T.StructType(
    [
        T.StructField("product_id", T.StringType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("category_id", T.StringType()),
        T.StructField("launch_date", T.DateType()),
        T.StructField("price", T.DoubleType()),
    ]
)
STORES = T.StructType(
    [
        T.StructField("store_id", T.StringType()),
        T.StructField("store_name", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("country", T.StringType()),
    ]
)
SALES = T.StructType(
    [
        T.StructField("sale_id", T.StringType()),
        T.StructField("sale_date", T.DateType()),
        T.StructField("store_id", T.StringType()),
        T.StructField("product_id", T.StringType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("basket_id", T.LongType()),
    ]
)
WARRANTY = T.StructType(
    [
        T.StructField("claim_id", T.StringType()),
        T.StructField("claim_date", T.DateType()),
        T.StructField("sale_id", T.StringType()),
        T.StructField("repair_status", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)

# History of repair statuses, delivered beside the five tables.
REPAIR_LOG = T.StructType(
    [
        T.StructField("change_id", T.LongType()),
        T.StructField("claim_id", T.StringType()),
        T.StructField("changed_at", T.TimestampType()),
        T.StructField("repair_status", T.StringType()),
    ]
)

# Stored table name -> declared schema.  ``retail_sales`` is the sales fact.
SCHEMAS: dict[str, T.StructType] = {
    "category": CATEGORY,
    "products": PRODUCTS,
    "stores": STORES,
    "retail_sales": SALES,
    "warranty": WARRANTY,
}

# Declared primary keys, one per table.
PRIMARY_KEYS: dict[str, str] = {
    "category": "category_id",
    "products": "product_id",
    "stores": "store_id",
    "retail_sales": "sale_id",
    "warranty": "claim_id",
}

# Declared foreign keys: constraint name -> (child table, child column, parent table, parent column).
FOREIGN_KEYS: dict[str, tuple[str, str, str, str]] = {
    "fk_category": ("products", "category_id", "category", "category_id"),
    "fk_store": ("retail_sales", "store_id", "stores", "store_id"),
    "fk_product": ("retail_sales", "product_id", "products", "product_id"),
    "fk_orders": ("warranty", "sale_id", "retail_sales", "sale_id"),
}

# Declared text widths (VARCHAR(n)) of the source schema, as (table, column, width).
DECLARED_WIDTHS: list[tuple[str, str, int]] = [
    ("category", "category_id", 10),
    ("category", "category_name", 20),
    ("products", "product_id", 10),
    ("products", "product_name", 35),
    ("products", "category_id", 10),
    ("stores", "store_id", 5),
    ("stores", "store_name", 30),
    ("stores", "city", 25),
    ("stores", "country", 25),
    ("retail_sales", "sale_id", 15),
    ("retail_sales", "store_id", 10),
    ("retail_sales", "product_id", 10),
    ("warranty", "claim_id", 10),
    ("warranty", "sale_id", 15),
    ("warranty", "repair_status", 15),
]

SALES_COLUMNS = [f.name for f in SALES.fields]
WARRANTY_COLUMNS = [f.name for f in WARRANTY.fields]


@dataclass(frozen=True)
class Tables:
    """The five retail tables as DataFrames."""

    category: DataFrame
    products: DataFrame
    stores: DataFrame
    sales: DataFrame
    warranty: DataFrame

    def by_name(self, name: str) -> DataFrame:
        """The table stored as ``name``; any other name is a KeyError."""
        return {
            "category": self.category,
            "products": self.products,
            "stores": self.stores,
            "retail_sales": self.sales,
            "warranty": self.warranty,
        }[name]


class SchemaMismatch(ValueError):
    """A stored table lacks a declared column or holds it with another type."""


def table_path(path: str, name: str, fmt: str = "parquet") -> str:
    """Location of one table under ``path``: ``<path>/<name>.<fmt>``."""
    return f"{path.rstrip('/')}/{name}.{fmt}"


def check_schema(spark: SparkSession, location: str, name: str, fmt: str = "parquet") -> None:
    """Fail unless the stored table has every declared column with its declared type.

    Reading with a declared schema alone would silently load nulls for a missing
    column, so the stored schema (file footers only, no data) is compared first.
    """
    if fmt != "parquet":
        return
    stored = {f.name: f.dataType for f in spark.read.parquet(location).schema.fields}
    for field in SCHEMAS[name].fields:
        if field.name not in stored:
            raise SchemaMismatch(f"{name}: missing column {field.name}")
        got = stored[field.name]
        want = field.dataType
        same = type(got) is type(want) or (
            isinstance(want, T.TimestampType) and isinstance(got, T.TimestampNTZType)
        )
        if not same:
            raise SchemaMismatch(f"{name}.{field.name}: stored as {got.simpleString()}, declared {want.simpleString()}")


def read_table(
    spark: SparkSession, path: str, name: str, fmt: str = "parquet", validate: bool = False
) -> DataFrame:
    """Read one of the five tables with its declared schema."""
    location = table_path(path, name, fmt)
    if validate:
        check_schema(spark, location, name, fmt)
    reader = spark.read.schema(SCHEMAS[name])
    if fmt == "csv":
        return reader.option("header", "true").csv(location)
    return reader.format(fmt).load(location)


def load_tables(spark: SparkSession, path: str, fmt: str = "parquet", validate: bool = False) -> Tables:
    """Read the five tables stored under ``path`` with their declared schemas."""
    return Tables(
        category=read_table(spark, path, "category", fmt, validate),
        products=read_table(spark, path, "products", fmt, validate),
        stores=read_table(spark, path, "stores", fmt, validate),
        sales=read_table(spark, path, "retail_sales", fmt, validate),
        warranty=read_table(spark, path, "warranty", fmt, validate),
    )


def read_table_stream(spark: SparkSession, path: str, name: str) -> DataFrame:
    """One of the five tables as a stream, stored as a single file or as a folder of files."""
    # A stream takes a single file only where its location is a pattern; the braces make it one.
    return spark.readStream.schema(SCHEMAS[name]).parquet(f"{path.rstrip('/')}/{{{name}.parquet}}")


def read_repair_log(spark: SparkSession, path: str) -> DataFrame:
    """The repair-status history stored under ``path``."""
    return spark.read.schema(REPAIR_LOG).parquet(table_path(path, "repair_log"))


def scan_table(t: Tables, name: str) -> DataFrame:
    """Every row and column of one table as stored."""
    return t.by_name(name)


CLAIMS_PER_CATEGORY_AND_COUNTRY = """
SELECT category_name, country, COUNT(*) AS total_claims
FROM warranty JOIN retail_sales USING (sale_id) JOIN products USING (product_id)
JOIN category USING (category_id) JOIN stores USING (store_id)
GROUP BY category_name, country
"""


def run_sql(t: Tables, statement: str = CLAIMS_PER_CATEGORY_AND_COUNTRY) -> DataFrame:
    """Result of any SQL query that names the five tables; they become temporary views of the session."""
    for name in SCHEMAS:
        t.by_name(name).createOrReplaceTempView(name)
    return t.sales.sparkSession.sql(statement)


def scan_sales(t: Tables) -> DataFrame:
    """Full scan of the sales lines: all six columns, every row, repeats kept."""
    return t.sales.select(*SALES_COLUMNS)


def repair_statuses(t: Tables) -> DataFrame:
    """Distinct repair status values, compared exactly; null is one value."""
    return t.warranty.select("repair_status").distinct()


def sales_row_count(t: Tables) -> DataFrame:
    """Number of sales rows, repeats and rows with nulls included."""
    from pyspark.sql import functions as F

    return t.sales.agg(F.count(F.lit(1)).alias("count"))


def sales_for_product(t: Tables, product_id: str = "P-44") -> DataFrame:
    """All sales lines of one product; the equality reaches the Parquet scan."""
    from pyspark.sql import functions as F

    return t.sales.where(F.col("product_id") == F.lit(product_id)).select(*SALES_COLUMNS)


SCAN_SALES_SQL = "SELECT sale_id, sale_date, store_id, product_id, quantity, basket_id FROM retail_sales"
REPAIR_STATUSES_SQL = "SELECT DISTINCT repair_status FROM warranty"
SALES_ROW_COUNT_SQL = 'SELECT COUNT(*) AS "count" FROM retail_sales'
SALES_FOR_PRODUCT_SQL = "SELECT * FROM retail_sales WHERE product_id = 'P-44'"
