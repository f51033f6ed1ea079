"""Load arriving sales files into the stored sales table, once each.

The sales files are read as a stream with the declared schema.  Of each micro-batch, the distinct rows
that no earlier micro-batch stored are added to the table, as a folder of their own (``epoch=<n>``) with
a folder per sale year.  So a redelivered identical row is dropped however late it comes, while rows
differing in any column are all kept, and the memory needed does not grow with the table.  A folder
appears as a whole, and a micro-batch that is replayed after a stop finds it and adds nothing.  Every
micro-batch after the first reads the stored table once, so the trigger interval should grow with it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from shoplens.sources.store import path_exists, publish_once
from shoplens.sources.tables import SALES, SALES_COLUMNS


def read_sales_stream(
    spark: SparkSession, source: str, file_glob: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Sales files under ``source`` as a stream with the declared schema."""
    reader = spark.readStream.schema(SALES)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def start_sales_ingest(sales_stream: DataFrame, table: str, checkpoint: str, trigger: dict) -> StreamingQuery:
    """Append each distinct sales row once to ``table``, partitioned by micro-batch and sale year."""

    def append(batch: DataFrame, epoch: int) -> None:
        new = batch.select(*SALES_COLUMNS).distinct()
        if path_exists(batch.sparkSession, table):
            stored = _read_stored(batch.sparkSession, table).where(F.col("epoch") < epoch)
            same = reduce(Column.__and__, [new[c].eqNullSafe(stored[c]) for c in SALES_COLUMNS])
            new = new.join(stored, same, "left_anti")
        publish_once(new.withColumn("sale_year", F.year("sale_date")), table, f"epoch={epoch}", ("sale_year",))

    return (
        sales_stream.writeStream.foreachBatch(append)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger)
        .start()
    )


def _read_stored(spark: SparkSession, table: str) -> DataFrame:
    return spark.read.schema(T.StructType([*SALES.fields, T.StructField("epoch", T.LongType())])).parquet(table)


def read_ingested_sales(spark: SparkSession, table: str) -> DataFrame:
    """The stored sales table with the six sales columns (empty before the first rows)."""
    if not path_exists(spark, table):
        return spark.createDataFrame([], SALES)
    return _read_stored(spark, table).select(*SALES_COLUMNS)


def ingest_sales_stream(spark: SparkSession, sales_stream: DataFrame, folder: str) -> DataFrame:
    """Consume every available sales file into ``folder``/sales and return the stored rows.

    Running again on the same folder resumes from the checkpoint.
    """
    base = folder.rstrip("/")
    query = start_sales_ingest(sales_stream, f"{base}/sales", f"{base}/checkpoints/sales", {"availableNow": True})
    query.awaitTermination()
    return read_ingested_sales(spark, f"{base}/sales")
