"""Streaming jobs: fed in file chunks, stopped and resumed, they equal the batch results."""

from __future__ import annotations

import glob
import os
import shutil
import tempfile

from pyspark.sql import Window
from pyspark.sql import functions as F

from conftest import assert_same_rows, rows_of
from shoplens.sources.tables import SALES
from shoplens.streaming.claims import flag_claims_stream
from shoplens.streaming.sales import ingest_sales_stream, read_sales_stream


def write_chunks(spark, df, order_col, n, schema) -> list[str]:
    """Write ``df`` as ``n`` single-file chunks in ``order_col`` order; returns the file paths in order."""
    staging = tempfile.mkdtemp(prefix="chunks-")
    ranked = df.withColumn("_chunk", F.ntile(n).over(Window.orderBy(order_col)))
    files = []
    for i in range(1, n + 1):
        out = os.path.join(staging, f"c{i}")
        ranked.where(F.col("_chunk") == i).drop("_chunk").coalesce(1).write.parquet(out)
        files.append(glob.glob(os.path.join(out, "part-*.parquet"))[0])
    return files


def feed(files, source, start, stop):
    for i, f in enumerate(files[start:stop], start=start):
        target = os.path.join(source, f"chunk-{i:03d}.parquet")
        shutil.copy(f, target)
        os.utime(target, (1_700_000_000 + i, 1_700_000_000 + i))


def test_sales_ingest_drops_rows_that_come_again_in_later_files(spark, tmp_path):
    """Made-up rows with nulls, delivered twice in different files, with a stop between them."""
    rows = spark.createDataFrame([("S1", None, None, "P1", 1, None), ("S2", None, "ST1", None, None, 2)], SALES)
    source = str(tmp_path / "in")
    for _ in range(2):
        rows.coalesce(1).write.mode("append").parquet(source)
        got = ingest_sales_stream(spark, read_sales_stream(spark, source), str(tmp_path / "run"))
        assert_same_rows(rows_of(got), rows_of(rows))
