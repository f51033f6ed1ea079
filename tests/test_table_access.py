"""Access to the five tables by name and by SQL."""

from __future__ import annotations

import pytest
from conftest import assert_same_rows, data_path, duck, rows_of

from shoplens.plans import jobs
from shoplens.sources.tables import CLAIMS_PER_CATEGORY_AND_COUNTRY, SCHEMAS


def test_scan_returns_every_row_of_each_table(spark, table_set):
    for name in SCHEMAS:
        got = jobs.scan_table(spark, data_path(table_set), name)
        assert_same_rows(rows_of(got), duck(table_set).execute(f"SELECT * FROM {name}").fetchall())
    for other in ("claims", "sales", ""):
        with pytest.raises(KeyError):
            jobs.scan_table(spark, data_path(table_set), other)


def test_sql_names_all_tables(spark, table_set):
    got = rows_of(jobs.run_sql(spark, data_path(table_set)))
    assert_same_rows(got, duck(table_set).execute(CLAIMS_PER_CATEGORY_AND_COUNTRY).fetchall())
    assert jobs.run_sql(spark, data_path(table_set), "SELECT 1 AS one").first().one == 1
