"""Audits, quarantines, claim state and claim flags: SQL agreement and their laws."""

from __future__ import annotations

import glob
import os
import tempfile
from dataclasses import replace

import pytest

from conftest import  rows_of


def test_claimed_lines_keep_every_line_of_claimed_sales(spark):
    """Made-up rows: repeated lines stay, a sale with two claims counts once, others and null ids go."""
    from shoplens.functions.facts import claimed_lines

    sales = spark.createDataFrame([("S1", 1), ("S1", 1), ("S1", 2), ("S2", 3), (None, 4)], "sale_id string, line int")
    claims = spark.createDataFrame([("S1",), ("S1",), ("S9",), (None,)], "sale_id string")
    lines = claimed_lines(sales, claims)
    assert sorted(rows_of(lines)) == [("S1", 1), ("S1", 1), ("S1", 2)]
