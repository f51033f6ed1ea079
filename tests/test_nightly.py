"""The nightly refresh."""

from __future__ import annotations

import threading

from conftest import data_path
from shoplens.plans import nightly


def test_analyses_run_at_the_same_time(spark, tmp_path, monkeypatch):
    """Two analyses that wait for each other both end."""
    both = threading.Barrier(2, timeout=120)

    def first(t):
        both.wait()
        return t.stores

    def second(t):
        both.wait()
        return t.category

    monkeypatch.setattr(nightly, "AUDITS", [])
    monkeypatch.setattr(nightly, "ANALYSES", [first, second])
    stored = {r["table_name"]: r["n_rows"] for r in nightly.nightly_refresh(spark, data_path("sf0.001"), str(tmp_path)).collect()}
    assert set(stored) == {"quarantine/sales", "quarantine/claims", "fraud_log", "results/first", "results/second"}
    assert stored["results/second"] == spark.read.parquet(data_path("sf0.001/category.parquet")).count()
