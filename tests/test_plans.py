"""Physical plans: pruned scans, pushed filters, no shuffle where none is needed,
map-side partial aggregation and no Python evaluation."""

from __future__ import annotations

import pytest

from tabfit.plans import exports, features, parsing, scored
from tabfit.plans.listings import prepare_listings


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_cleaning_is_one_stage(spark, sf001):
    raw = spark.read.parquet(f"{sf001}/listing_scrapes.parquet")
    plan = _plan(prepare_listings(raw))
    assert "Exchange" not in plan
    assert plan.count("FileScan") == 1
    assert "PushedFilters" in plan
    read_schema = plan.split("ReadSchema: ")[1]
    assert "description" not in read_schema and "amenities" not in read_schema
    assert "Exchange" in _plan(prepare_listings(raw, partitions=30))


@pytest.mark.parametrize("query", [
    
    
    parsing.parse_money_query, parsing.price_parse_audit, features.split_sizes_by_city,
    features.outlier_price_share, features.approx_price_quantiles, features.split_leakage_check,
    scored.metrics_by_run, scored.actual_vs_predicted_by_run, exports.header_collisions,
])
def test_no_python_and_partial_aggregation(spark, sf001, query):
    plan = _plan(query(spark, sf001))
    assert "Python" not in plan and "ArrowEval" not in plan
    if "HashAggregate" in plan or "ObjectHashAggregate" in plan or "SortAggregate" in plan:
        assert "partial_" in plan


def test_split_needs_no_shuffle(spark, sf001):
    plan = _plan(features.split_rows_query(spark, sf001))
    assert "Exchange" not in plan and "Sort" not in plan
