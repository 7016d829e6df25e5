"""Plan invariants: no nested-loop or Cartesian joins and no Python evaluation in any batch query."""

import pytest

from shoplake.plans import logs, warehouse

FORBIDDEN = ["BroadcastNestedLoopJoin", "CartesianProduct", "BatchEvalPython", "ArrowEvalPython"]
QUERIES = [
    
    warehouse.sku_dimension, warehouse.enriched_orders, warehouse.enriched_details,
    warehouse.order_wide_restated, warehouse.wide_rows, warehouse.allocate_order_amount, warehouse.top_products_by_units,
    logs.watch_events, logs.ip_region_lookup, logs.log_reject_summary, logs.extract_log_type,
]


@pytest.mark.parametrize("fn", QUERIES, ids=[f.__name__ for f in QUERIES])
def test_plan_has_no_pairwise_join_or_python(spark, sf_small, fn):
    plan = fn(spark, sf_small)._jdf.queryExecution().executedPlan().toString()
    assert not [name for name in FORBIDDEN if name in plan]
