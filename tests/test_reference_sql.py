"""Every job that has reference SQL returns the same rows as DuckDB over the
same tables, on the sf0.01 tables and on the copy with odd rows."""

import pytest

from lakeledger.plans import bi, lake, orders, quality, realtime, streams, warehouse
from lakeledger.plans.common import reference_sql
from tests.conftest import tables
from tests.frames import assert_matches_sql, duck

JOBS = {
    module_job.__name__: module_job
    for module in (bi, lake, orders, quality, realtime, streams, warehouse)
    for module_job in (getattr(module, n) for n in module.__all__)
    if callable(module_job)
}
WITH_SQL = sorted(n for n in JOBS if reference_sql(n) is not None)
# Floating sums whose order of addition differs between engines.
LOOSE = {"daily_store_sales", "product_monthly_performance", "customer_rfm"}
ORDERED = {"store_revenue_1h", "transactions_per_minute", "running_revenue_today", "sales_trends", "warehouse_build"}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", WITH_SQL)
def test_job_matches_reference_sql(spark, name, folder):
    data = tables(folder)
    df = JOBS[name](spark, data)
    assert_matches_sql(
        df, duck(data), reference_sql(name), rel=1e-9 if name not in LOOSE else 1e-7, ordered=name in ORDERED
    )
