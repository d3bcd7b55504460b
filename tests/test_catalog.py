"""Product catalog jobs against their reference SQL."""

from __future__ import annotations

import pytest

from retailflow.plans import catalog as c
from retailflow.plans import catalog_sql as q

from conftest import assert_matches_sql, data_dir

CASES = [
    (c.catalog_upsert_latest, q.CATALOG_UPSERT_LATEST_SQL),
    (c.catalog_scd2_dated, q.CATALOG_SCD2_DATED_SQL),
    (c.catalog_clean_chain, q.CATALOG_CLEAN_CHAIN_SQL),
    (c.customer_snapshot_history, q.CUSTOMER_SNAPSHOT_HISTORY_SQL),
    (c.catalog_deep_clone, q.PRODUCT_CHANGES_SQL),
    (c.catalog_pinned_clone, q.PRODUCT_CHANGES_BEFORE_AUGUST_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[x[0].__name__ for x in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_catalog_matches_sql(spark, job, sql, scale):
    assert_matches_sql(job(spark, data_dir(scale)), sql, data_dir(scale))
