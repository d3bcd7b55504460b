"""Web order analytics and table lifecycle jobs against reference SQL."""

from __future__ import annotations

import pytest

from retailflow.plans import order_tables as t
from retailflow.plans import orders as o
from retailflow.plans import orders_sql as q

from conftest import assert_matches_sql, data_dir, duck_rows

CASES = [
    (o.monthly_category_orders, q.MONTHLY_CATEGORY_ORDERS_SQL),
    (o.home_decor_monthly, q.HOME_DECOR_MONTHLY_SQL),
    (o.payment_flag, q.PAYMENT_FLAG_SQL),
    (o.distinct_payment_methods, q.DISTINCT_PAYMENT_METHODS_SQL),
    (o.price_rank_windows, q.PRICE_RANK_WINDOWS_SQL),
    (o.price_running_total, q.PRICE_RUNNING_TOTAL_SQL),
    (o.order_date_fields, q.ORDER_DATE_FIELDS_SQL),
    (o.order_status_labels, q.ORDER_STATUS_LABELS_SQL),
    (o.recategorize_fashion, q.RECATEGORIZE_FASHION_SQL),
    (o.orders_in_category, q.ORDERS_IN_CATEGORY_SQL),
    (o.discounted_price, q.DISCOUNTED_PRICE_SQL),
    (o.masked_orders, q.MASKED_ORDERS_SQL),
    (o.row_filtered_orders, q.ROW_FILTERED_ORDERS_SQL),
    (t.orders_table_drop, q.WEB_ORDERS_SQL),
    (t.orders_table_describe, q.ORDERS_TABLE_DESCRIBE_SQL),
    (t.delivered_orders_view, q.DELIVERED_ORDERS_VIEW_SQL),
    (t.orders_partitioned_export, q.ORDERS_PARTITIONED_EXPORT_SQL),
    (t.orders_csv_round_trip, q.WEB_ORDERS_SQL),
    (t.orders_save_modes, q.ORDERS_SAVE_MODES_SQL),
    (t.orders_upsert_drops, q.ORDERS_UPSERT_DROPS_SQL),
    (t.orders_version_restore, q.ORDERS_VERSION_RESTORE_SQL),
    (t.orders_version_history, q.ORDERS_VERSION_HISTORY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_orders_match_sql(spark, job, sql, scale):
    assert_matches_sql(job(spark, data_dir(scale)), sql, data_dir(scale))


def test_global_ranks_with_many_chunks(spark):
    """Ties spanning chunk borders: 64 chunks over a few thousand rows."""
    from pyspark.sql import functions as F

    from retailflow.operators import windows

    base = data_dir("sf0.01")
    df = o.web_orders(spark, base).select("order_id", "batch_no", "price_per_unit")
    # made-up coarse prices so that ties cross chunk borders
    df = df.withColumn("price_per_unit", F.round(F.col("price_per_unit") / 20, 0).cast("decimal(10,2)"))
    ranked = windows.global_ranks(df, o.price_order(), F.col("price_per_unit").desc_nulls_last(), "price_per_unit", n_chunks=64)
    running = windows.running_sum(df, "price_per_unit", o.price_order(), running_col="cum", total_col="tot", n_chunks=64)
    got = {(r.order_id, r.batch_no): (r.rank, r.dense_rank) for r in ranked.collect()}
    _, rows = duck_rows(
        "SELECT order_id, batch_no, rank() OVER w, dense_rank() OVER w FROM "
        "(SELECT order_id, batch_no, CAST(round(price_per_unit / 20, 0) AS DECIMAL(10,2)) AS p FROM web_orders) "
        "WINDOW w AS (ORDER BY p DESC NULLS LAST)", base)
    want = {(a, b): (c, d) for a, b, c, d in rows}
    assert got == want
    positions = sorted(r.rn for r in ranked.collect())
    assert positions == list(range(1, len(positions) + 1))
    cums = running.orderBy(*o.price_order()).collect()
    total = sum(r.price_per_unit or 0 for r in cums)
    acc = 0
    for r in cums:
        acc += r.price_per_unit or 0
        assert r.tot == total
        assert (r.cum or 0) == acc


def test_version_history_counts(spark):
    base = data_dir("sf0.01")
    hist = {r.version: r for r in t.orders_version_history(spark, base).collect()}
    assert [hist[v].operation for v in range(3)] == ["load", "update", "upsert"]
    _, rows = duck_rows("SELECT count(*) FROM web_orders WHERE batch_no = 1", base)
    assert hist[0].num_rows == rows[0][0] and hist[0].rows_added == 0
    _, rows = duck_rows(
        "SELECT count(DISTINCT order_id) FROM web_orders WHERE batch_no = 1 AND product_category = 'Fashion'", base)
    assert hist[1].rows_changed == rows[0][0] and hist[1].rows_added == 0 and hist[1].rows_removed == 0
    assert hist[1].num_rows == hist[0].num_rows


def test_running_total_with_null_prices_across_chunks(spark):
    from pyspark.sql import functions as F

    from retailflow.operators import windows

    base = data_dir("odd")
    df = o.web_orders(spark, base).select("order_id", "batch_no", "price_per_unit")
    # more null prices than fit in one chunk, so some chunks hold only nulls
    df = df.withColumn("price_per_unit", F.when(F.col("order_id") % 4 == 0, None).otherwise(F.col("price_per_unit")))
    out = windows.running_sum(df, "price_per_unit", o.price_order(), running_col="cum", total_col="tot", n_chunks=32)
    rows = out.orderBy(*o.price_order()).collect()
    total = sum(r.price_per_unit or 0 for r in rows)
    acc = 0
    for r in rows:
        acc += r.price_per_unit or 0
        assert r.cum == acc
        assert r.tot == total
    assert rows[-1].price_per_unit is None and rows[-1].cum == total
