"""File ingest with schema drift, compaction, clustering and incremental runs."""

from __future__ import annotations

import os
import tempfile
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from retailflow.operators import layout
from retailflow.plans import sales
from retailflow.sources import tables
from retailflow.streaming.ingest import FileIngest, SchemaChangeError

from conftest import data_dir, multiset


def _customers(spark):
    """Made-up customer changes, with a null region and a blank-padded name."""
    rows = [
        (1, "Ana", "East", datetime(2025, 7, 1), datetime(2025, 7, 2)),
        (2, " Bo ", None, datetime(2025, 7, 3), datetime(2025, 7, 4)),
        (3, "Cy", "west ", datetime(2025, 8, 5), datetime(2025, 8, 6)),
        (1, "Ana", "North", datetime(2025, 8, 7), datetime(2025, 8, 8)),
    ]
    return spark.createDataFrame(rows, tables.schema_of("customer_updates"))


def _land(spark, mode):
    root = tempfile.mkdtemp(prefix=f"ingest-{mode}-")
    rows = _customers(spark)
    first = rows.filter(F.col("ingested_at") < F.lit(datetime(2025, 8, 1)))
    loader = FileIngest(spark, f"{root}/landing", f"{root}/target", f"{root}/state", on_new_columns=mode)
    first.drop("region").write.parquet(f"{root}/landing/d1")
    loader.run()
    rows.filter(F.col("ingested_at") >= F.lit(datetime(2025, 8, 1))).write.parquet(f"{root}/landing/d2")
    return loader, root


def test_add_mode_extends_schema(spark):
    loader, _ = _land(spark, "add")
    loader.run()
    got = loader.read()
    assert got.columns == ["customer_id", "customer_name", "updated_at", "ingested_at", "region"]
    regions = {(r.customer_id, r.updated_at.month): r.region for r in got.collect()}
    assert regions == {(1, 7): None, (2, 7): None, (3, 8): "west ", (1, 8): "North"}
    loader.run()
    assert got.count() == 4


def test_rescue_mode_keeps_unknown_columns_as_json(spark):
    import json

    loader, _ = _land(spark, "rescue")
    loader.run()
    got = {r.customer_id * 100 + r.updated_at.month: r._rescued_data for r in loader.read().collect()}
    assert got[107] is None and got[207] is None
    assert json.loads(got[308]) == {"region": "west "}
    assert json.loads(got[108]) == {"region": "North"}


def test_fail_mode_leaves_target(spark):
    loader, _ = _land(spark, "fail")
    with pytest.raises(SchemaChangeError):
        loader.run()
    got = loader.read()
    assert got.columns == ["customer_id", "customer_name", "updated_at", "ingested_at"]
    assert got.count() == 2


def test_compaction_keeps_rows_and_bounds_files(spark):
    base = data_dir("sf0.01")
    root = tempfile.mkdtemp(prefix="compact-")
    src = tables.read_table(spark, base, "east_sales")
    src.repartition(40).write.parquet(f"{root}/small")
    table = layout.register_files(spark, f"{root}/small", tables.schema_of("east_sales"), root)
    assert len(spark.table(table).inputFiles()) == 40
    out = layout.compact_table(spark, table, f"{root}/compacted", 3)
    assert len(out.inputFiles()) <= 3
    assert multiset(out.collect()) == multiset(src.collect())


def test_clustered_layout_skips_files(spark):
    base = data_dir("sf0.01")
    path = os.path.join(tempfile.mkdtemp(prefix="zorder-"), "t")
    src = tables.read_table(spark, base, "east_sales")
    layout.cluster_table(src, path, ["customer_id", "created_at"], 16)
    ranges = layout.file_ranges(spark, path, "customer_id").collect()
    assert len(ranges) > 1
    cond = F.col("customer_id").between(100000000, 100000300) & (F.col("created_at") < F.lit("2025-07-20").cast("timestamp"))
    got = spark.read.parquet(path).filter(cond)
    assert multiset(got.collect()) == multiset(src.filter(cond).collect())
    import contextlib
    import io

    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        got.explain()
    plan = buf.getvalue()
    assert "PushedFilters" in plan and "customer_id" in plan


def test_incremental_runs_equal_full_run(spark):
    """Any split of arrivals into runs gives the full run's tables."""
    base = data_dir("odd")
    full = sales.SalesPipeline(spark, {n: base for n in sales.SALES_FEEDS + sales.DIMENSION_FEEDS},
                               tempfile.mkdtemp(prefix="full-"))
    full.run()
    root = tempfile.mkdtemp(prefix="inc-")
    landing = f"{root}/landing"
    pipe = sales.SalesPipeline(spark, {n: landing for n in sales.SALES_FEEDS + sales.DIMENSION_FEEDS}, f"{root}/job")
    cut = F.lit(datetime(2025, 8, 10))
    for part in (F.col("ingested_at") < cut, F.col("ingested_at") >= cut):
        for name in sales.SALES_FEEDS + sales.DIMENSION_FEEDS:
            tables.read_table(spark, base, name).filter(part).write.mode("append").parquet(tables.table_path(landing, name))
        pipe.run()
    pipe.run()
    assert multiset(pipe.agg_sales().collect()) == multiset(full.agg_sales().collect())
    assert multiset(pipe.fact_sales.read().collect()) == multiset(full.fact_sales.read().collect())
    assert multiset(pipe.dim_customers.read().collect()) == multiset(full.dim_customers.read().collect())
    assert multiset(pipe.dim_products.read().collect()) == multiset(full.dim_products.read().collect())
    assert pipe.bronze("bronze_sales").count() == full.bronze("bronze_sales").count()


def test_small_loads_read_the_log_of_their_keys_only(spark, tmp_path):
    landing = f"{tmp_path}/landing"
    job = sales.SalesPipeline(spark, {"customer_updates": landing}, f"{tmp_path}/job")

    def land(first, last, day):
        rows = spark.range(first, last).select(
            F.col("id").alias("customer_id"), F.lit("made up").alias("customer_name"), F.lit(f"zone {day}").alias("region"),
            F.lit(f"2025-01-0{day}").cast("timestamp").alias("updated_at"), F.lit(f"2025-01-0{day}").cast("timestamp").alias("ingested_at"),
        )
        rows.coalesce(1).write.mode("append").parquet(tables.table_path(landing, "customer_updates"))
        job.run(["customer_updates"], refresh_gold=False)

    land(0, 500, 1)
    # Files of the log that can't be read from here on, but for one key's.
    part = spark.range(7, 8).select(F.pmod(F.xxhash64("id"), F.lit(job.LOG_PARTS))).first()[0]
    log = [p for p in (tmp_path / "job/bronze_customers").rglob("*.parquet") if p.is_file()]
    spoilt = [p for p in log if f"part={part}" not in p.parts]
    assert len(spoilt) > 50
    for path in spoilt:
        path.write_bytes(b"not a table")
    land(7, 8, 2)
    history = job.dim_customers.read()
    assert history.count() == 501 and history.filter("customer_id = 7").count() == 2


def made_up_sales(spark, first, last, quantity=1):
    stamp = F.lit("2025-01-01").cast("timestamp")
    return spark.range(first, last).select(
        F.col("id").alias("sales_id"), (F.col("id") % 5).alias("customer_id"), (F.col("id") % 3).alias("product_id"),
        F.lit(quantity).alias("quantity"), F.lit(2).cast("decimal(10,2)").alias("price_per_unit"),
        stamp.alias("created_at"), stamp.alias("ingested_at"),
    ).coalesce(1)


def test_new_batches_are_found_without_reading_them_all(spark, tmp_path):
    landing = f"{tmp_path}/landing"
    for first in (0, 100, 200):
        made_up_sales(spark, first, first + 100).write.mode("append").parquet(tables.table_path(landing, "east_sales"))
    job = sales.SalesPipeline(spark, {"east_sales": landing}, f"{tmp_path}/job", max_files_per_batch=1, bronze_only=True)
    job.run(["east_sales"], refresh_gold=False)
    for batch in (1, 2):
        for path in (tmp_path / f"job/bronze_sales/flow=east_sales/batch={batch}").glob("*.parquet"):
            path.write_bytes(b"not a table")
    assert job._unmerged("bronze_sales", ["east_sales"], {})[1] == {"east_sales": 2}
    assert job._unmerged("bronze_sales", ["east_sales", "west_sales"], {"east_sales": 2}) is None


def test_batches_without_passing_rows_change_no_table(spark, tmp_path):
    landing = f"{tmp_path}/landing"
    job = sales.SalesPipeline(spark, {"east_sales": landing}, f"{tmp_path}/job")
    for first, quantity in ((0, 0), (100, 1), (200, 0)):
        made_up_sales(spark, first, first + 10, quantity).write.mode("append").parquet(tables.table_path(landing, "east_sales"))
        job.run(["east_sales"], refresh_gold=False)
        assert job.fact_sales.latest_version() == (0 if first else None)
    assert job.fact_sales.read().count() == 10 and job.quarantine().count() == 20


def test_gold_refreshes_after_an_interrupted_run(spark):
    """A run stopped after merging but before the gold refresh is completed by the next run."""
    base = data_dir("odd")
    full = sales.SalesPipeline(spark, {n: base for n in sales.SALES_FEEDS + sales.DIMENSION_FEEDS},
                               tempfile.mkdtemp(prefix="full2-"))
    full.run()
    root = tempfile.mkdtemp(prefix="resume-")
    landing = f"{root}/landing"
    sources = {n: landing for n in sales.SALES_FEEDS + sales.DIMENSION_FEEDS}
    cut = F.lit(datetime(2025, 9, 1))
    first = sales.SalesPipeline(spark, sources, f"{root}/job")
    for part, refresh in ((F.col("ingested_at") < cut, True), (F.col("ingested_at") >= cut, False)):
        for name in sales.SALES_FEEDS + sales.DIMENSION_FEEDS:
            tables.read_table(spark, base, name).filter(part).write.mode("append").parquet(tables.table_path(landing, name))
        first.run(refresh_gold=refresh)
    stale = multiset(first.agg_sales().collect())
    resumed = sales.SalesPipeline(spark, sources, f"{root}/job")
    resumed.run()
    assert multiset(resumed.agg_sales().collect()) == multiset(full.agg_sales().collect())
    assert stale != multiset(full.agg_sales().collect())
