"""The layered sales job: bronze -> silver -> gold -> ``agg_sales``.

Two store feeds (``east_sales``, ``west_sales``) and two dimension change
logs (``customer_updates``, ``product_changes``) arrive as append-only files.

* **Bronze** keeps the rows that pass the named rules, unchanged, and counts
  the rows each rule rejects.  The two sales feeds are two append flows into
  one bronze table.
* **Silver / gold** apply change capture: sales and both dimensions as type 1
  (latest state per key), both dimensions also as type 2 history.
* **agg_sales** totals current sales by the customer's current region and
  the product's current category.  A sale joins the *current* version of its
  customer and product, so a customer who moves takes past sales along, and
  sales without both dimension rows drop out.

The same functions serve a one-shot batch computation and the incremental
runner (:class:`SalesPipeline`), which reads each source as a checkpointed
file stream and merges every micro-batch into versioned tables.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import cdc, quality
from ..operators.snapshots import ChangeTable, SnapshotTable
from ..sources import tables

SALES_TIE_BREAK = ["customer_id", "product_id", "quantity", "price_per_unit"]
CUSTOMER_TIE_BREAK = ["customer_name", "region"]
PRODUCT_TIE_BREAK = ["product_name", "category", "price", "is_discontinued"]

FACT_SCHEMA = (
    "sales_id bigint, customer_id bigint, product_id bigint, quantity int, "
    "price_per_unit decimal(10,2), created_at timestamp, total_amt decimal(21,2)"
)

SALES_FEEDS = ("east_sales", "west_sales")

DIMENSION_FEEDS = ("customer_updates", "product_changes")


# ---------------------------------------------------------------- bronze --

def bronze_sales(east: DataFrame, west: DataFrame) -> DataFrame:
    """Rule-passing rows of both store feeds, unchanged, repeats kept."""
    return quality.expect_or_drop(east.unionByName(west), quality.SALES_RULES)


def bronze_customers(updates: DataFrame) -> DataFrame:
    return quality.expect_or_drop(updates, quality.CUSTOMER_RULES)


def bronze_products(changes: DataFrame) -> DataFrame:
    return quality.expect_or_drop(changes, quality.PRODUCT_RULES)


# ------------------------------------------------------- silver transforms --

def sales_changes(bronze: DataFrame) -> DataFrame:
    """Sales ready for change capture: sequenced rows with their line amount."""
    return (
        bronze.filter(F.col("created_at").isNotNull())
        .select(
            "sales_id", "customer_id", "product_id", "quantity", "price_per_unit", "created_at",
            (F.col("price_per_unit") * F.col("quantity")).alias("total_amt"),
        )
    )


def customer_changes(bronze: DataFrame) -> DataFrame:
    """Customer changes with the region label suffixed (null stays null)."""
    return bronze.select(
        "customer_id", "customer_name",
        F.concat(F.col("region"), F.lit(" region")).alias("region"),
        "updated_at",
    )


def product_changes(bronze: DataFrame) -> DataFrame:
    """Product changes with price rounded half away from zero to one place."""
    return bronze.select(
        "product_id", "product_name", "category",
        F.round("price", 1).alias("price"),
        "is_discontinued", "updated_at",
    )


# -------------------------------------------------------- change capture --

def fact_sales(changes: DataFrame) -> DataFrame:
    """Type 1: latest state of each sale."""
    return cdc.scd1(changes, "sales_id", "created_at", SALES_TIE_BREAK)


def silver_customers(changes: DataFrame) -> DataFrame:
    return cdc.scd1(changes, "customer_id", "updated_at", CUSTOMER_TIE_BREAK)


def silver_products(changes: DataFrame) -> DataFrame:
    return cdc.scd1(changes, "product_id", "updated_at", PRODUCT_TIE_BREAK)


def dim_customers(changes: DataFrame) -> DataFrame:
    return cdc.scd2(changes, "customer_id", "updated_at", tie_break=CUSTOMER_TIE_BREAK)


def dim_products(changes: DataFrame) -> DataFrame:
    return cdc.scd2(changes, "product_id", "updated_at", tie_break=PRODUCT_TIE_BREAK)


def newest_history(rows: DataFrame, key: str) -> DataFrame:
    """Of each key's histories, derived by several loads, the one of the newest load."""
    newest = rows.groupBy(key).agg(F.max("version").alias("version"))
    return rows.join(newest, [key, "version"], "left_semi")


# ------------------------------------------------------------------ gold --

def agg_sales(facts: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Total current sales by current customer region and product category.

    ``customers`` and ``products`` hold one current row per key (type 1
    tables, or the open versions of type 2 histories).  Sales are first
    summed per (customer, product): the sum is linear, so this is exact, and
    it collapses a wholesale account's many sales map-side before any join
    shuffles them.  The two joins are equi-joins on the dimension keys; Spark
    broadcasts a dimension only when its measured size is under the
    broadcast threshold (AQE re-checks at run time) and splits skewed join
    partitions otherwise.
    """
    per_pair = facts.groupBy("customer_id", "product_id").agg(F.sum("total_amt").alias("amt"))
    joined = per_pair.join(customers.select("customer_id", "region"), "customer_id").join(
        products.select("product_id", "category"), "product_id"
    )
    return joined.groupBy("region", "category").agg(
        F.sum("amt").cast("decimal(31,2)").alias("total_sales")
    )


# ------------------------------------------------------ batch composition --

def read_sources(spark: SparkSession, base: str) -> dict[str, DataFrame]:
    return {name: tables.read_table(spark, base, name) for name in SALES_FEEDS + DIMENSION_FEEDS}


def current_facts(spark: SparkSession, base: str) -> DataFrame:
    """``fact_sales`` computed in one batch plan from the two store feeds."""
    src = read_sources(spark, base)
    return fact_sales(sales_changes(bronze_sales(src["east_sales"], src["west_sales"])))


def current_customers(spark: SparkSession, base: str) -> DataFrame:
    return silver_customers(customer_changes(bronze_customers(tables.read_table(spark, base, "customer_updates"))))


def current_products(spark: SparkSession, base: str) -> DataFrame:
    return silver_products(product_changes(bronze_products(tables.read_table(spark, base, "product_changes"))))


def gold_totals_batch(spark: SparkSession, base: str) -> DataFrame:
    """``agg_sales`` as one batch plan, with no intermediate tables."""
    return agg_sales(current_facts(spark, base), current_customers(spark, base), current_products(spark, base))


# ------------------------------------------------------ incremental runner --

class SalesPipeline:
    """Incremental runner of the layered sales job.

    ``sources`` maps each feed name to the folder holding ``<name>.parquet``
    (a file or a folder of part files).  ``root`` is a shared folder that
    holds every table, checkpoint and counter of the job.  Each call of
    :meth:`run` reads only files new since the last run (one checkpoint per
    flow), merges them into the silver and gold tables and recomputes
    ``agg_sales`` in full.  A retried micro-batch rewrites its own bronze
    folder, so bronze never holds a batch twice.
    """

    def __init__(
        self, spark: SparkSession, sources: dict[str, str], root: str, max_files_per_batch: int | None = 1000,
        bronze_only: bool = False,
    ):
        self.spark = spark
        self.bronze_only = bronze_only
        self.sources = sources
        self.root = root.rstrip("/")
        self.max_files = max_files_per_batch
        self.fact_sales = self._table("fact_sales", fact_sales, loads_settled=True)
        self.silver_customers = self._table("silver_customers", silver_customers, loads_settled=True)
        self.silver_products = self._table("silver_products", silver_products, loads_settled=True)
        self.dim_customers = self._table("dim_customers", lambda rows: newest_history(rows, "customer_id"))
        self.dim_products = self._table("dim_products", lambda rows: newest_history(rows, "product_id"))
        self.gold = SnapshotTable(spark, f"{self.root}/agg_sales")

    def _table(self, name: str, settle: Callable[[DataFrame], DataFrame], loads_settled: bool = False) -> ChangeTable:
        return ChangeTable(self.spark, f"{self.root}/{name}", settle, loads_settled=loads_settled)

    # folders
    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    # bronze tables and their quarantines, each in flow=<f>/batch=<n> folders
    DATASET_SCHEMAS = {
        "bronze_sales": tables.SCHEMAS["east_sales"],
        "bronze_customers": tables.SCHEMAS["customer_updates"],
        "bronze_products": tables.SCHEMAS["product_changes"],
    }
    DATASET_RULES = {
        "bronze_sales": quality.SALES_RULES,
        "bronze_customers": quality.CUSTOMER_RULES,
        "bronze_products": quality.PRODUCT_RULES,
    }

    # The dimension logs lie in a further level of folders, by a hash of their
    # key, so that a load reads the log of the keys it touches and little else.
    LOG_KEYS = {"bronze_customers": "customer_id", "bronze_products": "product_id"}
    LOG_PARTS = 64

    def _stored(self, table: str, columns: str) -> DataFrame:
        """A bronze table or quarantine with the folders of each row; empty before its first row."""
        schema = f"{columns}, flow string, batch int" + (", part int" if table in self.LOG_KEYS else "")
        if not tables.path_exists(self.spark, self.path(table)):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(self.path(table))

    def bronze(self, name: str) -> DataFrame:
        """All rule-passing rows appended so far to ``bronze_sales|customers|products``."""
        return self._stored(name, self.DATASET_SCHEMAS[name]).drop("flow", "batch", "part")

    def quarantine(self, name: str = "bronze_sales") -> DataFrame:
        """Rows that failed a rule, with the names of every rule they failed."""
        columns = self.DATASET_SCHEMAS[name] + ", failed_rules array<string>"
        return self._stored(f"{name}_quarantine", columns).drop("flow", "batch")

    def rule_counts(self) -> DataFrame:
        """Rows rejected per (table, rule), summed over all flows and batches."""
        return self.expectation_report().select("dataset", "rule", "failed")

    def expectation_report(self) -> DataFrame:
        """Per bronze table and rule: rows checked and rows failed, over all runs.

        Counted from the stored rows: a row is checked once, whether it went
        to the bronze table or to its quarantine.
        """
        parts = []
        for dataset, rules in self.DATASET_RULES.items():
            if not tables.path_exists(self.spark, self.path(dataset)):
                continue
            passed = self.bronze(dataset).select(F.lit(None).cast("array<string>").alias("failed_rules"))
            stats = passed.unionByName(self.quarantine(dataset).select("failed_rules")).agg(
                F.count(F.lit(1)).alias("checked"),
                *[F.count_if(F.array_contains(F.col("failed_rules"), rule)).alias(rule) for rule in rules],
            )
            parts.append(
                stats.unpivot("checked", list(rules), "rule", "failed").select(
                    F.lit(dataset).alias("dataset"), "rule",
                    F.col("checked").cast("bigint").alias("checked"), F.col("failed").cast("bigint").alias("failed"),
                )
            )
        if not parts:
            return self.spark.createDataFrame([], "dataset string, rule string, checked bigint, failed bigint")
        return reduce(DataFrame.unionByName, parts)

    # one micro-batch of one flow
    def _write_bronze(self, batch: DataFrame, batch_id: int, flow: str, dataset: str, rules: dict) -> None:
        """Passing rows go to the bronze table, the others with their failed rules to its quarantine."""
        kept, failing = quality.quarantine(batch, rules)
        folders = []
        if dataset in self.LOG_KEYS:
            # Rebalancing gives each folder few files and splits those of heavy keys.
            part = F.pmod(F.xxhash64(self.LOG_KEYS[dataset]), F.lit(self.LOG_PARTS)).cast("int")
            kept, folders = kept.withColumn("part", part).hint("rebalance", "part"), ["part"]
        kept.write.mode("overwrite").partitionBy(*folders).parquet(f"{self.path(dataset)}/flow={flow}/batch={batch_id}")
        failing.write.mode("overwrite").parquet(f"{self.path(dataset)}_quarantine/flow={flow}/batch={batch_id}")

    # bookkeeping: the last bronze batch of each flow already merged
    def _marks(self) -> dict[str, int]:
        """Per flow, the greatest bronze batch merged so far (marks only grow)."""
        if not tables.path_exists(self.spark, self.path("_merged")):
            return {}
        marks = self.spark.read.parquet(self.path("_merged")).groupBy("flow").agg(F.max("batch").alias("b"))
        return {r["flow"]: r["b"] for r in marks.collect()}

    def _save_marks(self, marks: dict[str, int]) -> None:
        if not marks:
            return
        rows = F.array(*[F.struct(F.lit(f).alias("flow"), F.lit(b).cast("int").alias("batch")) for f, b in sorted(marks.items())])
        self.spark.range(1).select(F.inline(rows)).write.mode("append").parquet(self.path("_merged"))

    def _unmerged(self, dataset: str, flows: list[str], marks: dict[str, int]) -> tuple[DataFrame, dict[str, int]] | None:
        """Bronze rows of ``flows`` in batches after each flow's mark, and the new marks.

        Batches are found by the names of their folders, not by reading their rows.
        """
        latest = {}
        for flow in flows:
            folders = tables.subfolders(self.spark, f"{self.path(dataset)}/flow={flow}")
            batch = max((int(name.removeprefix("batch=")) for name in folders), default=-1)
            if batch > marks.get(flow, -1):
                latest[flow] = batch
        if not latest:
            return None
        new = [(F.col("flow") == flow) & (F.col("batch") > marks.get(flow, -1)) for flow in latest]
        fresh = self._stored(dataset, self.DATASET_SCHEMAS[dataset]).filter(reduce(Column.__or__, new))
        return (fresh.drop("flow", "batch"), latest) if fresh.select("batch").take(1) else None

    def _merge_sales(self, kept: DataFrame) -> None:
        self.fact_sales.change(fact_sales(sales_changes(kept)))

    def _merge_dimension(self, flow: str, kept: DataFrame) -> None:
        if flow == "customer_updates":
            dataset, key = "bronze_customers", "customer_id"
            to_changes, to_scd1, to_scd2 = customer_changes, silver_customers, dim_customers
            silver, dim = self.silver_customers, self.dim_customers
        else:
            dataset, key = "bronze_products", "product_id"
            to_changes, to_scd1, to_scd2 = product_changes, silver_products, dim_products
            silver, dim = self.silver_products, self.dim_products
        changes = to_changes(kept)
        silver.change(to_scd1(changes))
        log = to_changes(self.bronze(dataset))
        if dim.exists():
            # A late change can split any interval of its key, so the history of
            # the keys changed now is derived anew from the log; others stay.
            parts = [r["part"] for r in kept.select("part").distinct().collect()]
            log = to_changes(self._stored(dataset, self.DATASET_SCHEMAS[dataset]).filter(F.col("part").isin(parts)))
            log = log.join(changes.select(key).distinct(), key, "left_semi")
        dim.change(to_scd2(log))

    def _merge_new(self, flows: list[str]) -> None:
        """Merge unmerged bronze batches; sales, customers and products in parallel.

        The three merges touch disjoint tables, so they run as concurrent
        Spark jobs; the marks move only after all of them committed.
        """
        from concurrent.futures import ThreadPoolExecutor

        marks = self._marks()
        work = []
        sales_flows = [f for f in flows if f in SALES_FEEDS]
        if sales_flows:
            work.append(("bronze_sales", sales_flows, self._merge_sales))
        for flow, dataset in (("customer_updates", "bronze_customers"), ("product_changes", "bronze_products")):
            if flow in flows:
                work.append((dataset, [flow], lambda kept, flow=flow: self._merge_dimension(flow, kept)))

        def merge_one(item):
            dataset, fl, merge_fn = item
            found = self._unmerged(dataset, fl, marks)
            if found is None:
                return {}
            merge_fn(found[0])
            return found[1]

        with ThreadPoolExecutor(max_workers=max(1, len(work))) as pool:
            done = list(pool.map(merge_one, work))
        for moved in done:
            marks.update(moved)
        self._save_marks(marks)

    def _start_flow(self, flow: str):
        dataset = {
            "east_sales": "bronze_sales",
            "west_sales": "bronze_sales",
            "customer_updates": "bronze_customers",
            "product_changes": "bronze_products",
        }[flow]
        rules = self.DATASET_RULES[dataset]

        def handle(batch: DataFrame, batch_id: int) -> None:
            self._write_bronze(batch, batch_id, flow, dataset, rules)

        stream = tables.read_table_stream(self.spark, self.sources[flow], flow, self.max_files)
        return (
            stream.writeStream.foreachBatch(handle)
            .option("checkpointLocation", self.path(f"_checkpoints/{flow}"))
            .trigger(availableNow=True)
            .start()
        )

    def run(self, flows: Iterable[str] = SALES_FEEDS + DIMENSION_FEEDS, refresh_gold: bool = True) -> None:
        """Append new files to bronze (flows run concurrently), merge them, refresh gold.

        ``agg_sales`` is recomputed in full whenever the tables it reads have
        changed since its last computation (so also after a crash between a
        merge and the refresh).

        Every flow is its own checkpointed stream.  The merge step reads the
        bronze batches written after each flow's mark and moves the mark
        only after the merged tables are committed; re-merging rows after a
        crash between the two steps changes nothing.
        """
        flows = list(flows)
        running = [self._start_flow(flow) for flow in flows]
        errors = []
        for query in running:
            query.awaitTermination()
            if query.exception() is not None:
                errors.append(query.exception())
        if errors:
            raise errors[0]
        if not self.bronze_only:
            self._merge_new(flows)
        if refresh_gold and self._gold_stale():
            self.refresh_agg_sales()

    def _gold_inputs(self) -> str:
        """The versions of the tables ``agg_sales`` is computed from."""
        return " ".join(
            f"{t.root.rsplit('/', 1)[-1]}={t.latest_version()}"
            for t in (self.fact_sales, self.dim_customers, self.dim_products)
        )

    def _gold_stale(self) -> bool:
        """True unless the newest ``agg_sales`` was computed from the current inputs."""
        if not self.gold.exists():
            return True
        row = self.gold.log().filter(F.col("version") == self.gold.latest_version()).select("operation").first()
        return row is None or row["operation"] != f"refresh {self._gold_inputs()}"

    def refresh_agg_sales(self) -> None:
        """Recompute ``agg_sales`` in full from current rows, stored as its next version."""
        def current(table: SnapshotTable, empty_schema: str) -> DataFrame:
            if table.exists():
                return table.read()
            return self.spark.createDataFrame([], empty_schema)

        facts = current(self.fact_sales, FACT_SCHEMA)
        customers = cdc.current_rows(current(self.dim_customers, "customer_id bigint, region string, __END_AT timestamp"))
        products = cdc.current_rows(current(self.dim_products, "product_id bigint, category string, __END_AT timestamp"))
        self.gold.commit(agg_sales(facts, customers, products), f"refresh {self._gold_inputs()}")

    def agg_sales(self) -> DataFrame:
        """The newest full computation of ``agg_sales``."""
        return self.gold.read()


# ------------------------------------------------------------------ jobs --

def run_full(spark: SparkSession, base: str, root: str | None = None) -> SalesPipeline:
    """Run the whole layered job once over the source tables in ``base``."""
    from ..session import configure, work_dir

    configure(spark)
    pipeline = SalesPipeline(spark, {name: base for name in SALES_FEEDS + DIMENSION_FEEDS}, root or work_dir(spark, "sales"))
    pipeline.run()
    return pipeline


def sales_gold_totals(spark: SparkSession, base: str) -> DataFrame:
    """``agg_sales`` after one full run of the layered job (tables materialized)."""
    return run_full(spark, base).agg_sales()


def run_flows(spark: SparkSession, base: str, flows: Iterable[str], bronze_only: bool = False) -> SalesPipeline:
    """Run some flows of the layered job once over ``base`` (no gold refresh)."""
    from ..session import configure, work_dir

    configure(spark)
    pipeline = SalesPipeline(spark, {name: base for name in flows}, work_dir(spark, "sales"), bronze_only=bronze_only)
    pipeline.run(flows, refresh_gold=False)
    return pipeline


def bronze_sales_table(spark: SparkSession, base: str) -> DataFrame:
    """Both store feeds appended as two flows into one validated bronze table."""
    return run_flows(spark, base, SALES_FEEDS, bronze_only=True).bronze("bronze_sales")


def sales_quarantine_table(spark: SparkSession, base: str) -> DataFrame:
    """Rows of both store feeds failing a sales rule, with every failed rule named."""
    return run_flows(spark, base, SALES_FEEDS, bronze_only=True).quarantine()


def bronze_customers_table(spark: SparkSession, base: str) -> DataFrame:
    return run_flows(spark, base, ["customer_updates"], bronze_only=True).bronze("bronze_customers")


def bronze_products_table(spark: SparkSession, base: str) -> DataFrame:
    return run_flows(spark, base, ["product_changes"], bronze_only=True).bronze("bronze_products")


def fact_sales_table(spark: SparkSession, base: str) -> DataFrame:
    """The type 1 sales table after one run of both sales flows."""
    return run_flows(spark, base, SALES_FEEDS).fact_sales.read()


def silver_customers_table(spark: SparkSession, base: str) -> DataFrame:
    return run_flows(spark, base, ["customer_updates"]).silver_customers.read()


def silver_products_table(spark: SparkSession, base: str) -> DataFrame:
    return run_flows(spark, base, ["product_changes"]).silver_products.read()


def dim_customers_table(spark: SparkSession, base: str) -> DataFrame:
    return run_flows(spark, base, ["customer_updates"]).dim_customers.read()


def dim_products_table(spark: SparkSession, base: str) -> DataFrame:
    return run_flows(spark, base, ["product_changes"]).dim_products.read()


def expectation_report(spark: SparkSession, base: str) -> DataFrame:
    """Rows checked and rejected per bronze table and rule after one run of every flow."""
    return run_flows(spark, base, SALES_FEEDS + DIMENSION_FEEDS, bronze_only=True).expectation_report()
