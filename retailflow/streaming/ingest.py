"""Incremental file ingest with a remembered schema and schema-drift handling.

:class:`FileIngest` appends newly landed files of a folder to a target
table exactly once per file:

* The first run infers the schema of the files present and saves it as JSON
  at the schema location; later runs read with the saved schema, so no run
  pays for inference again and the target's columns stay stable.
* A streaming checkpoint records which files were loaded; a rerun with no
  new file adds nothing, and a run after a crash resumes where the last
  committed micro-batch ended.
* Each micro-batch checks the footers of its own files for columns the
  saved schema lacks, and reacts by mode:

  - ``add``: extend the saved schema with the new columns and restart the
    stream on the same checkpoint; the uncommitted batch is planned again
    with the new schema, so earlier rows read null for the new column.
  - ``rescue``: keep the saved schema and put the unknown columns of each
    row into one ``_rescued_data`` JSON text column.
  - ``fail``: raise :class:`SchemaChangeError` before writing anything; the
    checkpoint stays at the last good batch and the target is unchanged.
  - ``ignore``: keep the saved schema and drop unknown columns.

Batches are written to ``<target>/batch=<id>``, overwritten on retry, so
the target never holds a batch twice.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructField, StructType

from ..sources.files import open_path
from . import runner

RESCUED = "_rescued_data"
FILE_COL = "__source_file"


class SchemaChangeError(RuntimeError):
    """New columns appeared in landed files and the ingest mode forbids them."""


class _SchemaEvolved(Exception):
    """Raised inside a batch to restart the stream with an extended schema."""


def file_fields(files: DataFrame) -> DataFrame:
    """Name and definition of every column in the footers of Parquet files.

    ``files`` has one column of paths.  Tasks open the footers, so neither the
    driver nor the plan handles single files.
    """
    column = files.columns[0]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for path in batch.column(0).to_pylist():
                system, name = open_path(path)
                for field in from_arrow_schema(pq.read_schema(name, filesystem=system)).fields:
                    rows.append((path, field.name, field.json()))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows, strict=True)], [column, "name", "field"])

    return files.mapInArrow(read, f"{column} string, name string, field string")


def _rescue(rows: DataFrame, rescued: list[str]) -> DataFrame:
    """Add the JSON of the unknown columns that a row's file carries; null if it carries none."""
    fields = [F.when(F.array_contains("__carried", c), F.col(c)).alias(c) for c in rescued]
    return rows.withColumn(RESCUED, F.when(F.col("__carried").isNotNull(), F.to_json(F.struct(*fields))))


class FileIngest:
    """Exactly-once append of newly landed files from ``landing`` to ``target``."""

    def __init__(
        self,
        spark: SparkSession,
        landing: str,
        target: str,
        state: str,
        file_format: str = "parquet",
        on_new_columns: str = "add",
        schema: StructType | None = None,
        options: dict[str, str] | None = None,
        max_files_per_batch: int | None = 1000,
    ):
        if on_new_columns not in ("add", "rescue", "fail", "ignore"):
            raise ValueError(f"unknown mode {on_new_columns!r}")
        self.spark = spark
        self.landing = landing.rstrip("/")
        self.target = target.rstrip("/")
        self.state = state.rstrip("/")
        self.format = file_format
        self.mode = on_new_columns
        self.declared = schema
        self.options = dict(options or {})
        self.max_files = max_files_per_batch
        if file_format != "parquet" and schema is None and on_new_columns != "ignore":
            raise ValueError("only Parquet files tell their columns; declare a schema or ignore new columns")
        self._rescued_fields: dict[str, StructField] = {}

    # schema location ------------------------------------------------------
    @property
    def schema_path(self) -> str:
        return f"{self.state}/_schema"

    def saved_state(self) -> dict | None:
        """The newest saved schema state; earlier states are kept as history."""
        try:
            saved = self.spark.read.text(self.schema_path)
        except AnalysisException:
            return None
        row = saved.select(F.max_by("value", F.get_json_object("value", "$.seq").cast("int"))).first()
        if row is None or row[0] is None:
            return None
        state = json.loads(row[0])
        self._seq = state.get("seq", 0)
        for field in state.get("rescued_fields", []):
            self._rescued_fields[field["name"]] = StructField.fromJson(field)
        return state

    def _save_state(self, schema: StructType, rescued: list[str]) -> None:
        """Append the new schema state as the next numbered entry."""
        fields = [self._rescued_fields[c].jsonValue() for c in rescued]
        self._seq = getattr(self, "_seq", -1) + 1
        payload = json.dumps(
            {"seq": self._seq, "schema": schema.jsonValue(), "rescued": rescued, "rescued_fields": fields}
        )
        self.spark.range(1).select(F.lit(payload).alias("value")).write.mode("append").text(self.schema_path)

    def schema(self) -> tuple[StructType, list[str]]:
        """The saved schema and rescued column names, inferring them on first use."""
        state = self.saved_state()
        if state is not None:
            return StructType.fromJson(state["schema"]), list(state["rescued"])
        if self.declared is not None:
            schema = self.declared
        else:
            schema = self._reader().load(self.landing).schema
        self._save_state(schema, [])
        return schema, []

    # reading --------------------------------------------------------------
    def _reader(self):
        reader = self.spark.read.format(self.format).options(**self.options)
        return reader.option("recursiveFileLookup", "true")

    def _stream(self, schema: StructType, rescued: list[str]) -> DataFrame:
        read_schema = StructType(list(schema.fields) + [self._rescued_fields[c] for c in rescued])
        reader = self.spark.readStream.format(self.format).options(**self.options).schema(read_schema)
        reader = reader.option("recursiveFileLookup", "true")
        if self.max_files:
            reader = reader.option("maxFilesPerTrigger", self.max_files)
        return reader.load(self.landing).withColumn(FILE_COL, F.col("_metadata.file_path"))

    # one micro-batch -------------------------------------------------------
    def _handler(self, schema: StructType, rescued: list[str]):
        known = {f.name for f in schema.fields}

        def handle(batch: DataFrame, batch_id: int) -> None:
            watched = self.mode != "ignore" and self.declared is None
            carried = file_fields(batch.select(FILE_COL).distinct()).persist() if watched else None
            try:
                if watched:
                    self._react_to_new(carried.filter(~F.col("name").isin(*known, *rescued)), schema, rescued)
                out = batch
                if self.mode == "rescue":
                    out = batch.withColumn(RESCUED, F.lit(None).cast("string"))
                    if rescued:
                        names = carried.filter(F.col("name").isin(rescued)).groupBy(FILE_COL).agg(F.collect_set("name").alias("__carried"))
                        out = _rescue(batch.join(names, FILE_COL, "left"), rescued)
                columns = [f.name for f in schema.fields] + [RESCUED] * (self.mode == "rescue")
                out.select(*columns).write.mode("overwrite").parquet(f"{self.target}/batch={batch_id}")
            finally:
                if watched:
                    carried.unpersist()

        return handle

    def _react_to_new(self, unknown: DataFrame, schema: StructType, rescued: list[str]) -> None:
        """Stop or restart the stream if the batch's files hold columns nobody knows yet."""
        found = unknown.groupBy("name").agg(F.min("field").alias("field")).orderBy("name").collect()
        if not found:
            return
        new = {r["name"]: StructField.fromJson(json.loads(r["field"])) for r in found}
        if self.mode == "fail":
            raise SchemaChangeError(f"new columns in landed files: {sorted(new)}")
        self._rescued_fields.update(new)
        if self.mode == "add":
            self._save_state(StructType(list(schema.fields) + list(new.values())), rescued)
        else:
            self._save_state(schema, rescued + list(new))
        raise _SchemaEvolved()

    # running ----------------------------------------------------------------
    def run(self) -> None:
        """Load every file not loaded before; restart once per schema extension."""
        while True:
            schema, rescued = self.schema()
            try:
                runner.run_available(self._stream(schema, rescued), f"{self.state}/_checkpoint", self._handler(schema, rescued))
                return
            except Exception as err:
                if not _caused_by(err, "_SchemaEvolved"):
                    if _caused_by(err, "SchemaChangeError"):
                        raise SchemaChangeError(str(err)) from err
                    raise

    def read(self) -> DataFrame:
        """The target's rows: saved-schema columns (plus ``_rescued_data`` when rescuing)."""
        schema, _ = self.schema()
        cols = [f.name for f in schema.fields] + ([RESCUED] if self.mode == "rescue" else [])
        try:
            df = self.spark.read.option("mergeSchema", "true").parquet(self.target)
        except AnalysisException:
            return self.spark.createDataFrame([], StructType(list(schema.fields)))
        for c in cols:
            if c not in df.columns:
                df = df.withColumn(c, F.lit(None).cast(schema[c].dataType if c in schema.names else "string"))
        return df.select(*cols)


def _caused_by(err: BaseException, name: str) -> bool:
    """True when ``name`` appears in the error chain (errors cross Py4J as text)."""
    seen = 0
    while err is not None and seen < 20:
        if type(err).__name__ == name or name in str(err):
            return True
        err = err.__cause__ or err.__context__
        seen += 1
    return False
