"""Run a Python function over the rows of a frame, in Arrow batches.

Only the named columns travel to Python, under positional names, so other
columns of the table (whatever they are called) never get in the way.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from io import BytesIO
from pathlib import Path
from zipfile import ZipFile

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

import retailflow
from retailflow.session import work_dir

_shipped: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in the tasks of a session, once per session.

    A session that was started without it, say from a notebook, can then run
    the functions here that work in Python.
    """
    context, root = spark.sparkContext, Path(retailflow.__file__).parent
    # Without a folder the package came as an archive, which Spark has already sent.
    if context.applicationId in _shipped or not root.is_dir():
        return
    packed = BytesIO()
    with ZipFile(packed, "w") as archive:
        for file in sorted(root.rglob("*.py")):
            archive.write(file, file.relative_to(root.parent))
    path = f"{work_dir(spark, 'code')}/retailflow.zip"
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    out = target.getFileSystem(spark._jsc.hadoopConfiguration()).create(target)
    out.write(packed.getvalue())
    out.close()
    context.addPyFile(path)
    _shipped.add(context.applicationId)


def map_batches(
    df: DataFrame, function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema: str | StructType
) -> DataFrame:
    """``mapInArrow`` with a function that may use this package."""
    ship_package(df.sparkSession)
    df.sparkSession.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", ROWS_PER_BATCH)
    return df.mapInArrow(function, schema)


# Rows sent to Python at once, and handled there at once.  Texts can be long,
# so few rows make one unit of work, on both sides.
ROWS_PER_BATCH, ROWS_AT_ONCE = 1024, 512


def field(df: DataFrame, name: str) -> Column:
    """The column called ``name``, also when the name holds dots or blanks."""
    return df[f"`{name.replace('`', '``')}`"]


def pick(df: DataFrame, *names: str) -> DataFrame:
    """The named columns as ``c0``, ``c1``, ..."""
    return df.select(*[field(df, n).alias(f"c{i}") for i, n in enumerate(names)])


def map_rows(
    df: DataFrame, columns: Sequence[str], schema: str, function: Callable[..., Sequence[Sequence]]
) -> DataFrame:
    """Apply ``function`` to lists of the columns' values, a few rows at a time.

    It returns one sequence per field of ``schema``; the number of rows may
    differ from that of the input.
    """
    types = _arrow_schema(df, schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(start, ROWS_AT_ONCE)
                out = function(*[c.to_pylist() for c in part.columns])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(values, type=t.type) for values, t in zip(out, types, strict=True)], schema=types
                )

    return map_batches(pick(df, *columns), run, schema)


def map_text(df: DataFrame, text_column: str, function: Callable[[list], tuple[list, list]]) -> DataFrame:
    """Rewrite or drop rows by their text; every other column stays as it is.

    ``function`` gets a list of texts and returns the new texts and a list of
    booleans that says which rows stay.
    """
    at = df.columns.index(text_column)
    names = df.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(start, ROWS_AT_ONCE)
                texts, stay = function(part.column(at).to_pylist())
                columns = [*part.columns]
                columns[at] = pa.array(texts, type=part.schema.field(at).type)
                yield pa.RecordBatch.from_arrays(columns, names=names).filter(pa.array(stay, type=pa.bool_()))

    return map_batches(df, run, df.schema)


def _arrow_schema(df: DataFrame, ddl: str) -> pa.Schema:
    from pyspark.sql.pandas.types import to_arrow_schema

    return to_arrow_schema(StructType.fromDDL(ddl))


def hash_unit(*parts: Column) -> Column:
    """A uniform number in [0, 1) that depends on nothing but the parts."""
    return F.shiftrightunsigned(F.xxhash64(*parts), 11) / F.lit(float(1 << 53))
