"""Declared schemas of the retail source tables and readers for them.

A source table is one Parquet dataset ``<base>/<name>.parquet`` (a file or a
folder of part files).  Batch reads go through ``spark.read.parquet`` so
Catalyst can prune columns and push filters into the scan.  Streaming reads
need the schema up front; the declared DDL below is used so that no job
depends on inference.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

SCHEMAS: dict[str, str] = {
    "east_sales": (
        "sales_id bigint, customer_id bigint, product_id bigint, quantity int, "
        "price_per_unit decimal(10,2), created_at timestamp, ingested_at timestamp"
    ),
    "west_sales": (
        "sales_id bigint, customer_id bigint, product_id bigint, quantity int, "
        "price_per_unit decimal(10,2), created_at timestamp, ingested_at timestamp"
    ),
    "customer_updates": (
        "customer_id bigint, customer_name string, region string, updated_at timestamp, "
        "ingested_at timestamp"
    ),
    "product_changes": (
        "product_id bigint, product_name string, category string, price decimal(10,2), "
        "is_discontinued boolean, updated_at timestamp, ingested_at timestamp"
    ),
    "app_orders": (
        "order_id string, order_timestamp string, "
        "customer struct<customer_id:bigint,name:string,email:string,"
        "address:struct<city:string,postal_code:string,country:string>>, "
        "items array<struct<item_id:string,product_name:string,quantity:int,price:double>>, "
        "payment struct<method:string,transaction_id:string,amount:double,currency:string>, "
        "metadata array<struct<key:string,value:string>>, delivery_updates array<string>, "
        "received_at timestamp"
    ),
    "web_orders": (
        "order_id bigint, user_id string, order_date date, product_category string, "
        "price_per_unit decimal(10,2), quantity int, payment_method string, order_status string, "
        "batch_no int"
    ),
    "shopper_profiles": (
        "shopper_id bigint, email string, avg_session_length double, time_on_app double, "
        "time_on_website double, length_of_membership double, yearly_amount_spent double"
    ),
    "bank_accounts": "account_id bigint, age int, job string, marital string, balance bigint",
    "color_events": "event_id bigint, color string, event_time timestamp, ingested_at timestamp",
    "sales_changes": (
        "sales_id bigint, operation string, customer_id bigint, product_id bigint, quantity int, "
        "price_per_unit decimal(10,2), changed_at timestamp, ingested_at timestamp"
    ),
    "access_map": "payment_category string, email string",
    "user_groups": "email string, group_name string",
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
}


def schema_of(name: str) -> StructType:
    """The declared schema of a source table as a ``StructType``."""
    return StructType.fromDDL(SCHEMAS[name])


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on whatever file system the path names."""
    return bool(_file_system(spark, path).exists(spark._jvm.org.apache.hadoop.fs.Path(path)))


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether the path is a folder; raises ``FileNotFoundError`` if nothing is there."""
    if not path_exists(spark, path):
        raise FileNotFoundError(path)
    return bool(_file_system(spark, path).getFileStatus(spark._jvm.org.apache.hadoop.fs.Path(path)).isDirectory())


def subfolders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders right below a path; none if nothing is there."""
    if not path_exists(spark, path):
        return []
    found = _file_system(spark, path).listStatus(spark._jvm.org.apache.hadoop.fs.Path(path))
    return [entry.getPath().getName() for entry in found if entry.isDirectory()]


def _file_system(spark: SparkSession, path: str):
    return spark._jvm.org.apache.hadoop.fs.Path(path).getFileSystem(spark._jsc.hadoopConfiguration())


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Batch read of one source table."""
    return spark.read.parquet(table_path(base, name))


def read_table_stream(spark: SparkSession, base: str, name: str, max_files: int | None = None) -> DataFrame:
    """Append-stream read of one source table.

    A file stream watches a folder.  A table stored as a folder of part files
    is watched directly; a table stored as a single file is watched through
    its parent folder with a glob filter on the file name.  A missing table
    is an error: a stream over a folder that never appears would read nothing.
    """
    path = table_path(base, name)
    folder = is_folder(spark, path)
    reader = spark.readStream.schema(schema_of(name)).format("parquet")
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if folder:
        return reader.load(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").load(base.rstrip("/"))
