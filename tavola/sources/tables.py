"""Declared schemas and readers for the operational snapshot and the raw feeds.

Every table is read with its declared schema, so a scan never infers types
and Catalyst can prune columns and push filters into the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

SELECTION_PAIR = T.StructType([
    T.StructField("group_key", T.LongType()),
    T.StructField("selection_key", T.LongType()),
])
CUSTOMIZATION = T.StructType([T.StructField("custom_item_key", T.LongType())])
BUNDLE = T.StructType([
    T.StructField("weight", T.IntegerType()),
    T.StructField("item_id", T.LongType()),
])


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype) for name, dtype in fields])


SCHEMAS: dict[str, T.StructType] = {
    "menus": _schema(
        ("menu_id", T.LongType()), ("mt_id", T.LongType()), ("mt_name", T.StringType()),
        ("json_tag", T.StringType()), ("weighted", T.BooleanType()), ("name", T.StringType()),
        ("description", T.StringType()), ("bundles", T.ArrayType(BUNDLE)),
    ),
    "nested_categories": _schema(
        ("cat_id", T.LongType()), ("menu_id", T.LongType()), ("name", T.StringType()),
        ("description", T.StringType()), ("lft", T.IntegerType()), ("rgt", T.IntegerType()),
        ("weight", T.IntegerType()),
    ),
    "catalog_items": _schema(
        ("item_id", T.LongType()), ("cat_id", T.LongType()), ("name", T.StringType()),
        ("subtitle", T.StringType()), ("description", T.StringType()),
        ("allergenes", T.IntegerType()), ("selg_ids", T.ArrayType(T.LongType())),
    ),
    "item_prices": _schema(
        ("item_id", T.LongType()), ("price", T.DecimalType(6, 2)), ("price_name", T.StringType()),
    ),
    "selection_options": _schema(
        ("selg_id", T.LongType()), ("selg_name", T.StringType()), ("sel_id", T.LongType()),
        ("sel_name", T.StringType()), ("sel_description", T.StringType()),
    ),
    "persons": _schema(
        ("pers_id", T.LongType()), ("last_name", T.StringType()), ("first_name", T.StringType()),
        ("middle_names", T.StringType()), ("gender", T.StringType()), ("email", T.StringType()),
        ("ptype", T.StringType()), ("birthdate", T.DateType()),
    ),
    "employee_details": _schema(
        ("emp_id", T.LongType()), ("manager_id", T.LongType()), ("job_id", T.LongType()),
        ("job_title", T.StringType()), ("social_sec_num", T.StringType()),
        ("warnings", T.IntegerType()), ("salary", T.DecimalType(8, 2)),
    ),
    "mutation_requests": _schema(
        ("request_id", T.LongType()), ("requested_at", T.TimestampNTZType()),
        ("procedure", T.StringType()), ("args", T.MapType(T.StringType(), T.StringType())),
    ),
    "change_feed": _schema(
        ("file_name", T.StringType()), ("line_no", T.IntegerType()), ("body", T.StringType()),
    ),
    "pos_sessions": _schema(
        ("session_key", T.StringType()), ("active", T.StringType()), ("created", T.StringType()),
        ("expires", T.StringType()), ("closed", T.StringType()),
        ("closing_transmitted", T.StringType()), ("snapshot_at", T.TimestampNTZType()),
    ),
    "pos_order_lines": _schema(
        ("session_key", T.StringType()), ("order_time", T.StringType()), ("line_key", T.StringType()),
        ("item_key", T.LongType()), ("price_key", T.DecimalType(10, 2)), ("amount", T.LongType()),
        ("transferred", T.StringType()), ("transfer_guid", T.StringType()),
        ("selections", T.ArrayType(SELECTION_PAIR)),
        ("customizations", T.ArrayType(CUSTOMIZATION)),
        ("snapshot_at", T.TimestampNTZType()),
    ),
    "pos_payments": _schema(
        ("session_key", T.StringType()), ("paid_time", T.StringType()),
        ("payment_method", T.StringType()), ("total_amount", T.DecimalType(18, 2)),
        ("discount", T.DecimalType(18, 2)), ("payment_guid", T.StringType()),
        ("snapshot_at", T.TimestampNTZType()),
    ),
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def table_files(spark: SparkSession, data_dir: str, name: str) -> tuple[str, str]:
    """The folder that holds the files of a table, and the pattern of their names.

    A table is one file or a folder of files, which may have any names.
    """
    path = table_path(data_dir, name)
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    if place.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(place).isDirectory():
        return path, "*"
    return data_dir, f"{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan one table of ``data_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


class Tables:
    """Lazy access to the tables of one data folder: ``Tables(spark, d).menus``."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.data_dir, name)
        raise AttributeError(name)
