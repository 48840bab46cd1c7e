"""Declared schemas and readers of the four input tables.

Every reader applies an explicit schema and finds columns by name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

HISTORY_SCHEMA = T.StructType(
    [
        T.StructField("week", T.IntegerType()),
        T.StructField("depot_id", T.LongType()),
        T.StructField("channel_id", T.IntegerType()),
        T.StructField("route_id", T.IntegerType()),
        T.StructField("client_id", T.LongType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("units_sold", T.IntegerType()),
        T.StructField("sales_amount", T.DoubleType()),
        T.StructField("units_returned", T.IntegerType()),
        T.StructField("returns_amount", T.DoubleType()),
        T.StructField("demand", T.DoubleType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)

REQUESTS_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("week", T.IntegerType()),
        T.StructField("depot_id", T.LongType()),
        T.StructField("channel_id", T.IntegerType()),
        T.StructField("route_id", T.IntegerType()),
        T.StructField("client_id", T.LongType()),
        T.StructField("product_id", T.LongType()),
    ]
)

CATALOG_SCHEMA = T.StructType(
    [
        T.StructField("product_id", T.LongType()),
        T.StructField("product_name", T.StringType()),
    ]
)

DEPOTS_SCHEMA = T.StructType(
    [
        T.StructField("depot_id", T.LongType()),
        T.StructField("town", T.StringType()),
        T.StructField("state", T.StringType()),
    ]
)

TABLE_SCHEMAS = {
    "demand_history": HISTORY_SCHEMA,
    "forecast_requests": REQUESTS_SCHEMA,
    "product_catalog": CATALOG_SCHEMA,
    "depot_towns": DEPOTS_SCHEMA,
}

#: What the CSV parser puts for an empty field, so that a quoted empty text differs from it.
EMPTY_FIELD = "\0empty field"

HISTORY_COLUMNS = [f.name for f in HISTORY_SCHEMA.fields]
REQUEST_COLUMNS = [f.name for f in REQUESTS_SCHEMA.fields]


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the declared columns by name and cast each to its declared type."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def table_path(data_dir: str, name: str) -> str:
    """Location of a named table in a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the input tables by column name, cast to the declared types."""
    return conform(spark.read.parquet(table_path(data_dir, name)), TABLE_SCHEMAS[name])


def read_csv_table(spark: SparkSession, csv_dir: str, name: str) -> DataFrame:
    """Read an input table from CSV text with a header line, its columns in any order.

    An empty field is null and a quoted empty one is empty text; quotes inside
    text are doubled, and times without a zone are UTC. A missing column fails
    here; a value that does not fit its declared type fails the job that reads
    it. Columns that are not declared are left out.
    """
    path = f"{csv_dir.rstrip('/')}/{name}.csv"
    declared = TABLE_SCHEMAS[name]
    texts = any(isinstance(f.dataType, T.StringType) for f in declared)
    # Only text can hold line breaks; files without text columns stay splittable.
    options = {"header": True, "escape": '"', "multiLine": texts, "nullValue": EMPTY_FIELD}
    found = spark.read.csv(path, **options).columns
    missing = [f.name for f in declared if f.name not in found]
    if missing:
        raise ValueError(f"{path} lacks the columns {missing}")
    types = {f.name: f.dataType for f in declared}
    schema = T.StructType([T.StructField(c, types.get(c, T.StringType())) for c in found])
    rows = spark.read.options(timeZone="UTC").csv(path, schema=schema, mode="FAILFAST", enforceSchema=False, **options)
    return rows.select(*declared.names)


def read_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "demand_history")


def read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "forecast_requests")


def read_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "product_catalog")


def read_depots(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "depot_towns")


def input_paths(data_dir: str, *names: str) -> list[str]:
    """Paths of the named tables, for fingerprinting stored results."""
    return [table_path(data_dir, n) for n in names]
