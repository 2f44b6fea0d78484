"""Readers for the project's tables, with declared schemas for the raw logs.

Raw log tables keep every field as text (missing values are words such as ``null`` or ``none``);
they are read with an explicit all-string schema so no type is ever inferred from the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def _strings(*names: str) -> T.StructType:
    return T.StructType([T.StructField(n, T.StringType(), True) for n in names])


IMPRESSIONS_SCHEMA = _strings(
    "request_id", "log_hour", "unit_id", "app_id", "campaign_id", "ad_type", "platform",
    "country_code", "device_brand", "device_model", "os_version", "network_type", "sdk_version",
    "strategy", "time_diff", "package_size", "dmp_tags", "ext_stats", "dev_id", "price",
)

CONVERSIONS_SCHEMA = T.StructType([
    T.StructField("request_id", T.StringType()),
    T.StructField("campaign_id", T.StringType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("event_time", T.TimestampType()),
    T.StructField("log_hour", T.StringType()),
    T.StructField("bid_info", T.StringType()),
])

AD_REQUESTS_SCHEMA = _strings(
    "request_id", "log_hour", "unit_id", "app_id", "platform", "client_ip", "idfa", "ext_data",
)

ACCESS_LINES_SCHEMA = _strings("log_hour", "line")
RANKER_LOGS_SCHEMA = _strings("log_hour", "line")

CAMPAIGNS_SCHEMA = T.StructType([
    T.StructField("campaign_id", T.LongType()),
    T.StructField("advertiser_id", T.LongType()),
    T.StructField("package_name", T.StringType()),
    T.StructField("create_time", T.LongType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("updated_at", T.TimestampType()),
])

INTERACTIONS_SCHEMA = T.StructType([
    T.StructField("user_id", T.StringType()),
    T.StructField("item_id", T.StringType()),
    T.StructField("rating", T.DoubleType()),
    T.StructField("timestamp", T.DoubleType()),
])

SCORED_ITEMS_SCHEMA = T.StructType([
    T.StructField("user_id", T.StringType()),
    T.StructField("item_id", T.StringType()),
    T.StructField("score", T.DoubleType()),
    T.StructField("label", T.IntegerType()),
])

# Declared schemas by table name; other tables are read with the schema stored in their files.
DECLARED = {
    "impressions": IMPRESSIONS_SCHEMA,
    "conversions": CONVERSIONS_SCHEMA,
    "ad_requests": AD_REQUESTS_SCHEMA,
    "access_lines": ACCESS_LINES_SCHEMA,
    "ranker_logs": RANKER_LOGS_SCHEMA,
    "campaigns": CAMPAIGNS_SCHEMA,
    "interactions": INTERACTIONS_SCHEMA,
    "scored_items": SCORED_ITEMS_SCHEMA,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder`` (parquet), with its declared schema when it has one."""
    reader = spark.read
    schema = DECLARED.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(folder, name))


class Tables:
    """Lazy accessor: ``Tables(spark, folder).impressions`` reads ``impressions.parquet``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.folder, name)
