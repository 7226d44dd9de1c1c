"""Reading the raw source tables.

Each source table is one Parquet dataset named `<table>.parquet` under a
folder.  Reads are lazy: Catalyst prunes columns and pushes filters into the
Parquet scan, so callers select only what they use.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ledgerloom.sources.sinks import is_file

SOURCE_TABLES = (
    "tenant_apps", "game_rooms", "players", "player_idents", "game_plays",
    "money_ledger", "wallet_payments", "device_events", "fx_quotes",
    "ad_spend_sheet", "price_sheet", "instruments",
)
# Tables that single jobs read and that no landing job watches.
OTHER_TABLES = ("wallet_registry", "app_profiles", "award_events", "portfolios")

# The wide spend sheet: identity columns, then one double column per ad source.
AD_SPEND_SOURCES = (
    "meta_ads", "search_ads", "video_net", "influencer", "affiliate",
    "store_ads", "native_net", "rewarded_net", "ctv_net", "podcast",
)
AD_SPEND_SCHEMA = T.StructType(
    [
        T.StructField("tenant", T.StringType()),
        T.StructField("date", T.StringType()),
        T.StructField("month_start", T.StringType()),
        T.StructField("total", T.DoubleType()),
    ]
    + [T.StructField(s, T.DoubleType()) for s in AD_SPEND_SOURCES]
)
PRICE_SHEET_SCHEMA = T.StructType([
    T.StructField("TICKER", T.StringType()),
    T.StructField("DATE1", T.StringType()),
    T.StructField("CLOSEPRICE", T.StringType()),
    T.StructField("VOLUME", T.StringType()),
])


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def stream_table(spark: SparkSession, path: str, schema: T.StructType, files_per_batch: int | None = None) -> DataFrame:
    """A table's part files, or its only file, as a stream that offers each file once."""
    reader = spark.readStream.schema(schema)
    if is_file(spark, path):
        path, name = os.path.split(path)
        reader = reader.option("pathGlobFilter", name)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


class Tables:
    """Lazy accessor for the source tables of one folder: `Tables(spark, root).game_plays`."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SOURCE_TABLES + OTHER_TABLES:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.root, name)
        return self._cache[name]

    def get(self, name: str) -> DataFrame:
        return getattr(self, name)
