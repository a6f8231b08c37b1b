"""Access to the raw layer: one Parquet table per source table under a root folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwise.sources.tables import path_exists

# The raw tables the warehouse loads, in load order.
RAW_TABLES = (
    "catalog_sales",
    "web_sales",
    "inventory",
    "date_dim",
    "item_dim",
    "customer_extract",
    "customer_address",
    "customer_demographics",
    "household_demographics",
    "income_band",
)

# Sales channels and the column prefix of their raw table.
CHANNELS = {"catalog": ("catalog_sales", "cs_"), "web": ("web_sales", "ws_")}

# The 18 business columns of a customer row, in table order.
CUSTOMER_COLUMNS = (
    "c_customer_sk",
    "c_customer_id",
    "c_salutation",
    "c_first_name",
    "c_last_name",
    "c_preferred_cust_flag",
    "c_first_sales_date_sk",
    "c_first_shipto_date_sk",
    "c_last_review_date_sk",
    "c_login",
    "c_current_cdemo_sk",
    "c_current_hdemo_sk",
    "c_current_addr_sk",
    "c_birth_day",
    "c_birth_month",
    "c_birth_year",
    "c_birth_country",
    "c_email_address",
)


def raw_path(spark: SparkSession, root: str, name: str) -> str:
    """Location of raw table ``name`` under ``root``, on any file system: ``name.parquet`` if present, else ``name``."""
    candidate = f"{root.rstrip('/')}/{name}.parquet"
    return candidate if path_exists(spark, candidate) else candidate.removesuffix(".parquet")


def read_raw(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan one raw table. Projections and filters applied later reach the Parquet scan."""
    return spark.read.parquet(raw_path(spark, root, name))


class RawLayer:
    """The raw tables under one root, read lazily by name."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def table(self, name: str) -> DataFrame:
        return read_raw(self.spark, self.root, name)

    def __getattr__(self, name: str) -> DataFrame:
        if name in RAW_TABLES:
            return self.table(name)
        raise AttributeError(name)
