"""Staging: narrow, renamed views of the raw tables.

Two staging rules exist for sales lines. The model rule (used by the
calendar-date facts) drops lines with a NULL quantity, price or warehouse.
The script rule (used by the facts keyed by source date key) drops lines
with a NULL quantity, price or sold date key and keeps NULL warehouses.
Neither drops NULL items. Repeated lines are kept.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.sources.raw import CHANNELS, CUSTOMER_COLUMNS, RawLayer

MODEL_REQUIRED = ("quantity", "sales_price", "warehouse_sk")
SCRIPT_REQUIRED = ("quantity", "sales_price", "sold_date_sk")


def stage_sales(raw: DataFrame, prefix: str, required: Iterable[str] = MODEL_REQUIRED,
                channel: str | None = None) -> DataFrame:
    """Sales lines of one channel with unprefixed names and amount = quantity x price."""
    p = prefix
    cols = [
        F.col(f"{p}order_number").alias("order_number"),
        F.col(f"{p}sold_date_sk").alias("sold_date_sk"),
        F.col(f"{p}warehouse_sk").alias("warehouse_sk"),
        F.col(f"{p}bill_customer_sk").alias("bill_customer_sk"),
        F.col(f"{p}item_sk").alias("item_sk"),
        F.col(f"{p}quantity").alias("quantity"),
        F.col(f"{p}sales_price").alias("sales_price"),
        (F.col(f"{p}quantity") * F.col(f"{p}sales_price")).alias("sales_amt"),
        F.col(f"{p}net_profit").alias("net_profit"),
        F.col("_extracted_at").alias("extracted_at"),
    ]
    if channel is not None:
        cols.insert(0, F.lit(channel).alias("channel"))
    df = raw.select(*cols)
    required = list(required)
    return df.dropna(subset=required) if required else df


def all_sales(raw: RawLayer, required: Iterable[str] = MODEL_REQUIRED,
              tagged: bool = False) -> DataFrame:
    """Staged lines of both channels stacked with UNION ALL (repeats kept)."""
    parts = [
        stage_sales(raw.table(table), prefix, required, channel if tagged else None)
        for channel, (table, prefix) in CHANNELS.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def sales_union(raw: RawLayer) -> DataFrame:
    """The six shared columns of both channels' staged lines (model rule)."""
    return all_sales(raw).select(
        "sold_date_sk", "warehouse_sk", "item_sk", "quantity", "sales_amt", "net_profit")


def stage_inventory(raw: DataFrame) -> DataFrame:
    """Stock counts with a warehouse: date key, item, warehouse, quantity on hand."""
    return raw.select("inv_date_sk", "inv_item_sk", "inv_warehouse_sk",
                      "inv_quantity_on_hand").where(F.col("inv_warehouse_sk").isNotNull())


def stage_customer(raw: DataFrame) -> DataFrame:
    """The 18 business columns of a customer extract, plus its delivery time."""
    return raw.select(*CUSTOMER_COLUMNS, "_extracted_at")


def stage_date_dim(raw: DataFrame) -> DataFrame:
    return raw.select("d_date_sk", "cal_dt", "yr_num", "wk_num", "day_of_wk_num")
