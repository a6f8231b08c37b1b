"""Small raw layers built row by row for the hand-worked cases."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import SparkSession

SALES_SCHEMA = ("{p}order_number bigint, {p}sold_date_sk bigint, {ship}{p}warehouse_sk bigint, "
                "{p}bill_customer_sk bigint, {p}item_sk bigint, {p}quantity int, "
                "{p}sales_price decimal(7,2), {p}net_profit decimal(7,2), _extracted_at timestamp_ntz")
INVENTORY_SCHEMA = "inv_date_sk bigint, inv_item_sk bigint, inv_quantity_on_hand bigint, inv_warehouse_sk bigint"
DATE_DIM_SCHEMA = "d_date_sk bigint, cal_dt date, yr_num int, wk_num int, day_of_wk_num int"
CUSTOMER_SCHEMA = (
    "c_customer_sk bigint, c_customer_id string, c_current_cdemo_sk bigint, c_current_hdemo_sk bigint, "
    "c_current_addr_sk bigint, c_first_shipto_date_sk bigint, c_first_sales_date_sk bigint, "
    "c_salutation string, c_first_name string, c_last_name string, c_preferred_cust_flag string, "
    "c_birth_day bigint, c_birth_month bigint, c_birth_year bigint, c_birth_country string, "
    "c_login string, c_email_address string, c_last_review_date_sk bigint, _extracted_at timestamp_ntz")
LOOKUP_SCHEMAS = {
    "customer_address": "ca_address_sk bigint, ca_address_id string, ca_street_number string, ca_street_name string, "
                        "ca_suite_number string, ca_city string, ca_county string, ca_state string, ca_zip string, "
                        "ca_country string, ca_gmt_offset double, ca_location_type string",
    "customer_demographics": "cd_demo_sk bigint, cd_gender string, cd_marital_status string, cd_education_status string, "
                             "cd_purchase_estimate bigint, cd_credit_rating string, cd_dep_count bigint, "
                             "cd_dep_employed_count bigint, cd_dep_college_count bigint",
    "household_demographics": "hd_demo_sk bigint, hd_income_band_sk bigint, hd_buy_potential string, "
                              "hd_dep_count bigint, hd_vehicle_count bigint",
    "income_band": "ib_income_band_sk bigint, ib_lower_bound bigint, ib_upper_bound bigint",
    "item_dim": "i_item_sk bigint, i_item_id string, i_product_name string, i_category string, i_brand string, "
                "i_current_price decimal(7,2)",
}

JULIAN_OFFSET = 1721425  # date.toordinal() + offset = julian day number used as date key


def jd(d: dt.date) -> int:
    return d.toordinal() + JULIAN_OFFSET


def source_week(d: dt.date) -> tuple[int, int, int]:
    """(yr_num, wk_num, day_of_wk_num) of the source's Sunday-start weeks."""
    dow = (d.weekday() + 1) % 7
    sunday = d - dt.timedelta(days=dow)
    jan1 = dt.date(sunday.year, 1, 1)
    first_sunday = jan1 + dt.timedelta(days=(6 - jan1.weekday()) % 7)
    return sunday.year, (sunday - first_sunday).days // 7 + 1, dow


def date_dim_rows(start: dt.date, end: dt.date, second_keys: tuple[dt.date, ...] = ()) -> list[tuple]:
    rows, d = [], start
    while d <= end:
        y, w, dow = source_week(d)
        rows.append((jd(d), d, y, w, dow))
        if d in second_keys:
            rows.append((jd(d) + 1_000_000, d, y, w, dow))
        d += dt.timedelta(days=1)
    return rows


def sale(order, day, qty, price, warehouse=1, item=1, customer=1, profit="1.00", key=None,
         delivered=None):
    """One sales line; ``key`` overrides the date key (use None-like sentinel 'null' for NULL)."""
    k = jd(day) if key is None else (None if key == "null" else key)
    price = None if price is None else Decimal(price)
    profit = None if profit is None else Decimal(profit)
    delivered = delivered or dt.datetime.combine(day + dt.timedelta(days=1), dt.time(6))
    return (order, k, warehouse, customer, item, qty, price, profit, delivered)


def write_raw(spark: SparkSession, folder: str, catalog=(), web=(), inventory=(), date_dim=(),
              customers=(), lookups: dict | None = None) -> str:
    cat_schema = SALES_SCHEMA.format(p="cs_", ship="cs_ship_date_sk bigint, ")
    web_schema = SALES_SCHEMA.format(p="ws_", ship="")
    cat_rows = [(r[0], r[1], r[1], *r[2:]) for r in catalog]
    spark.createDataFrame(cat_rows, cat_schema).write.parquet(f"{folder}/catalog_sales.parquet")
    spark.createDataFrame(list(web), web_schema).write.parquet(f"{folder}/web_sales.parquet")
    spark.createDataFrame(list(inventory), INVENTORY_SCHEMA).write.parquet(f"{folder}/inventory.parquet")
    spark.createDataFrame(list(date_dim), DATE_DIM_SCHEMA).write.parquet(f"{folder}/date_dim.parquet")
    spark.createDataFrame(list(customers), CUSTOMER_SCHEMA).write.parquet(f"{folder}/customer_extract.parquet")
    lookups = lookups or {}
    for name, schema in LOOKUP_SCHEMAS.items():
        spark.createDataFrame(list(lookups.get(name, ())), schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


def customer(key, at: dt.datetime, first="Ann", last="Lee", email="a@example.com", addr=1, login="u1",
             salutation="Ms.", cdemo=1, hdemo=2):
    """A customer extract row (invented for the tests)."""
    return (key, f"C{key}", cdemo, hdemo, addr, 100, 101, salutation, first, last, "N", 1, 2, 1980,
            "NOWHERE", login, email, 102, at)
