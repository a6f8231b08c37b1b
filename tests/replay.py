"""Brute-force replays of the daily incremental load, run load by load in DuckDB."""

from __future__ import annotations

import datetime as dt

import duckdb

STAGED = """
CREATE TABLE staged AS
SELECT 'catalog' AS channel, cs_order_number AS order_number, cs_warehouse_sk AS warehouse_sk,
       cs_item_sk AS item_sk, cs_quantity AS quantity, cs_quantity * cs_sales_price AS sales_amt,
       _extracted_at AS t, d.cal_dt
FROM read_parquet('{folder}/catalog_sales.parquet') s JOIN read_parquet('{folder}/date_dim.parquet') d
  ON s.cs_sold_date_sk = d.d_date_sk
WHERE cs_quantity IS NOT NULL AND cs_sales_price IS NOT NULL AND cs_warehouse_sk IS NOT NULL
UNION ALL
SELECT 'web', ws_order_number, ws_warehouse_sk, ws_item_sk, ws_quantity, ws_quantity * ws_sales_price,
       _extracted_at, d.cal_dt
FROM read_parquet('{folder}/web_sales.parquet') s JOIN read_parquet('{folder}/date_dim.parquet') d
  ON s.ws_sold_date_sk = d.d_date_sk
WHERE ws_quantity IS NOT NULL AND ws_sales_price IS NOT NULL AND ws_warehouse_sk IS NOT NULL
"""


def replay_daily_load(folder: str, first: dt.date, last: dt.date, hour: int = 8) -> duckdb.DuckDBPyConnection:
    """Run the daily delete-and-insert load at ``hour`` every day; leaves table ``target``."""
    con = duckdb.connect()
    con.execute(STAGED.format(folder=folder))
    con.execute("CREATE TABLE target (warehouse_sk BIGINT, item_sk BIGINT, calendar_dt DATE, "
                "q BIGINT, amt DECIMAL(38,2))")
    day = first
    while day <= last:
        moment = dt.datetime.combine(day, dt.time(hour))
        mark = con.execute("SELECT COALESCE(MAX(calendar_dt), DATE '1900-01-01') FROM target").fetchone()[0]
        con.execute("CREATE OR REPLACE TEMP TABLE batch AS SELECT warehouse_sk, item_sk, cal_dt AS calendar_dt, "
                    "SUM(quantity) AS q, SUM(sales_amt) AS amt FROM staged WHERE t < ? AND cal_dt >= ? "
                    "GROUP BY ALL", [moment, mark])
        con.execute("DELETE FROM target WHERE EXISTS (SELECT 1 FROM batch b WHERE b.warehouse_sk = "
                    "target.warehouse_sk AND b.item_sk = target.item_sk AND b.calendar_dt = target.calendar_dt)")
        con.execute("INSERT INTO target SELECT * FROM batch")
        day += dt.timedelta(days=1)
    return con


def audit_rows(con: duckdb.DuckDBPyConnection) -> list[tuple]:
    """Keys where the replayed target (summed per key) and a full build differ."""
    return con.execute("""
        WITH inc AS (SELECT warehouse_sk, item_sk, calendar_dt, SUM(q) AS q, SUM(amt) AS amt
                     FROM target GROUP BY ALL),
             f AS (SELECT warehouse_sk, item_sk, cal_dt AS calendar_dt, SUM(quantity) AS q,
                          SUM(sales_amt) AS amt FROM staged GROUP BY ALL)
        SELECT COALESCE(f.warehouse_sk, inc.warehouse_sk), COALESCE(f.item_sk, inc.item_sk),
               COALESCE(f.calendar_dt, inc.calendar_dt), f.q, inc.q, f.amt, inc.amt
        FROM f FULL OUTER JOIN inc ON f.warehouse_sk = inc.warehouse_sk
             AND f.item_sk IS NOT DISTINCT FROM inc.item_sk AND f.calendar_dt = inc.calendar_dt
        WHERE f.q IS DISTINCT FROM inc.q OR f.amt IS DISTINCT FROM inc.amt
    """).fetchall()


def missed_lines(folder: str, hour: int = 8) -> list[tuple]:
    """Lines whose date is before the mark of the first load at or after their delivery."""
    con = duckdb.connect()
    con.execute(STAGED.format(folder=folder))
    return con.execute(f"""
        WITH s AS (
            SELECT *, CASE WHEN t <= CAST(CAST(t AS DATE) AS TIMESTAMP) + INTERVAL {hour} HOUR
                           THEN CAST(t AS DATE) ELSE CAST(t AS DATE) + 1 END AS load_day
            FROM staged)
        SELECT channel, order_number, item_sk, cal_dt, t,
               (SELECT MAX(cal_dt) FROM staged p
                 WHERE p.t < CAST(s.load_day - 1 AS TIMESTAMP) + INTERVAL {hour} HOUR) AS mark
        FROM s
        WHERE cal_dt < (SELECT MAX(cal_dt) FROM staged p
                         WHERE p.t < CAST(s.load_day - 1 AS TIMESTAMP) + INTERVAL {hour} HOUR)
    """).fetchall()


CUSTOMER_COLUMNS = ("c_customer_sk", "c_customer_id", "c_salutation", "c_first_name", "c_last_name",
                    "c_preferred_cust_flag", "c_first_sales_date_sk", "c_first_shipto_date_sk",
                    "c_last_review_date_sk", "c_login", "c_current_cdemo_sk", "c_current_hdemo_sk",
                    "c_current_addr_sk", "c_birth_day", "c_birth_month", "c_birth_year", "c_birth_country",
                    "c_email_address")
STRINGLIKE = ("c_customer_id", "c_salutation", "c_first_name", "c_last_name", "c_preferred_cust_flag",
              "c_login", "c_birth_country", "c_email_address", "c_current_addr_sk")


def replay_history_as_written(folder: str) -> list[tuple]:
    """The insert-then-close customer procedure run extract by extract with SQL DML."""
    con = duckdb.connect()
    cols = ", ".join(CUSTOMER_COLUMNS)
    con.execute(f"CREATE TABLE ex AS SELECT DISTINCT {cols}, _extracted_at "
                f"FROM read_parquet('{folder}/customer_extract.parquet')")
    con.execute(f"CREATE TABLE h AS SELECT {cols}, CAST(NULL AS TIMESTAMP) AS start_date, "
                "CAST(NULL AS TIMESTAMP) AS end_date FROM ex LIMIT 0")
    same = " AND ".join(f"h.{c} = e.{c}" for c in CUSTOMER_COLUMNS)
    differs = " OR ".join(
        (f"(h.{c} IS NOT NULL AND e.{c} IS NOT NULL AND h.{c} <> e.{c})" if c in STRINGLIKE
         else f"COALESCE(h.{c}, 0) <> COALESCE(e.{c}, 0)") for c in CUSTOMER_COLUMNS[1:])
    for (ts,) in con.execute("SELECT DISTINCT _extracted_at FROM ex ORDER BY 1").fetchall():
        day = dt.datetime.combine(ts.date(), dt.time())
        con.execute("CREATE OR REPLACE TEMP TABLE e AS SELECT * EXCLUDE (_extracted_at) FROM ex WHERE _extracted_at = ?",
                    [ts])
        con.execute(f"INSERT INTO h SELECT e.*, ?, NULL FROM e WHERE NOT EXISTS (SELECT 1 FROM h WHERE {same})",
                    [day])
        con.execute(f"UPDATE h SET end_date = ? FROM e WHERE h.c_customer_sk = e.c_customer_sk AND ({differs})",
                    [day])
    return con.execute("SELECT * FROM h").fetchall()
