-- Every low-stock alert with its warehouse and week.
WITH fact AS (
WITH lines AS (
    SELECT cs_sold_date_sk AS sold_date_sk, cs_warehouse_sk AS warehouse_sk, cs_item_sk AS item_sk,
           cs_quantity AS quantity, cs_quantity * cs_sales_price AS sales_amt, cs_net_profit AS net_profit
    FROM catalog_sales
    WHERE cs_quantity IS NOT NULL AND cs_sales_price IS NOT NULL AND cs_warehouse_sk IS NOT NULL
    UNION ALL
    SELECT ws_sold_date_sk, ws_warehouse_sk, ws_item_sk, ws_quantity, ws_quantity * ws_sales_price, ws_net_profit
    FROM web_sales
    WHERE ws_quantity IS NOT NULL AND ws_sales_price IS NOT NULL AND ws_warehouse_sk IS NOT NULL
),
sales AS (
    SELECT l.warehouse_sk, l.item_sk, d.cal_dt + CAST(7 - isodow(d.cal_dt) AS INTEGER) AS week_end,
           CAST(SUM(COALESCE(l.quantity, 0)) AS BIGINT) AS q,
           CAST(SUM(COALESCE(l.sales_amt, 0)) AS DECIMAL(38,2)) AS amt,
           CAST(SUM(COALESCE(l.net_profit, 0)) AS DECIMAL(38,2)) AS profit
    FROM lines l JOIN date_dim d ON l.sold_date_sk = d.d_date_sk
    GROUP BY ALL
),
stock AS (
    SELECT i.inv_warehouse_sk AS warehouse_sk, i.inv_item_sk AS item_sk,
           d.cal_dt + CAST(7 - isodow(d.cal_dt) AS INTEGER) AS week_end,
           CAST(SUM(i.inv_quantity_on_hand) AS BIGINT) AS inv, AVG(i.inv_quantity_on_hand) AS inv_avg
    FROM inventory i JOIN date_dim d ON i.inv_date_sk = d.d_date_sk
    WHERE i.inv_warehouse_sk IS NOT NULL
    GROUP BY ALL
),
j AS (
    SELECT s.*, COALESCE(t.inv, 0) AS inv, COALESCE(t.inv_avg, 0.0) AS inv_avg
    FROM sales s LEFT JOIN stock t
      ON s.warehouse_sk = t.warehouse_sk AND s.item_sk = t.item_sk AND s.week_end = t.week_end
)
SELECT warehouse_sk, item_sk,
       CAST(strftime(week_end, '%Y%m%d') AS INTEGER) AS date_sk,
       week_end AS calendar_dt,
       CAST(isoyear(week_end) AS INTEGER) AS year_number,
       CAST(weekofyear(week_end) AS INTEGER) AS week_of_year,
       q AS sum_weekly_quantity, amt AS sum_weekly_sales_amt, profit AS sum_weekly_net_profit,
       CAST(sign(q) * ((2 * abs(q) * 1000000 + 7) // 14) / 1000000.0 AS DECIMAL(38,6)) AS avg_qty_per_day,
       inv AS sum_weekly_inv_qty,
       CAST(inv_avg AS DOUBLE) AS avg_daily_inv_qty,
       CASE WHEN q <> 0 THEN CAST(sign(inv) * sign(q) * ((2 * abs(inv) * 1000000 + abs(q)) // (2 * abs(q)))
                                  / 1000000.0 AS DECIMAL(38,6)) END AS wks_supply,
       q <> 0 AND (q < 0 OR inv < q) AS low_stock_flag_for_week
FROM j
)
SELECT item_sk, warehouse_sk, calendar_dt, year_number, week_of_year, sum_weekly_quantity, sum_weekly_inv_qty
FROM fact WHERE low_stock_flag_for_week
