-- Days of stock cover per warehouse and ISO week: closing stock over the average daily quantity sold.
WITH lines AS (
    SELECT 'catalog' AS channel, cs_sold_date_sk AS sold_date_sk, cs_warehouse_sk AS warehouse_sk,
           cs_item_sk AS item_sk, cs_quantity AS quantity, cs_quantity * cs_sales_price AS sales_amt,
           cs_net_profit AS net_profit
    FROM catalog_sales
    WHERE cs_quantity IS NOT NULL AND cs_sales_price IS NOT NULL AND cs_warehouse_sk IS NOT NULL
    UNION ALL
    SELECT 'web', ws_sold_date_sk, ws_warehouse_sk, ws_item_sk, ws_quantity, ws_quantity * ws_sales_price, ws_net_profit
    FROM web_sales
    WHERE ws_quantity IS NOT NULL AND ws_sales_price IS NOT NULL AND ws_warehouse_sk IS NOT NULL
),
dated AS (
    SELECT l.*, d.cal_dt, d.cal_dt + CAST(7 - isodow(d.cal_dt) AS INTEGER) AS week_end_dt
    FROM lines l JOIN date_dim d ON l.sold_date_sk = d.d_date_sk
),
counts AS (
    SELECT i.inv_warehouse_sk AS warehouse_sk, i.inv_item_sk AS item_sk, i.inv_date_sk, d.cal_dt,
           i.inv_quantity_on_hand AS qty, d.cal_dt + CAST(7 - isodow(d.cal_dt) AS INTEGER) AS week_end_dt
    FROM inventory i JOIN date_dim d ON i.inv_date_sk = d.d_date_sk
    WHERE i.inv_warehouse_sk IS NOT NULL
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY warehouse_sk, item_sk, week_end_dt
                                 ORDER BY cal_dt DESC, inv_date_sk DESC, qty DESC) AS rn,
           count(*) OVER (PARTITION BY warehouse_sk, item_sk, week_end_dt) AS n
    FROM counts
),
closing AS (
    SELECT warehouse_sk, item_sk, week_end_dt, CAST(isoyear(week_end_dt) AS INTEGER) AS year_number,
           CAST(weekofyear(week_end_dt) AS INTEGER) AS week_of_year, cal_dt AS closing_dt,
           CAST(qty AS BIGINT) AS closing_qty, CAST(n AS BIGINT) AS counts
    FROM ranked WHERE rn = 1
),
wh AS (
    SELECT warehouse_sk, week_end_dt, CAST(SUM(closing_qty) AS BIGINT) AS closing_qty FROM closing GROUP BY ALL
),
sold AS (
    SELECT warehouse_sk, week_end_dt, CAST(SUM(COALESCE(quantity, 0)) AS BIGINT) AS q FROM dated GROUP BY ALL
),
j AS (
    SELECT COALESCE(s.warehouse_sk, w.warehouse_sk) AS warehouse_sk, COALESCE(s.week_end_dt, w.week_end_dt) AS week_end_dt,
           CAST(COALESCE(w.closing_qty, 0) AS BIGINT) AS closing_qty, CAST(COALESCE(s.q, 0) AS BIGINT) AS sum_qty_wk
    FROM sold s FULL OUTER JOIN wh w ON s.warehouse_sk = w.warehouse_sk AND s.week_end_dt = w.week_end_dt
)
SELECT warehouse_sk, week_end_dt, closing_qty, sum_qty_wk, CASE WHEN sum_qty_wk <> 0 THEN CAST(sign((7 * closing_qty)) * sign(sum_qty_wk) * ((2 * abs((7 * closing_qty)) * 1000000 + abs(sum_qty_wk)) // (2 * abs(sum_qty_wk))) / 1000000.0 AS DECIMAL(38,6)) END AS days_of_cover FROM j
