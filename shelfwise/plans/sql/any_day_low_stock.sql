-- Item-weeks where one day's sales over all warehouses exceeded the closing stock.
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
closing_item AS (
    SELECT item_sk, week_end_dt, CAST(SUM(closing_qty) AS BIGINT) AS closing_qty, CAST(count(*) AS BIGINT) AS warehouses
    FROM closing GROUP BY item_sk, week_end_dt
),
per_day AS (
    SELECT item_sk, cal_dt, week_end_dt, SUM(quantity) AS q FROM dated WHERE item_sk IS NOT NULL GROUP BY ALL
)
SELECT p.item_sk, p.week_end_dt, CAST(MAX(p.q) AS BIGINT) AS max_daily_quantity,
       CAST(COALESCE(MAX(c.closing_qty), 0) AS BIGINT) AS closing_qty,
       bool_or(p.q > 0 AND p.q > COALESCE(c.closing_qty, 0)) AS low_any_day
FROM per_day p LEFT JOIN closing_item c ON c.item_sk = p.item_sk AND c.week_end_dt = p.week_end_dt
GROUP BY p.item_sk, p.week_end_dt
