-- The model weekly fact as written: calendar-year week groups labelled by their earliest Sunday, average per selling day.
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
daily AS (
    SELECT l.warehouse_sk, l.item_sk, d.cal_dt, SUM(l.quantity) AS q, SUM(l.sales_amt) AS amt, SUM(l.net_profit) AS profit
    FROM lines l JOIN date_dim d ON l.sold_date_sk = d.d_date_sk
    GROUP BY l.warehouse_sk, l.item_sk, d.cal_dt
),
sales AS (
    SELECT warehouse_sk, item_sk, year(cal_dt) AS y, weekofyear(cal_dt) AS wk,
           CAST(SUM(COALESCE(q, 0)) AS BIGINT) AS q, CAST(SUM(COALESCE(amt, 0)) AS DECIMAL(38,2)) AS amt,
           CAST(SUM(COALESCE(profit, 0)) AS DECIMAL(38,2)) AS profit, count(*) AS days
    FROM daily GROUP BY ALL
),
cal AS (SELECT CAST(generate_series AS DATE) AS d FROM generate_series(TIMESTAMP '1990-01-01', TIMESTAMP '2030-12-31', INTERVAL 1 DAY)),
anchors AS (SELECT year(d) AS y, weekofyear(d) AS wk, MIN(d) AS anchor FROM cal WHERE dayofweek(d) = 0 GROUP BY ALL),
stock AS (
    SELECT i.inv_warehouse_sk AS warehouse_sk, i.inv_item_sk AS item_sk, year(d.cal_dt) AS y, weekofyear(d.cal_dt) AS wk,
           CAST(SUM(i.inv_quantity_on_hand) AS BIGINT) AS inv, AVG(i.inv_quantity_on_hand) AS inv_avg
    FROM inventory i JOIN date_dim d ON i.inv_date_sk = d.d_date_sk
    WHERE i.inv_warehouse_sk IS NOT NULL GROUP BY ALL
),
j AS (
    SELECT s.*, a.anchor, COALESCE(t.inv, 0) AS inv, COALESCE(t.inv_avg, 0.0) AS inv_avg
    FROM sales s JOIN anchors a ON a.y = s.y AND a.wk = s.wk
    LEFT JOIN stock t ON t.warehouse_sk = s.warehouse_sk AND t.item_sk = s.item_sk AND t.y = s.y AND t.wk = s.wk
)
SELECT warehouse_sk, item_sk, CAST(strftime(anchor, '%Y%m%d') AS INTEGER) AS date_sk, anchor AS calendar_dt,
       CAST(y AS INTEGER) AS year_number, CAST(wk AS INTEGER) AS week_of_year,
       q AS sum_weekly_quantity, amt AS sum_weekly_sales_amt, profit AS sum_weekly_net_profit,
       CASE WHEN (7 * days) <> 0 THEN CAST(sign(q) * sign((7 * days)) * ((2 * abs(q) * 1000000 + abs((7 * days))) // (2 * abs((7 * days)))) / 1000000.0 AS DECIMAL(38,6)) END AS avg_qty_per_day,
       inv AS sum_weekly_inv_qty, CAST(inv_avg AS DOUBLE) AS avg_daily_inv_qty,
       CASE WHEN q <> 0 THEN CAST(sign(inv) * sign(q) * ((2 * abs(inv) * 1000000 + abs(q)) // (2 * abs(q))) / 1000000.0 AS DECIMAL(38,6)) END AS wks_supply,
       q <> 0 AND (q < 0 OR inv < q) AS low_stock_flag_for_week
FROM j
