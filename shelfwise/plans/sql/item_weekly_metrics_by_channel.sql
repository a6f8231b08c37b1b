-- Weekly sales metrics per item and channel.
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
)
SELECT channel, item_sk, week_end_dt, CAST(SUM(COALESCE(quantity, 0)) AS BIGINT) AS sum_qty_wk,
       CAST(SUM(COALESCE(sales_amt, 0)) AS DECIMAL(38,2)) AS sum_amt_wk,
       CAST(SUM(COALESCE(net_profit, 0)) AS DECIMAL(38,2)) AS sum_profit_wk,
       CASE WHEN 7 <> 0 THEN CAST(sign(SUM(COALESCE(quantity, 0))) * sign(7) * ((2 * abs(SUM(COALESCE(quantity, 0))) * 1000000 + abs(7)) // (2 * abs(7))) / 1000000.0 AS DECIMAL(38,6)) END AS avg_qty_dy
FROM dated GROUP BY channel, item_sk, week_end_dt
