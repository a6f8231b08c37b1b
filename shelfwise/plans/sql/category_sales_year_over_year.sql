-- Weekly sales per item category and the same ISO week of the year before.
WITH sales AS (
    SELECT 'catalog' AS channel, cs_order_number AS order_number, cs_bill_customer_sk AS customer_sk, cs_item_sk AS item_sk, cs_warehouse_sk AS warehouse_sk,
           cs_quantity AS quantity, cs_quantity * cs_sales_price AS amount, cs_net_profit AS profit, d.cal_dt
    FROM catalog_sales LEFT JOIN date_dim d ON cs_sold_date_sk = d_date_sk
    WHERE cs_quantity IS NOT NULL AND cs_sales_price IS NOT NULL AND cs_warehouse_sk IS NOT NULL
    UNION ALL
    SELECT 'web', ws_order_number, ws_bill_customer_sk, ws_item_sk, ws_warehouse_sk, ws_quantity, ws_quantity * ws_sales_price, ws_net_profit, d.cal_dt
    FROM web_sales LEFT JOIN date_dim d ON ws_sold_date_sk = d_date_sk
    WHERE ws_quantity IS NOT NULL AND ws_sales_price IS NOT NULL AND ws_warehouse_sk IS NOT NULL
),
weeks AS (
    SELECT i_category AS category, CAST(cal_dt + CAST(7 - isodow(cal_dt) AS INT) AS DATE) AS week_end_dt, count(DISTINCT item_sk) AS items,
           CAST(sum(quantity) AS BIGINT) AS sum_qty_wk, sum(amount) AS sum_amt_wk, sum(coalesce(profit, 0)) AS sum_profit_wk
    FROM sales LEFT JOIN item_dim ON item_sk = i_item_sk WHERE cal_dt IS NOT NULL GROUP BY ALL
)
SELECT w.*, p.sum_amt_wk AS prior_amt_wk,
       CASE WHEN p.sum_amt_wk > 0 THEN CAST(round(CAST((w.sum_amt_wk - p.sum_amt_wk) AS DOUBLE) / CAST(p.sum_amt_wk AS DOUBLE), 6) AS DECIMAL(38,6)) END AS amt_growth
FROM weeks w LEFT JOIN weeks p ON w.category IS NOT DISTINCT FROM p.category
    AND week(w.week_end_dt) = week(p.week_end_dt) AND isoyear(w.week_end_dt) = isoyear(p.week_end_dt) + 1
