-- Script-style daily fact per warehouse, item and source date key.
WITH lines AS (
    SELECT cs_sold_date_sk AS sold_date_sk, cs_warehouse_sk AS warehouse_sk, cs_item_sk AS item_sk,
           cs_quantity AS quantity, cs_quantity * cs_sales_price AS sales_amt, cs_net_profit AS net_profit
    FROM catalog_sales
    WHERE cs_quantity IS NOT NULL AND cs_sales_price IS NOT NULL AND cs_sold_date_sk IS NOT NULL
    UNION ALL
    SELECT ws_sold_date_sk, ws_warehouse_sk, ws_item_sk, ws_quantity, ws_quantity * ws_sales_price, ws_net_profit
    FROM web_sales
    WHERE ws_quantity IS NOT NULL AND ws_sales_price IS NOT NULL AND ws_sold_date_sk IS NOT NULL
)
SELECT l.warehouse_sk, l.item_sk, l.sold_date_sk, CAST(d.wk_num AS BIGINT) AS sold_wk_num,
       CAST(d.yr_num AS BIGINT) AS sold_yr_num, CAST(SUM(l.quantity) AS BIGINT) AS daily_qty,
       CAST(SUM(l.sales_amt) AS DOUBLE) AS daily_sales_amt, CAST(SUM(l.net_profit) AS DOUBLE) AS daily_net_profit
FROM lines l LEFT JOIN date_dim d ON l.sold_date_sk = d.d_date_sk
GROUP BY l.warehouse_sk, l.item_sk, l.sold_date_sk, d.wk_num, d.yr_num
