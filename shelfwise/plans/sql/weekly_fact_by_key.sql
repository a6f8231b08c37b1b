-- Script-style weekly fact: source Sunday-start weeks, stock totalled per week before the join,
-- positive-quantity weeks only, low stock under one day.
WITH lines AS (
    SELECT cs_sold_date_sk AS sold_date_sk, cs_warehouse_sk AS warehouse_sk, cs_item_sk AS item_sk,
           cs_quantity AS quantity, cs_quantity * cs_sales_price AS sales_amt, cs_net_profit AS net_profit
    FROM catalog_sales
    WHERE cs_quantity IS NOT NULL AND cs_sales_price IS NOT NULL AND cs_sold_date_sk IS NOT NULL
    UNION ALL
    SELECT ws_sold_date_sk, ws_warehouse_sk, ws_item_sk, ws_quantity, ws_quantity * ws_sales_price, ws_net_profit
    FROM web_sales
    WHERE ws_quantity IS NOT NULL AND ws_sales_price IS NOT NULL AND ws_sold_date_sk IS NOT NULL
),
daily AS (
    SELECT l.warehouse_sk, l.item_sk, l.sold_date_sk, d.yr_num, d.wk_num,
           SUM(l.quantity) AS q, SUM(l.sales_amt) AS amt, SUM(l.net_profit) AS profit
    FROM lines l LEFT JOIN date_dim d ON l.sold_date_sk = d.d_date_sk
    GROUP BY l.warehouse_sk, l.item_sk, l.sold_date_sk, d.yr_num, d.wk_num
),
wk AS (
    SELECT warehouse_sk, item_sk, yr_num, wk_num, SUM(q) AS q, SUM(amt) AS amt, SUM(profit) AS profit
    FROM daily GROUP BY warehouse_sk, item_sk, yr_num, wk_num
),
stock AS (
    SELECT i.inv_warehouse_sk AS warehouse_sk, i.inv_item_sk AS item_sk, d.yr_num, d.wk_num, i.inv_quantity_on_hand AS qty
    FROM inventory i JOIN date_dim d ON i.inv_date_sk = d.d_date_sk
),
sundays AS (
    SELECT yr_num, wk_num, MIN(d_date_sk) AS sold_wk_sk FROM date_dim WHERE day_of_wk_num = 0 GROUP BY yr_num, wk_num
),
stock_wk AS (
    SELECT warehouse_sk, item_sk, yr_num, wk_num, SUM(qty) AS inv FROM stock GROUP BY ALL
),
g AS (
    SELECT w.warehouse_sk, w.item_sk, s.sold_wk_sk, w.wk_num, w.yr_num, CAST(w.q AS BIGINT) AS q, w.amt, w.profit,
           CAST(COALESCE(t.inv, 0) AS BIGINT) AS inv
    FROM wk w
    JOIN sundays s ON s.yr_num = w.yr_num AND s.wk_num = w.wk_num
    LEFT JOIN stock_wk t ON t.warehouse_sk = w.warehouse_sk AND t.item_sk = w.item_sk
                        AND t.yr_num = w.yr_num AND t.wk_num = w.wk_num
    WHERE w.q > 0
)
SELECT warehouse_sk, item_sk, sold_wk_sk, CAST(wk_num AS BIGINT) AS sold_wk_num, CAST(yr_num AS BIGINT) AS sold_yr_num,
       q AS sum_qty_wk, CAST(amt AS DOUBLE) AS sum_amt_wk, CAST(profit AS DOUBLE) AS sum_profit_wk,
       CAST(((2 * q * 1000000 + 7) // 14) / 1000000.0 AS DECIMAL(38,6)) AS avg_qty_dy,
       inv AS inv_qty_wk,
       CAST(((2 * inv * 1000000 + q) // (2 * q)) / 1000000.0 AS DECIMAL(38,6)) AS wks_sply,
       q > 7 * inv AS low_stock_flg_wk
FROM g
