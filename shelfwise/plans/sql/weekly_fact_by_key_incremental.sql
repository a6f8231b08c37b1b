-- Script-style weekly procedure: drop the last loaded week key, append distinct groups whose first key is at or after it.
WITH lines AS (
    SELECT cs_sold_date_sk AS sold_date_sk, cs_warehouse_sk AS warehouse_sk, cs_item_sk AS item_sk,
           cs_quantity AS quantity, cs_quantity * cs_sales_price AS sales_amt, cs_net_profit AS net_profit,
           _extracted_at
    FROM catalog_sales
    WHERE cs_quantity IS NOT NULL AND cs_sales_price IS NOT NULL AND cs_sold_date_sk IS NOT NULL
    UNION ALL
    SELECT ws_sold_date_sk, ws_warehouse_sk, ws_item_sk, ws_quantity, ws_quantity * ws_sales_price, ws_net_profit,
           _extracted_at
    FROM web_sales
    WHERE ws_quantity IS NOT NULL AND ws_sales_price IS NOT NULL AND ws_sold_date_sk IS NOT NULL
),
prior_daily AS (
    SELECT l.warehouse_sk, l.item_sk, l.sold_date_sk, d.yr_num, d.wk_num,
           SUM(l.quantity) AS q, SUM(l.sales_amt) AS amt, SUM(l.net_profit) AS profit
    FROM lines l LEFT JOIN date_dim d ON l.sold_date_sk = d.d_date_sk
    WHERE l._extracted_at < TIMESTAMP '2025-01-01 00:00:00'
    GROUP BY l.warehouse_sk, l.item_sk, l.sold_date_sk, d.yr_num, d.wk_num
),
prior_wk AS (
    SELECT warehouse_sk, item_sk, yr_num, wk_num, SUM(q) AS q, SUM(amt) AS amt, SUM(profit) AS profit, MIN(sold_date_sk) AS first_key
    FROM prior_daily GROUP BY warehouse_sk, item_sk, yr_num, wk_num
),
prior_stock AS (
    SELECT i.inv_warehouse_sk AS warehouse_sk, i.inv_item_sk AS item_sk, d.yr_num, d.wk_num, i.inv_quantity_on_hand AS qty
    FROM inventory i JOIN date_dim d ON i.inv_date_sk = d.d_date_sk
),
prior_sundays AS (
    SELECT yr_num, wk_num, MIN(d_date_sk) AS sold_wk_sk FROM date_dim WHERE day_of_wk_num = 0 GROUP BY yr_num, wk_num
),
prior_stock_wk AS (
    SELECT warehouse_sk, item_sk, yr_num, wk_num, SUM(qty) AS inv FROM prior_stock GROUP BY ALL
),
prior_g AS (
    SELECT w.warehouse_sk, w.item_sk, s.sold_wk_sk, w.wk_num, w.yr_num, CAST(w.q AS BIGINT) AS q, w.amt, w.profit,
           CAST(COALESCE(t.inv, 0) AS BIGINT) AS inv, w.first_key
    FROM prior_wk w
    JOIN prior_sundays s ON s.yr_num = w.yr_num AND s.wk_num = w.wk_num
    LEFT JOIN prior_stock_wk t ON t.warehouse_sk = w.warehouse_sk AND t.item_sk = w.item_sk
                        AND t.yr_num = w.yr_num AND t.wk_num = w.wk_num
    WHERE w.q > 0
),
prior AS (SELECT warehouse_sk, item_sk, sold_wk_sk, CAST(wk_num AS BIGINT) AS sold_wk_num, CAST(yr_num AS BIGINT) AS sold_yr_num,
       q AS sum_qty_wk, CAST(amt AS DOUBLE) AS sum_amt_wk, CAST(profit AS DOUBLE) AS sum_profit_wk,
       CAST(((2 * q * 1000000 + 7) // 14) / 1000000.0 AS DECIMAL(38,6)) AS avg_qty_dy,
       inv AS inv_qty_wk,
       CAST(((2 * inv * 1000000 + q) // (2 * q)) / 1000000.0 AS DECIMAL(38,6)) AS wks_sply,
       q > 7 * inv AS low_stock_flg_wk, first_key
FROM prior_g
),
full_fact_daily AS (
    SELECT l.warehouse_sk, l.item_sk, l.sold_date_sk, d.yr_num, d.wk_num,
           SUM(l.quantity) AS q, SUM(l.sales_amt) AS amt, SUM(l.net_profit) AS profit
    FROM lines l LEFT JOIN date_dim d ON l.sold_date_sk = d.d_date_sk
    WHERE TRUE
    GROUP BY l.warehouse_sk, l.item_sk, l.sold_date_sk, d.yr_num, d.wk_num
),
full_fact_wk AS (
    SELECT warehouse_sk, item_sk, yr_num, wk_num, SUM(q) AS q, SUM(amt) AS amt, SUM(profit) AS profit, MIN(sold_date_sk) AS first_key
    FROM full_fact_daily GROUP BY warehouse_sk, item_sk, yr_num, wk_num
),
full_fact_stock AS (
    SELECT i.inv_warehouse_sk AS warehouse_sk, i.inv_item_sk AS item_sk, d.yr_num, d.wk_num, i.inv_quantity_on_hand AS qty
    FROM inventory i JOIN date_dim d ON i.inv_date_sk = d.d_date_sk
),
full_fact_sundays AS (
    SELECT yr_num, wk_num, MIN(d_date_sk) AS sold_wk_sk FROM date_dim WHERE day_of_wk_num = 0 GROUP BY yr_num, wk_num
),
full_fact_stock_wk AS (
    SELECT warehouse_sk, item_sk, yr_num, wk_num, SUM(qty) AS inv FROM full_fact_stock GROUP BY ALL
),
full_fact_g AS (
    SELECT w.warehouse_sk, w.item_sk, s.sold_wk_sk, w.wk_num, w.yr_num, CAST(w.q AS BIGINT) AS q, w.amt, w.profit,
           CAST(COALESCE(t.inv, 0) AS BIGINT) AS inv, w.first_key
    FROM full_fact_wk w
    JOIN full_fact_sundays s ON s.yr_num = w.yr_num AND s.wk_num = w.wk_num
    LEFT JOIN full_fact_stock_wk t ON t.warehouse_sk = w.warehouse_sk AND t.item_sk = w.item_sk
                        AND t.yr_num = w.yr_num AND t.wk_num = w.wk_num
    WHERE w.q > 0
),
full_fact AS (SELECT warehouse_sk, item_sk, sold_wk_sk, CAST(wk_num AS BIGINT) AS sold_wk_num, CAST(yr_num AS BIGINT) AS sold_yr_num,
       q AS sum_qty_wk, CAST(amt AS DOUBLE) AS sum_amt_wk, CAST(profit AS DOUBLE) AS sum_profit_wk,
       CAST(((2 * q * 1000000 + 7) // 14) / 1000000.0 AS DECIMAL(38,6)) AS avg_qty_dy,
       inv AS inv_qty_wk,
       CAST(((2 * inv * 1000000 + q) // (2 * q)) / 1000000.0 AS DECIMAL(38,6)) AS wks_sply,
       q > 7 * inv AS low_stock_flg_wk, first_key
FROM full_fact_g
),
mark AS (SELECT COALESCE(MAX(sold_wk_sk), 0) AS m FROM prior)
SELECT * EXCLUDE (first_key) FROM prior WHERE sold_wk_sk <> (SELECT m FROM mark)
UNION ALL
SELECT DISTINCT * EXCLUDE (first_key) FROM full_fact WHERE first_key >= (SELECT m FROM mark)
