-- Each stock count against the one before it and the sales after that one up to the count.
WITH sales AS (
    SELECT 'catalog' AS channel, cs_order_number AS order_number, cs_bill_customer_sk AS customer_sk, cs_item_sk AS item_sk, cs_warehouse_sk AS warehouse_sk,
           cs_quantity AS quantity, cs_quantity * cs_sales_price AS amount, d.cal_dt
    FROM catalog_sales LEFT JOIN date_dim d ON cs_sold_date_sk = d_date_sk
    WHERE cs_quantity IS NOT NULL AND cs_sales_price IS NOT NULL AND cs_warehouse_sk IS NOT NULL
    UNION ALL
    SELECT 'web', ws_order_number, ws_bill_customer_sk, ws_item_sk, ws_warehouse_sk, ws_quantity, ws_quantity * ws_sales_price, d.cal_dt
    FROM web_sales LEFT JOIN date_dim d ON ws_sold_date_sk = d_date_sk
    WHERE ws_quantity IS NOT NULL AND ws_sales_price IS NOT NULL AND ws_warehouse_sk IS NOT NULL
),
counts AS (
    SELECT inv_warehouse_sk AS warehouse_sk, inv_item_sk AS item_sk, cal_dt AS count_dt, CAST(inv_quantity_on_hand AS BIGINT) AS counted_qty
    FROM inventory JOIN date_dim ON inv_date_sk = d_date_sk WHERE inv_warehouse_sk IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY inv_warehouse_sk, inv_item_sk, cal_dt ORDER BY inv_date_sk DESC, inv_quantity_on_hand DESC) = 1
),
pairs AS (
    SELECT *, lag(count_dt) OVER w AS prior_dt, lag(counted_qty) OVER w AS prior_qty FROM counts
    WINDOW w AS (PARTITION BY warehouse_sk, item_sk ORDER BY count_dt)
),
between_counts AS (
    SELECT p.warehouse_sk, p.item_sk, p.count_dt, sum(s.quantity) AS sold
    FROM pairs p JOIN sales s ON s.warehouse_sk = p.warehouse_sk AND s.item_sk = p.item_sk AND s.cal_dt > p.prior_dt AND s.cal_dt <= p.count_dt GROUP BY ALL
)
SELECT warehouse_sk, item_sk, count_dt, counted_qty, prior_dt, prior_qty,
       CAST(CASE WHEN prior_dt IS NOT NULL THEN coalesce(sold, 0) END AS BIGINT) AS sold_qty,
       CAST(counted_qty - (prior_qty - coalesce(sold, 0)) AS BIGINT) AS difference_qty
FROM pairs LEFT JOIN between_counts USING (warehouse_sk, item_sk, count_dt)
