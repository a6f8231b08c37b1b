-- Latest stock count of every warehouse and item, its value, and the days since the item last sold there.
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
counts AS (
    SELECT inv_warehouse_sk AS warehouse_sk, inv_item_sk AS item_sk, cal_dt, inv_quantity_on_hand AS qty,
           row_number() OVER (PARTITION BY inv_warehouse_sk, inv_item_sk ORDER BY cal_dt DESC, inv_date_sk DESC, inv_quantity_on_hand DESC) AS place
    FROM inventory JOIN date_dim ON inv_date_sk = d_date_sk WHERE inv_warehouse_sk IS NOT NULL
),
sold AS (SELECT warehouse_sk, item_sk, max(cal_dt) AS last_sale_dt FROM sales WHERE quantity > 0 GROUP BY ALL)
SELECT c.warehouse_sk, c.item_sk, c.cal_dt AS closing_dt, c.qty AS closing_qty, CAST(c.qty * i_current_price AS DECIMAL(38,2)) AS stock_value, last_sale_dt,
       CAST(greatest(date_diff('day', last_sale_dt, (SELECT max(cal_dt) FROM counts)), CASE WHEN last_sale_dt IS NOT NULL THEN 0 END) AS INT) AS idle_days
FROM counts c LEFT JOIN sold s ON c.warehouse_sk = s.warehouse_sk AND c.item_sk = s.item_sk LEFT JOIN item_dim ON c.item_sk = i_item_sk
WHERE place = 1 AND c.qty > 0
