-- Overlaps of spare and lacking units, both laid out by warehouse, per item and week.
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
demand AS (
    SELECT item_sk, warehouse_sk, cal_dt + CAST(7 - isodow(cal_dt) AS INT) AS week, greatest(sum(quantity), 0) AS qty
    FROM sales WHERE cal_dt IS NOT NULL AND item_sk IS NOT NULL GROUP BY ALL
),
stock AS (
    SELECT inv_item_sk AS item_sk, inv_warehouse_sk AS warehouse_sk, cal_dt + CAST(7 - isodow(cal_dt) AS INT) AS week, inv_quantity_on_hand AS qty
    FROM inventory JOIN date_dim ON inv_date_sk = d_date_sk WHERE inv_warehouse_sk IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY item_sk, warehouse_sk, week ORDER BY cal_dt DESC, inv_date_sk DESC, qty DESC) = 1
),
net AS (
    SELECT item_sk, week, warehouse_sk, coalesce(s.qty, 0) - coalesce(d.qty, 0) AS n FROM stock s FULL JOIN demand d USING (item_sk, week, warehouse_sk)
),
spare AS (SELECT *, sum(n) OVER (PARTITION BY item_sk, week ORDER BY warehouse_sk) AS until FROM net WHERE n > 0),
lacking AS (SELECT item_sk, week, warehouse_sk, -n AS n, sum(-n) OVER (PARTITION BY item_sk, week ORDER BY warehouse_sk) AS until FROM net WHERE n < 0)
SELECT s.item_sk, s.week AS week_end_dt, s.warehouse_sk AS from_warehouse_sk, l.warehouse_sk AS to_warehouse_sk,
       CAST(least(s.until, l.until) - greatest(s.until - s.n, l.until - l.n) AS BIGINT) AS transfer_qty
FROM spare s JOIN lacking l ON s.item_sk = l.item_sk AND s.week = l.week AND s.until - s.n < l.until AND l.until - l.n < s.until
