-- The ten items that share the largest part of their orders with each item.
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
held AS (SELECT DISTINCT channel, order_number, item_sk FROM sales WHERE item_sk IS NOT NULL AND quantity > 0),
orders AS (SELECT item_sk, count(*) AS n FROM held GROUP BY item_sk),
pairs AS (
    SELECT a.item_sk, b.item_sk AS other_item_sk, count(*) AS orders_together
    FROM held a JOIN held b ON a.channel = b.channel AND a.order_number = b.order_number AND a.item_sk <> b.item_sk GROUP BY ALL
),
rated AS (
    SELECT p.*, orders_together / CAST(x.n + y.n - orders_together AS DOUBLE) AS affinity
    FROM pairs p JOIN orders x ON x.item_sk = p.item_sk JOIN orders y ON y.item_sk = p.other_item_sk
)
SELECT item_sk, CAST(row_number() OVER (PARTITION BY item_sk ORDER BY affinity DESC, orders_together DESC, other_item_sk) AS INT) AS position,
       other_item_sk, orders_together, affinity
FROM rated QUALIFY position <= 10
