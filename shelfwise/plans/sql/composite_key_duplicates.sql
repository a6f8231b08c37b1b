-- Repeated (order number, item) pairs in each sales table.
SELECT 'catalog_sales' AS table_name, cs_order_number AS order_number, cs_item_sk AS item_sk, CAST(count(*) AS BIGINT) AS occurrences
FROM catalog_sales GROUP BY cs_order_number, cs_item_sk HAVING count(*) > 1
UNION ALL
SELECT 'web_sales', ws_order_number, ws_item_sk, CAST(count(*) AS BIGINT)
FROM web_sales GROUP BY ws_order_number, ws_item_sk HAVING count(*) > 1
