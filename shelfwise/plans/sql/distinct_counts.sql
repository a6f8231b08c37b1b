-- Exact distinct items and customers per table.
SELECT 'catalog_sales' AS table_name, 'cs_item_sk' AS column_name, CAST(count(DISTINCT cs_item_sk) AS BIGINT) AS distinct_count FROM catalog_sales
UNION ALL
SELECT 'catalog_sales' AS table_name, 'cs_bill_customer_sk' AS column_name, CAST(count(DISTINCT cs_bill_customer_sk) AS BIGINT) AS distinct_count FROM catalog_sales
UNION ALL
SELECT 'web_sales' AS table_name, 'ws_item_sk' AS column_name, CAST(count(DISTINCT ws_item_sk) AS BIGINT) AS distinct_count FROM web_sales
UNION ALL
SELECT 'web_sales' AS table_name, 'ws_bill_customer_sk' AS column_name, CAST(count(DISTINCT ws_bill_customer_sk) AS BIGINT) AS distinct_count FROM web_sales
UNION ALL
SELECT 'inventory' AS table_name, 'inv_item_sk' AS column_name, CAST(count(DISTINCT inv_item_sk) AS BIGINT) AS distinct_count FROM inventory
UNION ALL
SELECT 'customer_extract' AS table_name, 'c_customer_sk' AS column_name, CAST(count(DISTINCT c_customer_sk) AS BIGINT) AS distinct_count FROM customer_extract
