-- Row count of every raw table.
SELECT 'catalog_sales' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM catalog_sales
UNION ALL
SELECT 'web_sales' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM web_sales
UNION ALL
SELECT 'inventory' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM inventory
UNION ALL
SELECT 'date_dim' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM date_dim
UNION ALL
SELECT 'item_dim' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM item_dim
UNION ALL
SELECT 'customer_extract' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM customer_extract
UNION ALL
SELECT 'customer_address' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM customer_address
UNION ALL
SELECT 'customer_demographics' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM customer_demographics
UNION ALL
SELECT 'household_demographics' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM household_demographics
UNION ALL
SELECT 'income_band' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM income_band
