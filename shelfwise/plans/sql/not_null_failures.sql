-- NULL counts in the required key columns, with a pass flag.
SELECT 'catalog_sales' AS table_name, 'cs_sold_date_sk' AS column_name, CAST(count(*) FILTER (WHERE cs_sold_date_sk IS NULL) AS BIGINT) AS failures, count(*) FILTER (WHERE cs_sold_date_sk IS NULL) = 0 AS passed FROM catalog_sales
UNION ALL
SELECT 'catalog_sales' AS table_name, 'cs_warehouse_sk' AS column_name, CAST(count(*) FILTER (WHERE cs_warehouse_sk IS NULL) AS BIGINT) AS failures, count(*) FILTER (WHERE cs_warehouse_sk IS NULL) = 0 AS passed FROM catalog_sales
UNION ALL
SELECT 'catalog_sales' AS table_name, 'cs_item_sk' AS column_name, CAST(count(*) FILTER (WHERE cs_item_sk IS NULL) AS BIGINT) AS failures, count(*) FILTER (WHERE cs_item_sk IS NULL) = 0 AS passed FROM catalog_sales
UNION ALL
SELECT 'web_sales' AS table_name, 'ws_sold_date_sk' AS column_name, CAST(count(*) FILTER (WHERE ws_sold_date_sk IS NULL) AS BIGINT) AS failures, count(*) FILTER (WHERE ws_sold_date_sk IS NULL) = 0 AS passed FROM web_sales
UNION ALL
SELECT 'web_sales' AS table_name, 'ws_warehouse_sk' AS column_name, CAST(count(*) FILTER (WHERE ws_warehouse_sk IS NULL) AS BIGINT) AS failures, count(*) FILTER (WHERE ws_warehouse_sk IS NULL) = 0 AS passed FROM web_sales
UNION ALL
SELECT 'web_sales' AS table_name, 'ws_item_sk' AS column_name, CAST(count(*) FILTER (WHERE ws_item_sk IS NULL) AS BIGINT) AS failures, count(*) FILTER (WHERE ws_item_sk IS NULL) = 0 AS passed FROM web_sales
UNION ALL
SELECT 'inventory' AS table_name, 'inv_warehouse_sk' AS column_name, CAST(count(*) FILTER (WHERE inv_warehouse_sk IS NULL) AS BIGINT) AS failures, count(*) FILTER (WHERE inv_warehouse_sk IS NULL) = 0 AS passed FROM inventory
UNION ALL
SELECT 'customer_extract' AS table_name, 'c_customer_sk' AS column_name, CAST(count(*) FILTER (WHERE c_customer_sk IS NULL) AS BIGINT) AS failures, count(*) FILTER (WHERE c_customer_sk IS NULL) = 0 AS passed FROM customer_extract
UNION ALL
SELECT 'date_dim' AS table_name, 'd_date_sk' AS column_name, CAST(count(*) FILTER (WHERE d_date_sk IS NULL) AS BIGINT) AS failures, count(*) FILTER (WHERE d_date_sk IS NULL) = 0 AS passed FROM date_dim
