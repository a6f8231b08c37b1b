-- Date keys of sales and stock missing from the date dimension, with row counts.
SELECT 'catalog_sales' AS table_name, 'cs_sold_date_sk' AS column_name, cs_sold_date_sk AS date_key, CAST(count(*) AS BIGINT) AS rows FROM catalog_sales WHERE cs_sold_date_sk IS NOT NULL AND cs_sold_date_sk NOT IN (SELECT d_date_sk FROM date_dim) GROUP BY cs_sold_date_sk
UNION ALL
SELECT 'catalog_sales' AS table_name, 'cs_ship_date_sk' AS column_name, cs_ship_date_sk AS date_key, CAST(count(*) AS BIGINT) AS rows FROM catalog_sales WHERE cs_ship_date_sk IS NOT NULL AND cs_ship_date_sk NOT IN (SELECT d_date_sk FROM date_dim) GROUP BY cs_ship_date_sk
UNION ALL
SELECT 'web_sales' AS table_name, 'ws_sold_date_sk' AS column_name, ws_sold_date_sk AS date_key, CAST(count(*) AS BIGINT) AS rows FROM web_sales WHERE ws_sold_date_sk IS NOT NULL AND ws_sold_date_sk NOT IN (SELECT d_date_sk FROM date_dim) GROUP BY ws_sold_date_sk
UNION ALL
SELECT 'inventory' AS table_name, 'inv_date_sk' AS column_name, inv_date_sk AS date_key, CAST(count(*) AS BIGINT) AS rows FROM inventory WHERE inv_date_sk IS NOT NULL AND inv_date_sk NOT IN (SELECT d_date_sk FROM date_dim) GROUP BY inv_date_sk
