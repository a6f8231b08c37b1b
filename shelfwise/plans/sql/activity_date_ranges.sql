-- First and last matched calendar dates of sales, shipments and stock counts.
SELECT 'catalog_sales' AS table_name, 'cs_sold_date_sk' AS column_name, MIN(d.cal_dt) AS first_dt, MAX(d.cal_dt) AS last_dt, CAST(count(*) AS BIGINT) AS matched_rows FROM catalog_sales x JOIN date_dim d ON x.cs_sold_date_sk = d.d_date_sk
UNION ALL
SELECT 'catalog_sales' AS table_name, 'cs_ship_date_sk' AS column_name, MIN(d.cal_dt) AS first_dt, MAX(d.cal_dt) AS last_dt, CAST(count(*) AS BIGINT) AS matched_rows FROM catalog_sales x JOIN date_dim d ON x.cs_ship_date_sk = d.d_date_sk
UNION ALL
SELECT 'web_sales' AS table_name, 'ws_sold_date_sk' AS column_name, MIN(d.cal_dt) AS first_dt, MAX(d.cal_dt) AS last_dt, CAST(count(*) AS BIGINT) AS matched_rows FROM web_sales x JOIN date_dim d ON x.ws_sold_date_sk = d.d_date_sk
UNION ALL
SELECT 'inventory' AS table_name, 'inv_date_sk' AS column_name, MIN(d.cal_dt) AS first_dt, MAX(d.cal_dt) AS last_dt, CAST(count(*) AS BIGINT) AS matched_rows FROM inventory x JOIN date_dim d ON x.inv_date_sk = d.d_date_sk
