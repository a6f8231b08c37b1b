-- Values repeated in columns declared unique; customers within the latest extract.
SELECT 'date_dim' AS table_name, 'd_date_sk' AS column_name, CAST(d_date_sk AS VARCHAR) AS value, CAST(count(*) AS BIGINT) AS occurrences FROM date_dim x WHERE d_date_sk IS NOT NULL GROUP BY d_date_sk HAVING count(*) > 1
UNION ALL
SELECT 'date_dim' AS table_name, 'cal_dt' AS column_name, strftime(cal_dt, '%Y-%m-%d') AS value, CAST(count(*) AS BIGINT) AS occurrences FROM date_dim x WHERE cal_dt IS NOT NULL GROUP BY cal_dt HAVING count(*) > 1
UNION ALL
SELECT 'item_dim' AS table_name, 'i_item_sk' AS column_name, CAST(i_item_sk AS VARCHAR) AS value, CAST(count(*) AS BIGINT) AS occurrences FROM item_dim x WHERE i_item_sk IS NOT NULL GROUP BY i_item_sk HAVING count(*) > 1
UNION ALL
SELECT 'customer_address' AS table_name, 'ca_address_sk' AS column_name, CAST(ca_address_sk AS VARCHAR) AS value, CAST(count(*) AS BIGINT) AS occurrences FROM customer_address x WHERE ca_address_sk IS NOT NULL GROUP BY ca_address_sk HAVING count(*) > 1
UNION ALL
SELECT 'customer_extract' AS table_name, 'c_customer_sk' AS column_name, CAST(c_customer_sk AS VARCHAR) AS value, CAST(count(*) AS BIGINT) AS occurrences FROM (SELECT * FROM customer_extract WHERE _extracted_at = (SELECT MAX(_extracted_at) FROM customer_extract)) x WHERE c_customer_sk IS NOT NULL GROUP BY c_customer_sk HAVING count(*) > 1
