-- NULLs in every column of every raw table, with the table's row count.
SELECT 'catalog_sales' AS table_name, 'cs_order_number' AS column_name, CAST(count(*) FILTER (WHERE "cs_order_number" IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS rows FROM catalog_sales
UNION ALL
SELECT 'catalog_sales' AS table_name, 'cs_sold_date_sk' AS column_name, CAST(count(*) FILTER (WHERE "cs_sold_date_sk" IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS rows FROM catalog_sales
UNION ALL
SELECT 'catalog_sales' AS table_name, 'cs_ship_date_sk' AS column_name, CAST(count(*) FILTER (WHERE "cs_ship_date_sk" IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS rows FROM catalog_sales
UNION ALL
SELECT 'catalog_sales' AS table_name, 'cs_warehouse_sk' AS column_name, CAST(count(*) FILTER (WHERE "cs_warehouse_sk" IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS rows FROM catalog_sales
UNION ALL
SELECT 'catalog_sales' AS table_name, 'cs_bill_customer_sk' AS column_name, CAST(count(*) FILTER (WHERE "cs_bill_customer_sk" IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS rows FROM catalog_sales
UNION ALL
SELECT 'catalog_sales' AS table_name, 'cs_item_sk' AS column_name, CAST(count(*) FILTER (WHERE "cs_item_sk" IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS rows FROM catalog_sales
UNION ALL
SELECT 'catalog_sales' AS table_name, 'cs_quantity' AS column_name, CAST(count(*) FILTER (WHERE "cs_quantity" IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS rows FROM catalog_sales
UNION ALL
SELECT 'catalog_sales' AS table_name, 'cs_sales_price' AS column_name, CAST(count(*) FILTER (WHERE "cs_sales_price" IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS rows FROM catalog_sales
UNION ALL
SELECT 'catalog_sales' AS table_name, 'cs_net_profit' AS column_name, CAST(count(*) FILTER (WHERE "cs_net_profit" IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS rows FROM catalog_sales
UNION ALL
SELECT 'catalog_sales' AS table_name, '_extracted_at' AS column_name, CAST(count(*) FILTER (WHERE "_extracted_at" IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS rows FROM catalog_sales
UNION ALL
SELECT 'web_sales' AS table_name, 'ws_order_number' AS column_name, CAST(count(*) FILTER (WHERE "ws_order_number" IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS rows FROM web_sales
UNION ALL
SELECT 'web_sales' AS table_name, 'ws_sold_date_sk' AS column_name, CAST(count(*) FILTER (WHERE "ws_sold_date_sk" IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS rows FROM web_sales
UNION ALL
SELECT 'web_sales' AS table_name, 'ws_warehouse_sk' AS column_name, CAST(count(*) FILTER (WHERE "ws_warehouse_sk" IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS rows FROM web_sales
UNION ALL
SELECT 'web_sales' AS table_name, 'ws_bill_customer_sk' AS column_name, CAST(count(*) FILTER (WHERE "ws_bill_customer_sk" IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS rows FROM web_sales
UNION ALL
SELECT 'web_sales' AS table_name, 'ws_item_sk' AS column_name, CAST(count(*) FILTER (WHERE "ws_item_sk" IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS rows FROM web_sales
UNION ALL
SELECT 'web_sales' AS table_name, 'ws_quantity' AS column_name, CAST(count(*) FILTER (WHERE "ws_quantity" IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS rows FROM web_sales
UNION ALL
SELECT 'web_sales' AS table_name, 'ws_sales_price' AS column_name, CAST(count(*) FILTER (WHERE "ws_sales_price" IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS rows FROM web_sales
UNION ALL
SELECT 'web_sales' AS table_name, 'ws_net_profit' AS column_name, CAST(count(*) FILTER (WHERE "ws_net_profit" IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS rows FROM web_sales
UNION ALL
SELECT 'web_sales' AS table_name, '_extracted_at' AS column_name, CAST(count(*) FILTER (WHERE "_extracted_at" IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS rows FROM web_sales
UNION ALL
SELECT 'inventory' AS table_name, 'inv_date_sk' AS column_name, CAST(count(*) FILTER (WHERE "inv_date_sk" IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS rows FROM inventory
UNION ALL
SELECT 'inventory' AS table_name, 'inv_item_sk' AS column_name, CAST(count(*) FILTER (WHERE "inv_item_sk" IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS rows FROM inventory
UNION ALL
SELECT 'inventory' AS table_name, 'inv_quantity_on_hand' AS column_name, CAST(count(*) FILTER (WHERE "inv_quantity_on_hand" IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS rows FROM inventory
UNION ALL
SELECT 'inventory' AS table_name, 'inv_warehouse_sk' AS column_name, CAST(count(*) FILTER (WHERE "inv_warehouse_sk" IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS rows FROM inventory
UNION ALL
SELECT 'date_dim' AS table_name, 'd_date_sk' AS column_name, CAST(count(*) FILTER (WHERE "d_date_sk" IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS rows FROM date_dim
UNION ALL
SELECT 'date_dim' AS table_name, 'cal_dt' AS column_name, CAST(count(*) FILTER (WHERE "cal_dt" IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS rows FROM date_dim
UNION ALL
SELECT 'date_dim' AS table_name, 'yr_num' AS column_name, CAST(count(*) FILTER (WHERE "yr_num" IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS rows FROM date_dim
UNION ALL
SELECT 'date_dim' AS table_name, 'wk_num' AS column_name, CAST(count(*) FILTER (WHERE "wk_num" IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS rows FROM date_dim
UNION ALL
SELECT 'date_dim' AS table_name, 'day_of_wk_num' AS column_name, CAST(count(*) FILTER (WHERE "day_of_wk_num" IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS rows FROM date_dim
UNION ALL
SELECT 'item_dim' AS table_name, 'i_item_sk' AS column_name, CAST(count(*) FILTER (WHERE "i_item_sk" IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS rows FROM item_dim
UNION ALL
SELECT 'item_dim' AS table_name, 'i_item_id' AS column_name, CAST(count(*) FILTER (WHERE "i_item_id" IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS rows FROM item_dim
UNION ALL
SELECT 'item_dim' AS table_name, 'i_product_name' AS column_name, CAST(count(*) FILTER (WHERE "i_product_name" IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS rows FROM item_dim
UNION ALL
SELECT 'item_dim' AS table_name, 'i_category' AS column_name, CAST(count(*) FILTER (WHERE "i_category" IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS rows FROM item_dim
UNION ALL
SELECT 'item_dim' AS table_name, 'i_brand' AS column_name, CAST(count(*) FILTER (WHERE "i_brand" IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS rows FROM item_dim
UNION ALL
SELECT 'item_dim' AS table_name, 'i_current_price' AS column_name, CAST(count(*) FILTER (WHERE "i_current_price" IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS rows FROM item_dim
UNION ALL
SELECT 'customer_extract' AS table_name, 'c_customer_sk' AS column_name, CAST(count(*) FILTER (WHERE "c_customer_sk" IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS rows FROM customer_extract
UNION ALL
SELECT 'customer_extract' AS table_name, 'c_customer_id' AS column_name, CAST(count(*) FILTER (WHERE "c_customer_id" IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS rows FROM customer_extract
UNION ALL
SELECT 'customer_extract' AS table_name, 'c_current_cdemo_sk' AS column_name, CAST(count(*) FILTER (WHERE "c_current_cdemo_sk" IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS rows FROM customer_extract
UNION ALL
SELECT 'customer_extract' AS table_name, 'c_current_hdemo_sk' AS column_name, CAST(count(*) FILTER (WHERE "c_current_hdemo_sk" IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS rows FROM customer_extract
UNION ALL
SELECT 'customer_extract' AS table_name, 'c_current_addr_sk' AS column_name, CAST(count(*) FILTER (WHERE "c_current_addr_sk" IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS rows FROM customer_extract
UNION ALL
SELECT 'customer_extract' AS table_name, 'c_first_shipto_date_sk' AS column_name, CAST(count(*) FILTER (WHERE "c_first_shipto_date_sk" IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS rows FROM customer_extract
UNION ALL
SELECT 'customer_extract' AS table_name, 'c_first_sales_date_sk' AS column_name, CAST(count(*) FILTER (WHERE "c_first_sales_date_sk" IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS rows FROM customer_extract
UNION ALL
SELECT 'customer_extract' AS table_name, 'c_salutation' AS column_name, CAST(count(*) FILTER (WHERE "c_salutation" IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS rows FROM customer_extract
UNION ALL
SELECT 'customer_extract' AS table_name, 'c_first_name' AS column_name, CAST(count(*) FILTER (WHERE "c_first_name" IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS rows FROM customer_extract
UNION ALL
SELECT 'customer_extract' AS table_name, 'c_last_name' AS column_name, CAST(count(*) FILTER (WHERE "c_last_name" IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS rows FROM customer_extract
UNION ALL
SELECT 'customer_extract' AS table_name, 'c_preferred_cust_flag' AS column_name, CAST(count(*) FILTER (WHERE "c_preferred_cust_flag" IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS rows FROM customer_extract
UNION ALL
SELECT 'customer_extract' AS table_name, 'c_birth_day' AS column_name, CAST(count(*) FILTER (WHERE "c_birth_day" IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS rows FROM customer_extract
UNION ALL
SELECT 'customer_extract' AS table_name, 'c_birth_month' AS column_name, CAST(count(*) FILTER (WHERE "c_birth_month" IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS rows FROM customer_extract
UNION ALL
SELECT 'customer_extract' AS table_name, 'c_birth_year' AS column_name, CAST(count(*) FILTER (WHERE "c_birth_year" IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS rows FROM customer_extract
UNION ALL
SELECT 'customer_extract' AS table_name, 'c_birth_country' AS column_name, CAST(count(*) FILTER (WHERE "c_birth_country" IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS rows FROM customer_extract
UNION ALL
SELECT 'customer_extract' AS table_name, 'c_login' AS column_name, CAST(count(*) FILTER (WHERE "c_login" IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS rows FROM customer_extract
UNION ALL
SELECT 'customer_extract' AS table_name, 'c_email_address' AS column_name, CAST(count(*) FILTER (WHERE "c_email_address" IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS rows FROM customer_extract
UNION ALL
SELECT 'customer_extract' AS table_name, 'c_last_review_date_sk' AS column_name, CAST(count(*) FILTER (WHERE "c_last_review_date_sk" IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS rows FROM customer_extract
UNION ALL
SELECT 'customer_extract' AS table_name, '_extracted_at' AS column_name, CAST(count(*) FILTER (WHERE "_extracted_at" IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS rows FROM customer_extract
UNION ALL
SELECT 'customer_address' AS table_name, 'ca_address_sk' AS column_name, CAST(count(*) FILTER (WHERE "ca_address_sk" IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS rows FROM customer_address
UNION ALL
SELECT 'customer_address' AS table_name, 'ca_address_id' AS column_name, CAST(count(*) FILTER (WHERE "ca_address_id" IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS rows FROM customer_address
UNION ALL
SELECT 'customer_address' AS table_name, 'ca_street_number' AS column_name, CAST(count(*) FILTER (WHERE "ca_street_number" IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS rows FROM customer_address
UNION ALL
SELECT 'customer_address' AS table_name, 'ca_street_name' AS column_name, CAST(count(*) FILTER (WHERE "ca_street_name" IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS rows FROM customer_address
UNION ALL
SELECT 'customer_address' AS table_name, 'ca_suite_number' AS column_name, CAST(count(*) FILTER (WHERE "ca_suite_number" IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS rows FROM customer_address
UNION ALL
SELECT 'customer_address' AS table_name, 'ca_city' AS column_name, CAST(count(*) FILTER (WHERE "ca_city" IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS rows FROM customer_address
UNION ALL
SELECT 'customer_address' AS table_name, 'ca_county' AS column_name, CAST(count(*) FILTER (WHERE "ca_county" IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS rows FROM customer_address
UNION ALL
SELECT 'customer_address' AS table_name, 'ca_state' AS column_name, CAST(count(*) FILTER (WHERE "ca_state" IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS rows FROM customer_address
UNION ALL
SELECT 'customer_address' AS table_name, 'ca_zip' AS column_name, CAST(count(*) FILTER (WHERE "ca_zip" IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS rows FROM customer_address
UNION ALL
SELECT 'customer_address' AS table_name, 'ca_country' AS column_name, CAST(count(*) FILTER (WHERE "ca_country" IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS rows FROM customer_address
UNION ALL
SELECT 'customer_address' AS table_name, 'ca_gmt_offset' AS column_name, CAST(count(*) FILTER (WHERE "ca_gmt_offset" IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS rows FROM customer_address
UNION ALL
SELECT 'customer_address' AS table_name, 'ca_location_type' AS column_name, CAST(count(*) FILTER (WHERE "ca_location_type" IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS rows FROM customer_address
UNION ALL
SELECT 'customer_demographics' AS table_name, 'cd_demo_sk' AS column_name, CAST(count(*) FILTER (WHERE "cd_demo_sk" IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS rows FROM customer_demographics
UNION ALL
SELECT 'customer_demographics' AS table_name, 'cd_gender' AS column_name, CAST(count(*) FILTER (WHERE "cd_gender" IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS rows FROM customer_demographics
UNION ALL
SELECT 'customer_demographics' AS table_name, 'cd_marital_status' AS column_name, CAST(count(*) FILTER (WHERE "cd_marital_status" IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS rows FROM customer_demographics
UNION ALL
SELECT 'customer_demographics' AS table_name, 'cd_education_status' AS column_name, CAST(count(*) FILTER (WHERE "cd_education_status" IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS rows FROM customer_demographics
UNION ALL
SELECT 'customer_demographics' AS table_name, 'cd_purchase_estimate' AS column_name, CAST(count(*) FILTER (WHERE "cd_purchase_estimate" IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS rows FROM customer_demographics
UNION ALL
SELECT 'customer_demographics' AS table_name, 'cd_credit_rating' AS column_name, CAST(count(*) FILTER (WHERE "cd_credit_rating" IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS rows FROM customer_demographics
UNION ALL
SELECT 'customer_demographics' AS table_name, 'cd_dep_count' AS column_name, CAST(count(*) FILTER (WHERE "cd_dep_count" IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS rows FROM customer_demographics
UNION ALL
SELECT 'customer_demographics' AS table_name, 'cd_dep_employed_count' AS column_name, CAST(count(*) FILTER (WHERE "cd_dep_employed_count" IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS rows FROM customer_demographics
UNION ALL
SELECT 'customer_demographics' AS table_name, 'cd_dep_college_count' AS column_name, CAST(count(*) FILTER (WHERE "cd_dep_college_count" IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS rows FROM customer_demographics
UNION ALL
SELECT 'household_demographics' AS table_name, 'hd_demo_sk' AS column_name, CAST(count(*) FILTER (WHERE "hd_demo_sk" IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS rows FROM household_demographics
UNION ALL
SELECT 'household_demographics' AS table_name, 'hd_income_band_sk' AS column_name, CAST(count(*) FILTER (WHERE "hd_income_band_sk" IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS rows FROM household_demographics
UNION ALL
SELECT 'household_demographics' AS table_name, 'hd_buy_potential' AS column_name, CAST(count(*) FILTER (WHERE "hd_buy_potential" IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS rows FROM household_demographics
UNION ALL
SELECT 'household_demographics' AS table_name, 'hd_dep_count' AS column_name, CAST(count(*) FILTER (WHERE "hd_dep_count" IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS rows FROM household_demographics
UNION ALL
SELECT 'household_demographics' AS table_name, 'hd_vehicle_count' AS column_name, CAST(count(*) FILTER (WHERE "hd_vehicle_count" IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS rows FROM household_demographics
UNION ALL
SELECT 'income_band' AS table_name, 'ib_income_band_sk' AS column_name, CAST(count(*) FILTER (WHERE "ib_income_band_sk" IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS rows FROM income_band
UNION ALL
SELECT 'income_band' AS table_name, 'ib_lower_bound' AS column_name, CAST(count(*) FILTER (WHERE "ib_lower_bound" IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS rows FROM income_band
UNION ALL
SELECT 'income_band' AS table_name, 'ib_upper_bound' AS column_name, CAST(count(*) FILTER (WHERE "ib_upper_bound" IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS rows FROM income_band
