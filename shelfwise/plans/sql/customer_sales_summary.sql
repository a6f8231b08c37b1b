-- Sales of every customer beside the current profile.
WITH sales AS (
    SELECT 'catalog' AS channel, cs_order_number AS order_number, cs_bill_customer_sk AS customer_sk, cs_item_sk AS item_sk, cs_warehouse_sk AS warehouse_sk,
           cs_quantity AS quantity, cs_quantity * cs_sales_price AS amount, cs_net_profit AS profit, d.cal_dt
    FROM catalog_sales LEFT JOIN date_dim d ON cs_sold_date_sk = d_date_sk
    WHERE cs_quantity IS NOT NULL AND cs_sales_price IS NOT NULL AND cs_warehouse_sk IS NOT NULL
    UNION ALL
    SELECT 'web', ws_order_number, ws_bill_customer_sk, ws_item_sk, ws_warehouse_sk, ws_quantity, ws_quantity * ws_sales_price, ws_net_profit, d.cal_dt
    FROM web_sales LEFT JOIN date_dim d ON ws_sold_date_sk = d_date_sk
    WHERE ws_quantity IS NOT NULL AND ws_sales_price IS NOT NULL AND ws_warehouse_sk IS NOT NULL
),
profile AS (
-- Each customer's newest snapshot version joined to the four lookups, renamed to 18 columns.
WITH extract_rows AS (
    SELECT DISTINCT ON (c_customer_sk, _extracted_at) c_customer_sk, c_customer_id, c_salutation, c_first_name, c_last_name, c_preferred_cust_flag, c_first_sales_date_sk, c_first_shipto_date_sk, c_last_review_date_sk, c_login, c_current_cdemo_sk, c_current_hdemo_sk, c_current_addr_sk, c_birth_day, c_birth_month, c_birth_year, c_birth_country, c_email_address, _extracted_at
    FROM customer_extract 
),
flagged AS (
    SELECT *, row_number() OVER w = 1
           OR c_first_name IS DISTINCT FROM lag(c_first_name) OVER w
           OR c_last_name IS DISTINCT FROM lag(c_last_name) OVER w
           OR c_email_address IS DISTINCT FROM lag(c_email_address) OVER w
           OR c_current_addr_sk IS DISTINCT FROM lag(c_current_addr_sk) OVER w AS opens
    FROM extract_rows
    WINDOW w AS (PARTITION BY c_customer_sk ORDER BY _extracted_at)
),
history AS (
    SELECT c_customer_sk, c_customer_id, c_salutation, c_first_name, c_last_name, c_preferred_cust_flag, c_first_sales_date_sk, c_first_shipto_date_sk, c_last_review_date_sk, c_login, c_current_cdemo_sk, c_current_hdemo_sk, c_current_addr_sk, c_birth_day, c_birth_month, c_birth_year, c_birth_country, c_email_address, CAST(_extracted_at AS TIMESTAMP) AS start_date,
           lead(CAST(_extracted_at AS TIMESTAMP)) OVER (PARTITION BY c_customer_sk ORDER BY _extracted_at) AS end_date
    FROM flagged WHERE opens
),
address AS (SELECT * FROM customer_address),
demo AS (SELECT * FROM customer_demographics),
household AS (SELECT h.*, b.ib_lower_bound, b.ib_upper_bound FROM household_demographics h
              LEFT JOIN income_band b ON h.hd_income_band_sk = b.ib_income_band_sk),
latest_profile AS (
    SELECT * FROM history QUALIFY row_number() OVER (PARTITION BY c_customer_sk ORDER BY start_date DESC) = 1
),
profile AS (
    SELECT v.c_customer_sk AS customer_natural_key, v.c_first_name AS first_name, v.c_last_name AS last_name,
           v.c_birth_country AS birth_country, v.c_login AS login, v.c_email_address AS email_address,
           a.ca_city AS city, a.ca_state AS state, a.ca_country AS country, d.cd_gender AS gender,
           d.cd_education_status AS education_status, d.cd_marital_status AS marital_status,
           d.cd_purchase_estimate AS purchase_estimate, hh.hd_buy_potential AS buy_potential,
           hh.ib_upper_bound AS upper_bound, v.start_date, v.end_date AS deactivate_date,
           v.end_date IS NULL AS active_status
    FROM latest_profile v
    LEFT JOIN address a ON v.c_current_addr_sk = a.ca_address_sk
    LEFT JOIN demo d ON v.c_current_cdemo_sk = d.cd_demo_sk
    LEFT JOIN household hh ON v.c_current_hdemo_sk = hh.hd_demo_sk
)
SELECT * FROM profile
),
sums AS (
    SELECT customer_sk, count(DISTINCT channel || order_number) AS orders, count(*) AS lines, sum(quantity) AS quantity, sum(amount) AS sales_amt,
           sum(coalesce(profit, 0)) AS net_profit, min(cal_dt) AS first_sale_dt, max(cal_dt) AS last_sale_dt
    FROM sales GROUP BY customer_sk
)
SELECT coalesce(s.customer_sk, customer_natural_key) AS customer_sk, state, buy_potential, active_status, coalesce(orders, 0) AS orders, coalesce(lines, 0) AS lines,
       coalesce(quantity, 0) AS quantity, coalesce(sales_amt, 0) AS sales_amt, coalesce(net_profit, 0) AS net_profit, first_sale_dt, last_sale_dt
FROM sums s FULL JOIN profile ON s.customer_sk = customer_natural_key
