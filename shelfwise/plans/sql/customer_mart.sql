-- Active customer profiles with a per-day sequence number and an MD5 surrogate key.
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
),
mart_seq AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY customer_natural_key, CAST(start_date AS DATE) ORDER BY start_date) AS INTEGER) AS seq
    FROM profile WHERE active_status
),
mart AS (
    SELECT md5(concat_ws('-', CAST(customer_natural_key AS VARCHAR), strftime(start_date, '%Y-%m-%d'), CAST(seq AS VARCHAR)))
               AS customer_surrogate_key, * EXCLUDE (seq), seq
    FROM mart_seq
)
SELECT * FROM mart
