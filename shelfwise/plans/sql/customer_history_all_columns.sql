-- Customer history versioned on all columns, null-safe, dated at midnight of the extract day.
WITH extract_rows AS (
    SELECT DISTINCT ON (c_customer_sk, _extracted_at) c_customer_sk, c_customer_id, c_salutation, c_first_name, c_last_name, c_preferred_cust_flag, c_first_sales_date_sk, c_first_shipto_date_sk, c_last_review_date_sk, c_login, c_current_cdemo_sk, c_current_hdemo_sk, c_current_addr_sk, c_birth_day, c_birth_month, c_birth_year, c_birth_country, c_email_address, _extracted_at
    FROM customer_extract 
),
flagged AS (
    SELECT *, row_number() OVER w = 1
           OR c_customer_id IS DISTINCT FROM lag(c_customer_id) OVER w
           OR c_salutation IS DISTINCT FROM lag(c_salutation) OVER w
           OR c_first_name IS DISTINCT FROM lag(c_first_name) OVER w
           OR c_last_name IS DISTINCT FROM lag(c_last_name) OVER w
           OR c_preferred_cust_flag IS DISTINCT FROM lag(c_preferred_cust_flag) OVER w
           OR c_first_sales_date_sk IS DISTINCT FROM lag(c_first_sales_date_sk) OVER w
           OR c_first_shipto_date_sk IS DISTINCT FROM lag(c_first_shipto_date_sk) OVER w
           OR c_last_review_date_sk IS DISTINCT FROM lag(c_last_review_date_sk) OVER w
           OR c_login IS DISTINCT FROM lag(c_login) OVER w
           OR c_current_cdemo_sk IS DISTINCT FROM lag(c_current_cdemo_sk) OVER w
           OR c_current_hdemo_sk IS DISTINCT FROM lag(c_current_hdemo_sk) OVER w
           OR c_current_addr_sk IS DISTINCT FROM lag(c_current_addr_sk) OVER w
           OR c_birth_day IS DISTINCT FROM lag(c_birth_day) OVER w
           OR c_birth_month IS DISTINCT FROM lag(c_birth_month) OVER w
           OR c_birth_year IS DISTINCT FROM lag(c_birth_year) OVER w
           OR c_birth_country IS DISTINCT FROM lag(c_birth_country) OVER w
           OR c_email_address IS DISTINCT FROM lag(c_email_address) OVER w AS opens
    FROM extract_rows
    WINDOW w AS (PARTITION BY c_customer_sk ORDER BY _extracted_at)
),
history AS (
    SELECT c_customer_sk, c_customer_id, c_salutation, c_first_name, c_last_name, c_preferred_cust_flag, c_first_sales_date_sk, c_first_shipto_date_sk, c_last_review_date_sk, c_login, c_current_cdemo_sk, c_current_hdemo_sk, c_current_addr_sk, c_birth_day, c_birth_month, c_birth_year, c_birth_country, c_email_address, CAST(CAST(_extracted_at AS DATE) AS TIMESTAMP) AS start_date,
           lead(CAST(CAST(_extracted_at AS DATE) AS TIMESTAMP)) OVER (PARTITION BY c_customer_sk ORDER BY _extracted_at) AS end_date
    FROM flagged WHERE opens
)
SELECT * FROM history
