-- Weekly sales by the billing customer's state under the history version valid on the sale date.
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
lines AS (
    SELECT 'catalog' AS channel, cs_sold_date_sk AS sold_date_sk, cs_warehouse_sk AS warehouse_sk,
           cs_item_sk AS item_sk, cs_quantity AS quantity, cs_quantity * cs_sales_price AS sales_amt,
           cs_net_profit AS net_profit, cs_bill_customer_sk AS customer_sk
    FROM catalog_sales
    WHERE cs_quantity IS NOT NULL AND cs_sales_price IS NOT NULL AND cs_warehouse_sk IS NOT NULL
    UNION ALL
    SELECT 'web', ws_sold_date_sk, ws_warehouse_sk, ws_item_sk, ws_quantity, ws_quantity * ws_sales_price, ws_net_profit, ws_bill_customer_sk
    FROM web_sales
    WHERE ws_quantity IS NOT NULL AND ws_sales_price IS NOT NULL AND ws_warehouse_sk IS NOT NULL
)
SELECT d.cal_dt + CAST(7 - isodow(d.cal_dt) AS INTEGER) AS week_end_dt, a.ca_state AS state,
       CAST(count(*) AS BIGINT) AS lines, CAST(SUM(l.sales_amt) AS DECIMAL(38,2)) AS sales_amt
FROM lines l
JOIN date_dim d ON l.sold_date_sk = d.d_date_sk
LEFT JOIN history h ON h.c_customer_sk = l.customer_sk AND h.start_date <= CAST(d.cal_dt AS TIMESTAMP)
                   AND (h.end_date IS NULL OR CAST(d.cal_dt AS TIMESTAMP) < h.end_date)
LEFT JOIN customer_address a ON a.ca_address_sk = h.c_current_addr_sk
GROUP BY ALL
