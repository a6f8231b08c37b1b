-- After each extract, customers by their number of history versions so far.
WITH extract_rows AS (
    SELECT DISTINCT c_customer_sk, _extracted_at, c_first_name, c_last_name, c_email_address, c_current_addr_sk FROM customer_extract
),
flagged AS (
    SELECT c_customer_sk, _extracted_at,
           CAST(row_number() OVER w = 1
                OR c_first_name IS DISTINCT FROM lag(c_first_name) OVER w
                OR c_last_name IS DISTINCT FROM lag(c_last_name) OVER w
                OR c_email_address IS DISTINCT FROM lag(c_email_address) OVER w
                OR c_current_addr_sk IS DISTINCT FROM lag(c_current_addr_sk) OVER w AS INT) AS opens
    FROM extract_rows
    WINDOW w AS (PARTITION BY c_customer_sk ORDER BY _extracted_at)
),
so_far AS (
    SELECT t._extracted_at AS extracted_at, f.c_customer_sk, sum(f.opens) AS versions
    FROM (SELECT DISTINCT _extracted_at FROM customer_extract) t
    JOIN flagged f ON f._extracted_at <= t._extracted_at
    GROUP BY ALL
)
SELECT extracted_at, CAST(versions AS BIGINT) AS versions, count(*) AS customers FROM so_far GROUP BY ALL
