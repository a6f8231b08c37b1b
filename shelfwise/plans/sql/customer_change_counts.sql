-- Per extract: customers, and new, vanished, changed and unchanged ones against the previous extract.
WITH times AS (
    SELECT _extracted_at, row_number() OVER (ORDER BY _extracted_at) AS n
    FROM (SELECT DISTINCT _extracted_at FROM customer_extract)
),
rows AS (
    SELECT DISTINCT ON (e.c_customer_sk, e._extracted_at) e.c_customer_sk, e.c_first_name, e.c_last_name, e.c_email_address, e.c_current_addr_sk, t.n
    FROM customer_extract e JOIN times t ON e._extracted_at = t._extracted_at
),
pairs AS (
    SELECT COALESCE(c.n, p.n + 1) AS n, c.c_customer_sk IS NOT NULL AS in_c, p.c_customer_sk IS NOT NULL AS in_p,
           c.c_customer_sk IS NOT NULL AND p.c_customer_sk IS NOT NULL AND (c.c_first_name IS DISTINCT FROM p.c_first_name OR c.c_last_name IS DISTINCT FROM p.c_last_name OR c.c_email_address IS DISTINCT FROM p.c_email_address OR c.c_current_addr_sk IS DISTINCT FROM p.c_current_addr_sk) AS chg
    FROM rows c FULL OUTER JOIN rows p ON c.c_customer_sk = p.c_customer_sk AND c.n = p.n + 1
)
SELECT CAST(t._extracted_at AS TIMESTAMP) AS extracted_at,
       CAST(count(*) FILTER (WHERE in_c) AS BIGINT) AS customers,
       CAST(count(*) FILTER (WHERE in_c AND NOT in_p) AS BIGINT) AS new_customers,
       CAST(count(*) FILTER (WHERE in_p AND NOT in_c) AS BIGINT) AS gone_customers,
       CAST(count(*) FILTER (WHERE chg) AS BIGINT) AS changed_customers,
       CAST(count(*) FILTER (WHERE in_c AND in_p AND NOT chg) AS BIGINT) AS unchanged_customers
FROM times t JOIN pairs ON pairs.n = t.n
GROUP BY t._extracted_at
