-- Customers by month of first purchase, and how many of them buy in each later month.
WITH sales AS (
    SELECT 'catalog' AS channel, cs_order_number AS order_number, cs_bill_customer_sk AS customer_sk, cs_item_sk AS item_sk, cs_warehouse_sk AS warehouse_sk,
           cs_quantity AS quantity, cs_quantity * cs_sales_price AS amount, d.cal_dt
    FROM catalog_sales LEFT JOIN date_dim d ON cs_sold_date_sk = d_date_sk
    WHERE cs_quantity IS NOT NULL AND cs_sales_price IS NOT NULL AND cs_warehouse_sk IS NOT NULL
    UNION ALL
    SELECT 'web', ws_order_number, ws_bill_customer_sk, ws_item_sk, ws_warehouse_sk, ws_quantity, ws_quantity * ws_sales_price, d.cal_dt
    FROM web_sales LEFT JOIN date_dim d ON ws_sold_date_sk = d_date_sk
    WHERE ws_quantity IS NOT NULL AND ws_sales_price IS NOT NULL AND ws_warehouse_sk IS NOT NULL
),
known AS (SELECT customer_sk, amount, CAST(date_trunc('month', cal_dt) AS DATE) AS m FROM sales WHERE cal_dt IS NOT NULL AND customer_sk IS NOT NULL),
first AS (SELECT customer_sk, min(m) AS cohort FROM known GROUP BY customer_sk),
cohorts AS (SELECT cohort, count(*) AS customers FROM first GROUP BY cohort),
months AS (SELECT CAST(unnest(generate_series((SELECT min(m) FROM known), (SELECT max(m) FROM known), INTERVAL 1 MONTH)) AS DATE) AS m),
active AS (SELECT cohort, m, count(DISTINCT customer_sk) AS n, sum(amount) AS amount FROM known JOIN first USING (customer_sk) GROUP BY cohort, m)
SELECT c.cohort AS cohort_month, CAST(date_diff('month', c.cohort, months.m) AS INT) AS months_since, customers AS cohort_customers,
       coalesce(a.n, 0) AS active_customers, CAST(coalesce(a.amount, 0) AS DECIMAL(38,2)) AS sales_amt,
       CAST((2 * coalesce(a.n, 0) * 1000000 + customers) // (2 * customers) / 1000000.0 AS DECIMAL(38,6)) AS retention
FROM cohorts c JOIN months ON months.m >= c.cohort LEFT JOIN active a ON a.cohort = c.cohort AND a.m = months.m
