-- Health of the deliveries by channel and day.
WITH delivered AS (
    SELECT 'catalog' AS channel, CAST(_extracted_at AS DATE) AS delivery_dt, cs_quantity IS NULL OR cs_sales_price IS NULL OR cs_warehouse_sk IS NULL AS unusable, cal_dt,
           row_number() OVER (PARTITION BY cs_order_number, cs_sold_date_sk, cs_ship_date_sk, cs_warehouse_sk, cs_bill_customer_sk, cs_item_sk,
                              cs_quantity, cs_sales_price, cs_net_profit, _extracted_at) AS copy
    FROM catalog_sales LEFT JOIN date_dim ON cs_sold_date_sk = d_date_sk
    UNION ALL
    SELECT 'web', CAST(_extracted_at AS DATE), ws_quantity IS NULL OR ws_sales_price IS NULL OR ws_warehouse_sk IS NULL, cal_dt,
           row_number() OVER (PARTITION BY ws_order_number, ws_sold_date_sk, ws_warehouse_sk, ws_bill_customer_sk, ws_item_sk,
                              ws_quantity, ws_sales_price, ws_net_profit, _extracted_at)
    FROM web_sales LEFT JOIN date_dim ON ws_sold_date_sk = d_date_sk
),
days AS (SELECT unnest(generate_series(min(delivery_dt), max(delivery_dt), INTERVAL 1 DAY)) AS day FROM delivered)
SELECT c.channel, CAST(day AS DATE) AS delivery_dt, count(d.channel) AS lines, count(*) FILTER (copy > 1) AS repeated_lines, count(*) FILTER (unusable) AS unusable_lines,
       count(*) FILTER (d.channel IS NOT NULL AND cal_dt IS NULL) AS undated_lines, count(*) FILTER (cal_dt < d.delivery_dt - 1) AS late_lines, max(cal_dt) AS latest_sale_dt
FROM days CROSS JOIN (VALUES ('catalog'), ('web')) c(channel) LEFT JOIN delivered d ON d.delivery_dt = CAST(day AS DATE) AND d.channel = c.channel
GROUP BY ALL
