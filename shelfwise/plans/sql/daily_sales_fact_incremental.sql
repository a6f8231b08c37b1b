-- Daily load from the latest loaded date onward, replacing batch keys in the fact built from earlier deliveries.
WITH lines AS (
    SELECT cs_sold_date_sk AS sold_date_sk, cs_warehouse_sk AS warehouse_sk, cs_item_sk AS item_sk,
           cs_quantity AS quantity, cs_quantity * cs_sales_price AS sales_amt, cs_net_profit AS net_profit,
           _extracted_at
    FROM catalog_sales
    WHERE cs_quantity IS NOT NULL AND cs_sales_price IS NOT NULL AND cs_warehouse_sk IS NOT NULL
    UNION ALL
    SELECT ws_sold_date_sk, ws_warehouse_sk, ws_item_sk, ws_quantity, ws_quantity * ws_sales_price, ws_net_profit,
           _extracted_at
    FROM web_sales
    WHERE ws_quantity IS NOT NULL AND ws_sales_price IS NOT NULL AND ws_warehouse_sk IS NOT NULL
),
prior AS (
    SELECT l.warehouse_sk, l.item_sk, CAST(strftime(d.cal_dt, '%Y%m%d') AS INTEGER) AS date_sk, d.cal_dt AS calendar_dt,
           CAST(year(d.cal_dt) AS INTEGER) AS year_number, CAST(weekofyear(d.cal_dt) AS INTEGER) AS week_of_year,
           CAST(SUM(l.quantity) AS BIGINT) AS daily_quantity, CAST(SUM(l.sales_amt) AS DECIMAL(38,2)) AS daily_sales_amt,
           CAST(SUM(l.net_profit) AS DECIMAL(38,2)) AS daily_net_profit, current_date AS update_time
    FROM lines l LEFT JOIN date_dim d ON l.sold_date_sk = d.d_date_sk
    WHERE l._extracted_at < TIMESTAMP '2025-01-01 00:00:00'
    GROUP BY l.warehouse_sk, l.item_sk, d.cal_dt
),
full_fact AS (
    SELECT l.warehouse_sk, l.item_sk, CAST(strftime(d.cal_dt, '%Y%m%d') AS INTEGER) AS date_sk, d.cal_dt AS calendar_dt,
           CAST(year(d.cal_dt) AS INTEGER) AS year_number, CAST(weekofyear(d.cal_dt) AS INTEGER) AS week_of_year,
           CAST(SUM(l.quantity) AS BIGINT) AS daily_quantity, CAST(SUM(l.sales_amt) AS DECIMAL(38,2)) AS daily_sales_amt,
           CAST(SUM(l.net_profit) AS DECIMAL(38,2)) AS daily_net_profit, current_date AS update_time
    FROM lines l LEFT JOIN date_dim d ON l.sold_date_sk = d.d_date_sk
    WHERE TRUE
    GROUP BY l.warehouse_sk, l.item_sk, d.cal_dt
),
batch AS (
    SELECT * FROM full_fact
    WHERE calendar_dt >= (SELECT COALESCE(MAX(calendar_dt), DATE '1900-01-01') FROM prior)
)
SELECT * FROM prior p
WHERE NOT EXISTS (SELECT 1 FROM batch b WHERE b.warehouse_sk = p.warehouse_sk AND b.item_sk = p.item_sk
                                          AND b.calendar_dt = p.calendar_dt)
UNION ALL
SELECT * FROM batch
