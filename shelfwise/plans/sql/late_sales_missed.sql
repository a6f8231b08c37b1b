-- Staged lines dated before the mark of the first daily 08:00 load at or after their delivery;
-- the mark is the latest sale date among lines delivered before the previous day's load.
WITH lines AS (
    SELECT 'catalog' AS channel, cs_order_number AS order_number, _extracted_at AS t, cs_sold_date_sk AS sold_date_sk, cs_warehouse_sk AS warehouse_sk,
           cs_item_sk AS item_sk, cs_quantity AS quantity, cs_quantity * cs_sales_price AS sales_amt,
           cs_net_profit AS net_profit
    FROM catalog_sales
    WHERE cs_quantity IS NOT NULL AND cs_sales_price IS NOT NULL AND cs_warehouse_sk IS NOT NULL
    UNION ALL
    SELECT 'web', ws_order_number, _extracted_at, ws_sold_date_sk, ws_warehouse_sk, ws_item_sk, ws_quantity, ws_quantity * ws_sales_price, ws_net_profit
    FROM web_sales
    WHERE ws_quantity IS NOT NULL AND ws_sales_price IS NOT NULL AND ws_warehouse_sk IS NOT NULL
),
dated AS (
    SELECT l.*, d.cal_dt,
           CASE WHEN l.t <= CAST(d2 AS TIMESTAMP) + INTERVAL 8 HOUR THEN d2 ELSE d2 + 1 END AS load_day
    FROM (SELECT *, CAST(t AS DATE) AS d2 FROM lines) l JOIN date_dim d ON l.sold_date_sk = d.d_date_sk
),
marks AS (
    SELECT k.load_day,
           (SELECT MAX(p.cal_dt) FROM dated p WHERE p.t < CAST(k.load_day - 1 AS TIMESTAMP) + INTERVAL 8 HOUR) AS mark_dt
    FROM (SELECT DISTINCT load_day FROM dated) k
)
SELECT s.channel, s.order_number, s.item_sk, s.cal_dt AS calendar_dt, s.t AS delivered_at, m.mark_dt
FROM dated s JOIN marks m ON s.load_day = m.load_day
WHERE s.cal_dt < m.mark_dt
