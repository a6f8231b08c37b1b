-- Sales lines per channel, item and calendar year of sale.
WITH lines AS (
    SELECT 'catalog' AS channel, cs_order_number AS order_number, cs_item_sk AS item_sk, cs_sold_date_sk AS sold_date_sk FROM catalog_sales
    UNION ALL
    SELECT 'web', ws_order_number, ws_item_sk, ws_sold_date_sk FROM web_sales
)
SELECT channel, item_sk, CAST(year(d.cal_dt) AS INTEGER) AS year, CAST(count(*) AS BIGINT) AS lines
FROM lines l JOIN date_dim d ON l.sold_date_sk = d.d_date_sk GROUP BY ALL
