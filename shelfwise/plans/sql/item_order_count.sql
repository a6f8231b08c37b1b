-- Sales lines and distinct orders per channel and item.
WITH lines AS (
    SELECT 'catalog' AS channel, cs_order_number AS order_number, cs_item_sk AS item_sk, cs_sold_date_sk AS sold_date_sk FROM catalog_sales
    UNION ALL
    SELECT 'web', ws_order_number, ws_item_sk, ws_sold_date_sk FROM web_sales
)
SELECT channel, item_sk, CAST(count(*) AS BIGINT) AS lines, CAST(count(DISTINCT order_number) AS BIGINT) AS orders
FROM lines GROUP BY channel, item_sk
