-- Sales lines per channel and item whose item is missing from the item table, NULL included.
WITH lines AS (
    SELECT 'catalog' AS channel, cs_order_number AS order_number, cs_item_sk AS item_sk, cs_sold_date_sk AS sold_date_sk FROM catalog_sales
    UNION ALL
    SELECT 'web', ws_order_number, ws_item_sk, ws_sold_date_sk FROM web_sales
)
SELECT channel, item_sk, CAST(count(*) AS BIGINT) AS lines FROM lines
WHERE item_sk IS NULL OR item_sk NOT IN (SELECT i_item_sk FROM item_dim)
GROUP BY channel, item_sk
