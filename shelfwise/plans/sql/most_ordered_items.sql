-- The five items with the most sales lines in each channel.
WITH lines AS (
    SELECT 'catalog' AS channel, cs_order_number AS order_number, cs_item_sk AS item_sk, cs_sold_date_sk AS sold_date_sk FROM catalog_sales
    UNION ALL
    SELECT 'web', ws_order_number, ws_item_sk, ws_sold_date_sk FROM web_sales
),
per_item AS (
    SELECT channel, item_sk, CAST(count(*) AS BIGINT) AS lines FROM lines WHERE item_sk IS NOT NULL GROUP BY ALL
),
top_k AS (
    SELECT channel, CAST(row_number() OVER (PARTITION BY channel ORDER BY lines DESC, item_sk) AS INTEGER) AS rank, item_sk, lines
    FROM per_item
)
SELECT * FROM top_k WHERE rank <= 5
