-- Each channel's most-ordered item and its lines in the other channel.
WITH lines AS (
    SELECT 'catalog' AS channel, cs_order_number AS order_number, cs_item_sk AS item_sk, cs_sold_date_sk AS sold_date_sk FROM catalog_sales
    UNION ALL
    SELECT 'web', ws_order_number, ws_item_sk, ws_sold_date_sk FROM web_sales
),
per_item AS (
    SELECT channel, item_sk, CAST(count(*) AS BIGINT) AS lines FROM lines WHERE item_sk IS NOT NULL GROUP BY ALL
),
top1 AS (SELECT * FROM per_item QUALIFY row_number() OVER (PARTITION BY channel ORDER BY lines DESC, item_sk) = 1)
SELECT t.channel, t.item_sk, t.lines, CAST(COALESCE(o.lines, 0) AS BIGINT) AS other_channel_lines
FROM top1 t LEFT JOIN per_item o ON o.item_sk = t.item_sk AND o.channel <> t.channel
