-- Stock records and total stock per item.
SELECT inv_item_sk AS item_sk, CAST(count(*) AS BIGINT) AS records, CAST(SUM(inv_quantity_on_hand) AS BIGINT) AS total_qty
FROM inventory GROUP BY inv_item_sk
