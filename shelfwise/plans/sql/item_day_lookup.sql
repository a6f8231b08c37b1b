-- Catalog lines of item 2 sold on 2024-11-29, through any key of that date.
SELECT * FROM catalog_sales
WHERE cs_item_sk = 2 AND cs_sold_date_sk IN (SELECT d_date_sk FROM date_dim WHERE cal_dt = DATE '2024-11-29')
