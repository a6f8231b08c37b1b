-- Closing stock per item and ISO week over all warehouses.
WITH counts AS (
    SELECT i.inv_warehouse_sk AS warehouse_sk, i.inv_item_sk AS item_sk, i.inv_date_sk, d.cal_dt,
           i.inv_quantity_on_hand AS qty, d.cal_dt + CAST(7 - isodow(d.cal_dt) AS INTEGER) AS week_end_dt
    FROM inventory i JOIN date_dim d ON i.inv_date_sk = d.d_date_sk
    WHERE i.inv_warehouse_sk IS NOT NULL
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY warehouse_sk, item_sk, week_end_dt
                                 ORDER BY cal_dt DESC, inv_date_sk DESC, qty DESC) AS rn,
           count(*) OVER (PARTITION BY warehouse_sk, item_sk, week_end_dt) AS n
    FROM counts
),
closing AS (
    SELECT warehouse_sk, item_sk, week_end_dt, CAST(isoyear(week_end_dt) AS INTEGER) AS year_number,
           CAST(weekofyear(week_end_dt) AS INTEGER) AS week_of_year, cal_dt AS closing_dt,
           CAST(qty AS BIGINT) AS closing_qty, CAST(n AS BIGINT) AS counts
    FROM ranked WHERE rn = 1
),
closing_item AS (
    SELECT item_sk, week_end_dt, CAST(SUM(closing_qty) AS BIGINT) AS closing_qty, CAST(count(*) AS BIGINT) AS warehouses
    FROM closing GROUP BY item_sk, week_end_dt
)
SELECT * FROM closing_item
