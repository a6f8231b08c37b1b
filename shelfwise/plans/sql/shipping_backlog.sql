-- Catalog lines sold, shipped and open at the end of each day per warehouse.
WITH trips AS (
    SELECT cs_warehouse_sk AS warehouse_sk, s.cal_dt AS sold, CASE WHEN h.cal_dt < s.cal_dt THEN s.cal_dt ELSE h.cal_dt END AS shipped
    FROM catalog_sales JOIN date_dim s ON cs_sold_date_sk = s.d_date_sk LEFT JOIN date_dim h ON cs_ship_date_sk = h.d_date_sk
    WHERE cs_quantity IS NOT NULL AND cs_sales_price IS NOT NULL AND cs_warehouse_sk IS NOT NULL
),
days AS (SELECT CAST(unnest(generate_series((SELECT min(sold) FROM trips), (SELECT max(sold) FROM trips), INTERVAL 1 DAY)) AS DATE) AS day),
sold AS (SELECT warehouse_sk, sold AS day, count(*) AS n FROM trips GROUP BY ALL),
shipped AS (SELECT warehouse_sk, shipped AS day, count(*) AS n, median(date_diff('day', sold, shipped)) AS med FROM trips WHERE shipped IS NOT NULL GROUP BY ALL)
SELECT w.warehouse_sk, d.day AS calendar_dt, coalesce(s.n, 0) AS sold_lines, coalesce(h.n, 0) AS shipped_lines,
       CAST(sum(coalesce(s.n, 0) - coalesce(h.n, 0)) OVER (PARTITION BY w.warehouse_sk ORDER BY d.day) AS BIGINT) AS open_lines, CAST(h.med AS DOUBLE) AS median_days
FROM (SELECT DISTINCT warehouse_sk FROM trips) w CROSS JOIN days d
LEFT JOIN sold s ON s.warehouse_sk = w.warehouse_sk AND s.day = d.day LEFT JOIN shipped h ON h.warehouse_sk = w.warehouse_sk AND h.day = d.day
