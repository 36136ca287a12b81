-- Per hexagonal cell (1,400 m edge, projected about latitude 51.5): mean price level, mean position,
-- named restaurants and the colour band of the mean price level.
WITH p AS (
  SELECT name, lat, lng, price_level,
         (sqrt(3) / 3 * (6371000.0 * radians(lng) * cos(radians(51.5))) - (6371000.0 * radians(lat)) / 3) / 1400.0 AS qf,
         (2.0 / 3 * (6371000.0 * radians(lat))) / 1400.0 AS rf
  FROM restaurants WHERE lat IS NOT NULL AND lng IS NOT NULL
), r AS (
  SELECT *, round(qf) AS rq, round(rf) AS rr, round(-qf - rf) AS rs,
         abs(round(qf) - qf) AS dq, abs(round(rf) - rf) AS dr, abs(round(-qf - rf) - (-qf - rf)) AS ds
  FROM p
), c AS (
  SELECT name, lat, lng, price_level,
         CAST(CASE WHEN dq > dr AND dq > ds THEN -rr - rs ELSE rq END AS BIGINT) AS q,
         CAST(CASE WHEN dq > dr AND dq > ds THEN rr WHEN dr > ds THEN -rq - rs ELSE rr END AS BIGINT) AS r
  FROM r
), agg AS (
  SELECT q, r, avg(price_level) AS avg_price_level, avg(lat) AS mean_lat, avg(lng) AS mean_lng, count(name) AS named
  FROM c GROUP BY 1, 2
)
SELECT q, r, avg_price_level, mean_lat, mean_lng, named,
       CASE WHEN avg_price_level IS NULL THEN NULL WHEN avg_price_level < 10 THEN 'green'
            WHEN avg_price_level < 25 THEN 'yellow' WHEN avg_price_level < 50 THEN 'orange' ELSE 'red' END AS band
FROM agg
