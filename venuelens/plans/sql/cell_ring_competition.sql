-- Per site: its hexagonal cell, the cells within k = trunc(radius km) steps (1 km when unset), and the
-- restaurants in those cells with their mean, smallest and largest average price.
WITH pts AS (
  SELECT 'r' AS kind, restaurant_id AS id, lat, lng, avg_price, NULL::DOUBLE AS radius_km FROM restaurants
  WHERE lat IS NOT NULL AND lng IS NOT NULL
  UNION ALL
  SELECT 's', site_id, lat, lng, NULL, CASE WHEN radius_m IS NULL OR radius_m = 0 THEN 1.0 ELSE radius_m / 1000.0 END
  FROM sites
), p AS (
  SELECT *, (sqrt(3) / 3 * (6371000.0 * radians(lng) * cos(radians(51.5))) - (6371000.0 * radians(lat)) / 3) / 1400.0 AS qf,
            (2.0 / 3 * (6371000.0 * radians(lat))) / 1400.0 AS rf
  FROM pts
), r AS (
  SELECT *, round(qf) AS rq, round(rf) AS rr, round(-qf - rf) AS rs,
         abs(round(qf) - qf) AS dq, abs(round(rf) - rf) AS dr, abs(round(-qf - rf) - (-qf - rf)) AS ds
  FROM p
), c AS (
  SELECT kind, id, avg_price, radius_km,
         CAST(CASE WHEN dq > dr AND dq > ds THEN -rr - rs ELSE rq END AS BIGINT) AS q,
         CAST(CASE WHEN dq > dr AND dq > ds THEN rr WHEN dr > ds THEN -rq - rs ELSE rr END AS BIGINT) AS r
  FROM r
), s AS (
  SELECT id AS site_id, q, r, CAST(trunc(radius_km) AS INTEGER) AS k FROM c WHERE kind = 's'
), ring AS (
  SELECT s.site_id, s.q, s.r, s.k, s.q + a.dq AS cq, s.r + b.dr AS cr
  FROM s, LATERAL (SELECT range AS dq FROM range(-s.k, s.k + 1)) a, LATERAL (SELECT range AS dr FROM range(-s.k, s.k + 1)) b
  WHERE (abs(a.dq) + abs(b.dr) + abs(a.dq + b.dr)) / 2 <= s.k
), rest AS (SELECT q AS cq, r AS cr, avg_price FROM c WHERE kind = 'r')
SELECT ring.site_id, ring.q, ring.r, ring.k, count(DISTINCT (ring.cq, ring.cr)) AS cell_count,
       count(rest.cq) AS competitor_count, avg(rest.avg_price) AS avg_price, min(rest.avg_price) AS min_price,
       max(rest.avg_price) AS max_price
FROM ring LEFT JOIN rest ON ring.cq = rest.cq AND ring.cr = rest.cr
GROUP BY 1, 2, 3, 4
