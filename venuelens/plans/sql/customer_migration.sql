-- Top ten destinations per origin by distinct customers over visit pairs whose later visit
-- lies in the ninety days before 2026-01-01, with the floored mean gap in days.
WITH v AS (SELECT DISTINCT customer_id, restaurant_id, visit_ts, source FROM visits WHERE visit_ts IS NOT NULL),
pairs AS (
  SELECT a.restaurant_id AS origin_id, b.restaurant_id AS destination_id, a.customer_id,
         epoch_us(b.visit_ts) - epoch_us(a.visit_ts) AS gap
  FROM v a JOIN v b ON a.customer_id = b.customer_id
  WHERE a.restaurant_id <> b.restaurant_id AND a.visit_ts < b.visit_ts
    AND b.visit_ts BETWEEN TIMESTAMPTZ '2025-10-03 00:00:00+00' AND TIMESTAMPTZ '2026-01-01 00:00:00+00'
),
agg AS (
  SELECT origin_id, destination_id, count(DISTINCT customer_id) AS customers,
         CAST(floor(sum(CAST(gap AS HUGEINT)) / (count(*) * 86400000000.0)) AS BIGINT) AS avg_gap_days
  FROM pairs GROUP BY 1, 2
),
ranked AS (SELECT *, row_number() OVER (PARTITION BY origin_id ORDER BY customers DESC, destination_id) AS rank FROM agg)
SELECT origin_id, CAST(rank AS INTEGER) AS rank, destination_id, customers, avg_gap_days FROM ranked WHERE rank <= 10
