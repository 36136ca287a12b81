-- Distinct lines per UTC hour over the day before 2026-01-01 for every monitored restaurant, busiest first.
WITH lines AS (
  SELECT DISTINCT ON (receipt_id, line_no) * FROM transactions
  WHERE transaction_date BETWEEN TIMESTAMPTZ '2025-12-31 00:00:00+00' AND TIMESTAMPTZ '2026-01-01 00:00:00+00'
    AND restaurant_id IN (SELECT restaurant_id FROM restaurants WHERE monitored)
), agg AS (
  SELECT restaurant_id, CAST(hour(transaction_date AT TIME ZONE 'UTC') AS INTEGER) AS hour, count(*) AS transactions
  FROM lines GROUP BY 1, 2
)
SELECT DATE '2026-01-01' AS run_date, restaurant_id, hour, transactions,
       CAST(row_number() OVER (PARTITION BY restaurant_id ORDER BY transactions DESC, hour) AS INTEGER) AS rank
FROM agg
