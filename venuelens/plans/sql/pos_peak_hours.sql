-- Lines per UTC hour for each restaurant over the thirty days before 2026-01-01, ranked busiest first.
WITH lines AS (
  SELECT DISTINCT ON (receipt_id, line_no) * FROM transactions
  WHERE transaction_date BETWEEN TIMESTAMPTZ '2025-12-02 00:00:00+00' AND TIMESTAMPTZ '2026-01-01 00:00:00+00'
), agg AS (
  SELECT restaurant_id, CAST(hour(transaction_date AT TIME ZONE 'UTC') AS INTEGER) AS hour, count(*) AS transactions
  FROM lines GROUP BY 1, 2
)
SELECT restaurant_id, hour, transactions,
       CAST(row_number() OVER (PARTITION BY restaurant_id ORDER BY transactions DESC, hour) AS INTEGER) AS rank
FROM agg
