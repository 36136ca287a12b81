-- Top ten items of every monitored restaurant over the day before 2026-01-01, by distinct lines.
WITH lines AS (
  SELECT DISTINCT ON (receipt_id, line_no) * FROM transactions
  WHERE transaction_date BETWEEN TIMESTAMPTZ '2025-12-31 00:00:00+00' AND TIMESTAMPTZ '2026-01-01 00:00:00+00'
    AND restaurant_id IN (SELECT restaurant_id FROM restaurants WHERE monitored)
), agg AS (
  SELECT restaurant_id, menu_item, count(*) AS orders, CAST(sum(price) AS DECIMAL(28,2)) AS revenue FROM lines GROUP BY 1, 2
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY restaurant_id ORDER BY orders DESC, menu_item COLLATE "C") AS rank FROM agg
)
SELECT DATE '2026-01-01' AS run_date, restaurant_id, CAST(rank AS INTEGER) AS rank, menu_item, orders, revenue
FROM ranked WHERE rank <= 10
