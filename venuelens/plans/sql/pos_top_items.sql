-- Top ten items per restaurant by distinct lines over the thirty days before 2026-01-01.
WITH lines AS (
  SELECT DISTINCT ON (receipt_id, line_no) * FROM transactions
  WHERE transaction_date BETWEEN TIMESTAMPTZ '2025-12-02 00:00:00+00' AND TIMESTAMPTZ '2026-01-01 00:00:00+00'
), agg AS (
  SELECT restaurant_id, menu_item, count(*) AS orders, CAST(sum(price) AS DECIMAL(28,2)) AS revenue
  FROM lines GROUP BY 1, 2
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY restaurant_id ORDER BY orders DESC, menu_item COLLATE "C" ASC) AS rank FROM agg
)
SELECT restaurant_id, CAST(rank AS INTEGER) AS rank, menu_item, orders, revenue FROM ranked WHERE rank <= 10
