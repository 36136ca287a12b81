-- Each customer's five most bought items by distinct lines.
WITH lines AS (SELECT DISTINCT ON (receipt_id, line_no) * FROM transactions WHERE customer_id IS NOT NULL),
agg AS (SELECT customer_id, menu_item, count(*) AS order_count FROM lines GROUP BY 1, 2),
ranked AS (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY order_count DESC, menu_item COLLATE "C") AS rank FROM agg)
SELECT customer_id, CAST(rank AS INTEGER) AS rank, menu_item, order_count FROM ranked WHERE rank <= 5
