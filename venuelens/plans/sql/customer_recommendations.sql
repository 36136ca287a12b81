-- Two offers per customer: 20 % off the item with most distinct lines, and the busiest weekday (Sunday 0).
WITH lines AS (SELECT DISTINCT ON (receipt_id, line_no) * FROM transactions WHERE customer_id IS NOT NULL),
items AS (SELECT customer_id, menu_item, count(*) AS n FROM lines GROUP BY 1, 2),
fav AS (SELECT customer_id, menu_item FROM (
          SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY n DESC, menu_item COLLATE "C") AS rn FROM items) WHERE rn = 1),
days AS (SELECT customer_id, CAST(dayofweek(transaction_date AT TIME ZONE 'UTC') AS INTEGER) AS d, count(*) AS n FROM lines GROUP BY 1, 2),
day AS (SELECT customer_id, d FROM (
          SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY n DESC, d) AS rn FROM days) WHERE rn = 1)
SELECT customer_id, 'discount' AS rec_type, menu_item AS item, CAST(NULL AS INTEGER) AS day_of_week, 20 AS discount_pct,
       '20% off your favourite: ' || menu_item AS offer FROM fav
UNION ALL
SELECT customer_id, 'timing', NULL, d, CAST(NULL AS INTEGER),
       'Special offer for your next ' || ['Sunday', 'Monday', 'Tuesday', 'Wednesday', 'Thursday', 'Friday', 'Saturday'][d + 1] || ' visit'
FROM day
