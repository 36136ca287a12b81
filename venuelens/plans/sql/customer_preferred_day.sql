-- Each customer's weekday (Sunday = 0) with the most distinct lines, ties to the smaller day.
WITH lines AS (SELECT DISTINCT ON (receipt_id, line_no) * FROM transactions WHERE customer_id IS NOT NULL),
agg AS (SELECT customer_id, CAST(dayofweek(transaction_date AT TIME ZONE 'UTC') AS INTEGER) AS day_of_week, count(*) AS visits
        FROM lines GROUP BY 1, 2),
ranked AS (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY visits DESC, day_of_week) AS rn FROM agg)
SELECT customer_id, day_of_week, visits FROM ranked WHERE rn = 1
