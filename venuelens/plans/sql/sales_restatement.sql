WITH lines AS (
    SELECT receipt_id, line_no, any_value(restaurant_id) AS restaurant_id, any_value(total_amount) AS total_amount,
           any_value(transaction_date)::DATE AS ds, any_value(received_at)::DATE AS run_date
    FROM transactions GROUP BY receipt_id, line_no
), booked AS (
    SELECT restaurant_id, ds, run_date, count(*) AS new_lines FROM lines GROUP BY ALL
)
SELECT b.restaurant_id, b.ds, b.run_date, b.new_lines, count(*) AS orders, sum(l.total_amount) AS sales,
       b.run_date = max(b.run_date) OVER (PARTITION BY b.restaurant_id, b.ds) AS is_latest
FROM booked b
JOIN lines l ON l.restaurant_id = b.restaurant_id AND l.ds = b.ds AND l.run_date <= b.run_date
GROUP BY b.restaurant_id, b.ds, b.run_date, b.new_lines
