-- Distinct POS lines of all restaurants over the thirty days before 2026-01-01.
SELECT DISTINCT ON (receipt_id, line_no) receipt_id, line_no, restaurant_id, customer_id, menu_item, quantity,
       price, total_amount, transaction_date
FROM transactions
WHERE transaction_date BETWEEN TIMESTAMPTZ '2025-12-02 00:00:00+00' AND TIMESTAMPTZ '2026-01-01 00:00:00+00'
