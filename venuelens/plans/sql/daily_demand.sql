-- Daily distinct line count and sales total per restaurant over all history.
WITH lines AS (SELECT DISTINCT ON (receipt_id, line_no) * FROM transactions)
SELECT restaurant_id, CAST(transaction_date AT TIME ZONE 'UTC' AS DATE) AS ds, count(*) AS orders,
       CAST(sum(total_amount) AS DECIMAL(28,2)) AS sales
FROM lines GROUP BY 1, 2
