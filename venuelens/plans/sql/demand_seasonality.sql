-- Mean residual of each restaurant's OLS line over daily distinct-line counts, by weekday (Monday 0) and month.
WITH lines AS (SELECT DISTINCT ON (receipt_id, line_no) * FROM transactions),
daily AS (SELECT restaurant_id, CAST(transaction_date AT TIME ZONE 'UTC' AS DATE) AS ds, count(*)::DOUBLE AS y FROM lines GROUP BY 1, 2),
d AS (SELECT *, CAST(ds - DATE '2024-01-01' AS DOUBLE) AS t FROM daily),
fit AS (SELECT restaurant_id, count(*) AS n, avg(y) AS m, regr_slope(y, t) AS b, regr_intercept(y, t) AS a FROM d GROUP BY 1),
res AS (SELECT d.restaurant_id, d.ds,
               d.y - (CASE WHEN n >= 2 THEN coalesce(a, m) ELSE m END + CASE WHEN n >= 2 THEN coalesce(b, 0) ELSE 0 END * d.t) AS r
        FROM d JOIN fit USING (restaurant_id))
SELECT restaurant_id, 'weekly' AS component, CAST(isodow(ds) - 1 AS INTEGER) AS period, avg(r) AS effect FROM res GROUP BY 1, 2, 3
UNION ALL
SELECT restaurant_id, 'yearly', CAST(month(ds) AS INTEGER), avg(r) FROM res GROUP BY 1, 2, 3
