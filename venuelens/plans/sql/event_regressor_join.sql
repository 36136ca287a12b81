-- History days (distinct-line counts) and the thirty days after each restaurant's last day,
-- with the day's summed local event impact, 0 when none.
WITH lines AS (SELECT DISTINCT ON (receipt_id, line_no) * FROM transactions),
daily AS (SELECT restaurant_id, CAST(transaction_date AT TIME ZONE 'UTC' AS DATE) AS ds, count(*) AS y FROM lines GROUP BY 1, 2),
last AS (SELECT restaurant_id, max(ds) AS last FROM daily GROUP BY 1),
fut AS (SELECT restaurant_id, CAST(last + INTERVAL (i) DAY AS DATE) AS ds, CAST(NULL AS BIGINT) AS y
        FROM last, range(1, 31) t(i)),
ev AS (SELECT restaurant_id, e.ds AS ds, sum(CASE WHEN isnan(e.event_impact) THEN NULL ELSE e.event_impact END) AS v
       FROM (SELECT restaurant_id, unnest(local_events) AS e FROM restaurants) GROUP BY 1, 2),
both_kinds AS (SELECT restaurant_id, ds, y, false AS is_future FROM daily UNION ALL SELECT restaurant_id, ds, y, true FROM fut)
SELECT b.restaurant_id, b.ds, b.y, b.is_future, coalesce(ev.v, 0.0) AS event_impact
FROM both_kinds b LEFT JOIN ev ON b.restaurant_id = ev.restaurant_id AND b.ds = ev.ds
