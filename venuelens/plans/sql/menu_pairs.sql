WITH lines AS (
    SELECT DISTINCT receipt_id, line_no, restaurant_id, menu_item FROM transactions
), items AS (
    SELECT DISTINCT restaurant_id, receipt_id, menu_item FROM lines
), one AS (
    SELECT restaurant_id, menu_item, count(*) AS n FROM items GROUP BY ALL
), every AS (
    SELECT restaurant_id, count(DISTINCT receipt_id) AS n FROM items GROUP BY ALL
), two AS (
    SELECT a.restaurant_id, a.menu_item AS item_a, b.menu_item AS item_b, count(*) AS receipts
    FROM items a JOIN items b ON a.restaurant_id = b.restaurant_id AND a.receipt_id = b.receipt_id AND a.menu_item < b.menu_item
    GROUP BY ALL
)
SELECT t.restaurant_id, item_a, item_b, receipts, a.n AS receipts_a, b.n AS receipts_b,
       receipts * e.n / (a.n * b.n)::DOUBLE AS lift
FROM two t
JOIN one a ON a.restaurant_id = t.restaurant_id AND a.menu_item = item_a
JOIN one b ON b.restaurant_id = t.restaurant_id AND b.menu_item = item_b
JOIN every e ON e.restaurant_id = t.restaurant_id
