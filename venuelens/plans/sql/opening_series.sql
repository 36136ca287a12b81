-- Openings per trimmed, lower-cased locality and opening day.
SELECT lower(trim(locality)) AS zone, opened_on AS ds, count(DISTINCT restaurant_id) AS new_restaurants
FROM restaurants WHERE opened_on IS NOT NULL GROUP BY 1, 2
