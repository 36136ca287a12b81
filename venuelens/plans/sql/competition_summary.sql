-- Per site: member count, mean rating and members rated four or better.
WITH members AS (
  SELECT s.site_id, r.restaurant_id, r.name, r.lat, r.lng, CASE WHEN isnan(r.rating) THEN NULL ELSE r.rating END AS rating,
         r.price_level, r.categories,
         2 * 6371000.0 * asin(least(1.0, sqrt(pow(sin(radians(r.lat - s.lat) / 2), 2)
           + cos(radians(s.lat)) * cos(radians(r.lat)) * pow(sin(radians(r.lng - s.lng) / 2), 2)))) AS distance_m,
         CASE WHEN s.radius_m IS NULL OR s.radius_m = 0 THEN 5000.0 ELSE s.radius_m END AS radius,
         s.keyword
  FROM sites s, restaurants r
  WHERE r.lat IS NOT NULL AND r.lng IS NOT NULL
), m AS (
  SELECT * FROM members WHERE distance_m <= radius
    AND (keyword IS NULL OR lower(trim(keyword)) = 'restaurant'
         OR coalesce(contains(lower(name), lower(keyword)), false)
         OR coalesce(len(list_filter(categories, lambda c: contains(lower(c), lower(keyword)))) > 0, false))
), summary AS (
  SELECT site_id, count(*) AS total_restaurants, avg(rating) AS avg_rating,
         count(*) FILTER (WHERE rating >= 4.0) AS high_rated
  FROM m GROUP BY 1
)
SELECT * FROM summary
