-- Per site: the ten best-rated restaurants within 5 km, unrated ones as zero.
WITH c AS (
  SELECT s.site_id, r.restaurant_id, r.name, CASE WHEN isnan(r.rating) THEN NULL ELSE r.rating END AS rating,
         2 * 6371000.0 * asin(least(1.0, sqrt(pow(sin(radians(r.lat - s.lat) / 2), 2)
           + cos(radians(s.lat)) * cos(radians(r.lat)) * pow(sin(radians(r.lng - s.lng) / 2), 2)))) AS distance_m
  FROM sites s, restaurants r WHERE r.lat IS NOT NULL AND r.lng IS NOT NULL
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY site_id ORDER BY coalesce(rating, 0) DESC, restaurant_id) AS rank
  FROM c WHERE distance_m <= 5000
)
SELECT site_id, CAST(rank AS INTEGER) AS rank, restaurant_id, name, rating FROM ranked WHERE rank <= 10
