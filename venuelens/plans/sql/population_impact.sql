-- Per site: map features and plain-number population inside a 1 km box, with area and density.
WITH b AS (
  SELECT site_id, lat - 1.0 / 111.32 AS min_lat, lat + 1.0 / 111.32 AS max_lat,
         lng - 1.0 / (111.32 * cos(radians(lat))) AS min_lng, lng + 1.0 / (111.32 * cos(radians(lat))) AS max_lng
  FROM sites
), agg AS (
  SELECT b.site_id, count(f.feature_id) AS feature_count,
         coalesce(sum(CASE WHEN regexp_full_match(trim(f.population), '[0-9]+(\.[0-9]+)?')
                          THEN CAST(trim(f.population) AS DOUBLE) END), 0.0) AS population
  FROM b LEFT JOIN map_features f
    ON f.lat BETWEEN b.min_lat AND b.max_lat AND f.lng BETWEEN b.min_lng AND b.max_lng
  GROUP BY 1
)
SELECT b.site_id, feature_count, population, pi() AS area_km2, CAST(trunc(population / pi()) AS BIGINT) AS density,
       min_lat, max_lat, min_lng, max_lng
FROM b JOIN agg USING (site_id)
