-- Search document, SHA-256 id and metadata per named restaurant.
SELECT restaurant_id, sha256(name || name || ' - ' || array_to_string(coalesce(categories, []), ' ')) AS id,
       name || ' - ' || array_to_string(coalesce(categories, []), ' ') AS document, name,
       CASE WHEN isnan(rating) THEN NULL ELSE rating END AS rating, price_level,
       CAST(to_json(coalesce(categories, CAST([] AS VARCHAR[]))) AS VARCHAR) AS categories_json,
       coalesce(source, 'unknown') AS source
FROM restaurants WHERE name IS NOT NULL
