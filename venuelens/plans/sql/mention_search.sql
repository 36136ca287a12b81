-- Newest hundred posts per restaurant holding its trimmed, lower-cased name on word boundaries,
-- dated from 00:00 UTC thirty days before 2026-01-01 up to 2026-01-01.
WITH posts AS (
  SELECT post_id, date, rawContent AS text, user.username AS username, likeCount AS likes, retweetCount AS retweets
  FROM (SELECT *, row_number() OVER (PARTITION BY post_id ORDER BY collected_at DESC) AS rn FROM raw_posts) WHERE rn = 1
), p AS (
  SELECT * FROM posts WHERE date BETWEEN TIMESTAMPTZ '2025-12-02 00:00:00+00' AND TIMESTAMPTZ '2026-01-01 00:00:00+00'
), r AS (
  SELECT restaurant_id, lower(trim(name)) AS phrase FROM restaurants WHERE length(trim(name)) > 0
), m AS (
  SELECT r.restaurant_id, p.* FROM r JOIN p
    ON regexp_matches(' ' || lower(p.text) || ' ', '[^\p{L}\p{N}]\Q' || r.phrase || '\E[^\p{L}\p{N}]')
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY restaurant_id ORDER BY date DESC, post_id DESC) AS rank FROM m
)
SELECT restaurant_id, CAST(rank AS INTEGER) AS rank, post_id, date, text, username, likes, retweets
FROM ranked WHERE rank <= 100
