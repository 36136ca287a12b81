-- One row per post from its latest collection.
SELECT post_id, date, text, username, 'twitter' AS platform, likes, retweets FROM (
  SELECT post_id, date, rawContent AS text, user.username AS username, likeCount AS likes, retweetCount AS retweets
  FROM (SELECT *, row_number() OVER (PARTITION BY post_id ORDER BY collected_at DESC) AS rn FROM raw_posts) WHERE rn = 1
)
