clean_tweets AS (
  SELECT tweet_id, author_id, inbound, created_at, text, in_response_to_tweet_id FROM (
    SELECT tweet_id, author_id,
           CASE lower(inbound) WHEN 'true' THEN true WHEN 'false' THEN false END AS inbound,
           timezone('UTC', CASE WHEN regexp_matches(created_at, '^(Mon|Tue|Wed|Thu|Fri|Sat|Sun) ')
                                THEN try_strptime(substr(created_at, 5), '%b %d %H:%M:%S %z %Y') END) AS created_at,
           regexp_replace(text, '^[\x{09}-\x{0D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{09}-\x{0D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS text,
           in_response_to_tweet_id
    FROM tweets)
  WHERE created_at IS NOT NULL AND author_id IS NOT NULL AND text IS NOT NULL AND text <> '' AND inbound IS NOT NULL
),
inbound AS (SELECT * FROM clean_tweets WHERE inbound)
