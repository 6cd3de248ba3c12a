SELECT min(tweet_id) AS conversation_id, count(*) AS tweets, count(*) FILTER (WHERE inbound) AS customer_tweets,
       count(DISTINCT author_id) FILTER (WHERE inbound) AS customers, min(created_at) AS started_at, max(created_at) AS ended_at,
       (min({'at': created_at, 'id': tweet_id, 'score': score}) FILTER (WHERE inbound)).score AS first_sentiment,
       (max({'at': created_at, 'id': tweet_id, 'score': score}) FILTER (WHERE inbound)).score AS last_sentiment,
       NOT (max({'at': created_at, 'id': tweet_id, 'inbound': inbound})).inbound AS support_last
FROM (SELECT *, CASE WHEN p + n = 0 THEN 0.0::DOUBLE ELSE (p - n)::DOUBLE / (p + n) END AS score
      FROM (SELECT *, len(list_filter(['great', 'satisfied', 'quickly', 'fast', 'solved'], lambda w: contains(lower(text), w))) AS p,
                   len(list_filter(['terrible', 'slow', 'unresolved', 'disappointed', 'bugs'], lambda w: contains(lower(text), w))) AS n
            FROM clean_tweets))
JOIN (WITH RECURSIVE links AS (
        SELECT tweet_id AS a, in_response_to_tweet_id AS b FROM tweets WHERE in_response_to_tweet_id IS NOT NULL
        UNION SELECT in_response_to_tweet_id, tweet_id FROM tweets WHERE in_response_to_tweet_id IS NOT NULL),
      reach AS (
        SELECT tweet_id AS a, tweet_id AS b FROM tweets
        UNION SELECT reach.a, links.b FROM reach JOIN links ON reach.b = links.a)
      SELECT a AS tweet_id, min(b) AS thread FROM reach GROUP BY a) USING (tweet_id)
GROUP BY thread -- uses tweets
