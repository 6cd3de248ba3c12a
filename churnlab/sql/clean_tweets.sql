SELECT * FROM clean_tweets -- uses tweets
