SELECT customer_id, social_mentions_count FROM mention_counts -- uses chain
