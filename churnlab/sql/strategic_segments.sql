SELECT customer_id, health_segment, next_best_action, score_confidence, strategic_segment FROM tiered -- uses chain, tiers
