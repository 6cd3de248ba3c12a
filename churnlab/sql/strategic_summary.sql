SELECT * FROM ranked_summary -- uses chain, tiers
