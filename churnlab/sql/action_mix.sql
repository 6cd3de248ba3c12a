SELECT * FROM action_mix -- uses chain, tiers
