SELECT * FROM budget_plan -- uses chain, tiers
