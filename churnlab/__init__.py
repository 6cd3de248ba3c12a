"""churnlab: customer-retention analytics as Spark DataFrame jobs.

From purchases, support tickets and social mentions the library computes
recency/frequency/spend features, keyword or model sentiment, lifetime value,
churn labels and models, a 0-100 health score, the expected value of
intervening, a next-best action per customer, campaign and budget plans and
the reporting measures of a BI layer.

Subpackages:
    sources    -- reading, validating and landing event tables; tweet adapter; generators
    functions  -- column expressions and distributed ranking / quantile helpers
    operators  -- the analytic stages, each a function from DataFrames to DataFrames
    plans      -- composed batch runs and one job per published query
    streaming  -- Structured Streaming versions of ingest, RFM and sentiment
"""

__version__ = "0.1.0"
