"""Reference SQL (DuckDB dialect) stating what each query returns.

Tests run these over the same tables, registered as views under their names,
and compare them with the Spark jobs. The chain of common table expressions
mirrors the batch stages; each query's SQL ends with its own SELECT.
"""

from __future__ import annotations

from importlib import resources


def load(name: str) -> str:
    """Text of ``<name>.sql`` in this folder."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def chain() -> str:
    """The shared stage chain (rfm_base ... customer_actions) as a WITH list, without the WITH."""
    return load("_chain")



def query(name: str) -> str:
    """Full SQL of a query: the WITH lists it names in its ``-- uses`` line, then its own SELECT."""
    body = load(name)
    marker = body[body.index("-- uses") + len("-- uses"):].split("\n")[0] if "-- uses" in body else ""
    parts = [p.strip() for p in marker.split(",") if p.strip()]
    ctes = [load("_" + p) for p in parts]
    return ("WITH " + ",\n".join(ctes) + "\n" + body) if ctes else body


ORACLE_QUERIES = (
    "rfm", "ticket_stats", "mention_counts", "rfm_base", "lapsed_customers", "transactions_summary",
    "text_events", "keyword_sentiment", "recent_texts", "customer_sentiment", "churn_rate", "churn_features",
    "health_scores", "customer_value", "customer_actions", "campaign_scenarios", "policy_cutoffs",
    "portfolio_kpis", "top_priority", "strategic_segments", "strategic_summary", "tier_confidence_pivot",
    "budget_plan", "action_mix", "executive_summary", "segment_counts", "health_histogram",
    "classification_metrics", "roc_auc", "customer_mart", "population_measures", "risk_measures",
    "value_measures", "campaign_roi", "cost_per_saved_customer", "high_confidence_value", "top_decile_value",
    "best_scenario", "budget_targeted_value", "value_decomposition", "segment_confidence_matrix",
    "clean_tweets", "tweet_tickets", "tweet_mentions", "author_activity", "rfm_stream", "sentiment_stream",
    "tweet_ticket_stream", "retention_cohorts", "support_conversations", "negative_contact_stream",
)


def all_queries() -> dict[str, str]:
    return {name: query(name) for name in ORACLE_QUERIES}
