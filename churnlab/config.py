"""Constants of the retention model, exposed as frozen dataclasses.

The numbers are the business rules of the workload (cut-offs, weights, costs);
callers may pass their own instances to any stage.
"""

from __future__ import annotations

from dataclasses import dataclass, field

DEFAULT_AS_OF = "2026-03-01"

# Keyword lists of the lexicon sentiment scorer, matched as substrings of the
# lower-cased text; each keyword counts at most once per text.
POSITIVE_KEYWORDS = ("great", "satisfied", "quickly", "fast", "solved")
NEGATIVE_KEYWORDS = ("terrible", "slow", "unresolved", "disappointed", "bugs")

# Health segments, from best to worst.
SEGMENTS = ("Healthy", "At Risk", "Critical")
# Confidence buckets of a customer's score, from most to least signal.
CONFIDENCES = ("High", "Medium", "Low")


@dataclass(frozen=True)
class FeatureRules:
    """Churn-rate floor and the rule-based churn label."""

    rate_recency_days: int = 90
    rate_sentiment_below: float = -0.15
    rate_floor: float = 0.03
    label_recency_days: int = 90
    label_sentiment_below: float = -0.10
    label_long_recency_days: int = 110
    label_ticket_volume_above: int = 5


@dataclass(frozen=True)
class HealthRules:
    """Weights of the 0-100 health score and the segment cut-offs."""

    w_churn: float = 0.4
    w_sentiment: float = 0.3
    w_rfm: float = 0.3
    w_recency: float = 0.4
    w_frequency: float = 0.3
    w_monetary: float = 0.3
    healthy_at: float = 70.0
    at_risk_at: float = 40.0


@dataclass(frozen=True)
class ValueRules:
    """Intervention cost, retention uplift and confidence quantiles per segment."""

    intervention_cost: dict = field(
        default_factory=lambda: {"Critical": 45.0, "At Risk": 20.0, "Healthy": 8.0})
    default_cost: float = 15.0
    uplift_base: dict = field(
        default_factory=lambda: {"Critical": 0.22, "At Risk": 0.16, "Healthy": 0.06})
    default_uplift: float = 0.10
    sentiment_effect: float = -0.10
    sentiment_effect_low: float = -0.05
    sentiment_effect_high: float = 0.08
    uplift_low: float = 0.02
    uplift_high: float = 0.45
    medium_quantile: float = 0.33
    high_quantile: float = 0.66


# Next-best-action rules in priority order: (segment, condition name,
# action, reason, cost). Condition names are resolved in operators.actions.
ACTION_RULES = (
    ("Critical", "high_value", "Executive retention outreach", "High value account with critical risk", 55.0),
    ("Critical", None, "Priority support callback", "Critical health segment", 25.0),
    ("At Risk", "negative_sentiment", "Proactive issue resolution", "Negative sentiment trend", 22.0),
    ("At Risk", "lapsing", "Targeted retention offer", "High recency and declining activity", 18.0),
    ("Healthy", "high_value", "Upsell premium plan", "High value healthy customer", 12.0),
)
FALLBACK_ACTION = ("Automated check-in email", "Maintain engagement", 3.0)
UNKNOWN_ACTION_COST = 10.0

# Risk-driver labels, in the order they are listed.
DRIVER_LABELS = (
    "High churn probability",
    "Negative sentiment",
    "Low purchase recency",
    "High ticket volume",
    "High social complaint activity",
)
NO_DRIVER_LABEL = "Stable behavior"


@dataclass(frozen=True)
class ActionRules:
    """Cut-offs of the action policy, the risk drivers and the priority score."""

    high_value_quantile: float = 0.75
    negative_sentiment_below: float = -0.2
    lapsing_recency_above: int = 90
    driver_probability_at: float = 0.60
    driver_sentiment_at: float = -0.2
    driver_recency_at: int = 90
    driver_tickets_at: int = 6
    driver_mentions_at: int = 6
    max_drivers: int = 3
    w_probability: float = 0.45
    w_net_value: float = 0.35
    w_confidence: float = 0.20
    w_cost: float = 0.10
    confidence_weight: dict = field(
        default_factory=lambda: {"High": 1.0, "Medium": 0.85, "Low": 0.7})
    default_confidence_weight: float = 0.8


# Campaign scenarios: label and share (in percent) of positive-value customers.
SCENARIOS = (("Top 5%", 5), ("Top 10%", 10), ("Top 20%", 20))
# Budgets of the prefix budget plan.
PLAN_BUDGETS = (5000.0, 10000.0, 25000.0, 50000.0, 100000.0)
# Budget levels of the tie-aware budget measure: 5,000 to 100,000 by 5,000.
MEASURE_BUDGETS = tuple(float(b) for b in range(5000, 100001, 5000))

# Strategic tiers of the analysis layer, in rule order.
TIERS = (
    "Tier A Rescue (High CLV Critical)",
    "Tier B Rescue (Critical)",
    "Tier C Sentiment Recovery",
    "Tier D Retention Nurture",
    "Tier E Expansion",
    "Tier F Maintain",
)

# The nine model inputs, in order.
MODEL_FEATURES = (
    "recency_days",
    "frequency",
    "monetary_avg",
    "ticket_volume",
    "resolution_time_avg",
    "social_mentions_count",
    "sentiment_mean",
    "sentiment_trend",
    "clv",
)


@dataclass(frozen=True)
class RetentionConfig:
    """All rules of one batch run."""

    as_of: str = DEFAULT_AS_OF
    features: FeatureRules = FeatureRules()
    health: HealthRules = HealthRules()
    value: ValueRules = ValueRules()
    actions: ActionRules = ActionRules()
    seed: int = 42
