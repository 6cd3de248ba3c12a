"""The staged retention batch.

Each stage is computed once per run and written to the run's zone; later
stages read the written table. That cuts the lineage between the chained
population statistics (churn rate -> clv -> health -> value -> action
maxima) and lets a lost executor recompute from the last written stage.
Stage tables are wide: they carry every feature column forward, so no stage
joins back to the features.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from functools import cached_property

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlab.config import RetentionConfig
from churnlab.operators import actions as A
from churnlab.operators import features as FE
from churnlab.operators import health as H
from churnlab.operators import rfm as R
from churnlab.operators import sentiment as S
from churnlab.operators import value as V
from churnlab.session import materialize
from churnlab.sources.tables import EventTables

log = logging.getLogger(__name__)

STANDIN = "standin"
MODEL = "model"


class RetentionRun:
    """One batch over a set of event tables.

    ``probabilities`` is ``"standin"`` (closed-form churn probability) or
    ``"model"`` (the best fitted churn model of ``candidates``, all by default).
    ``classifier`` optionally scores the texts; keyword scoring is used otherwise.
    """

    def __init__(
        self,
        spark: SparkSession,
        events: EventTables,
        zone: str,
        config: RetentionConfig = RetentionConfig(),
        probabilities: str = STANDIN,
        classifier: PipelineModel | None = None,
        model_store: str | None = None,
        candidates: Sequence[str] | None = None,
    ):
        self.spark = spark
        self.events = events
        self.zone = zone.rstrip("/")
        self.config = config
        self.probabilities = probabilities
        self.classifier = classifier
        self.model_store = model_store
        self.candidates = candidates
        self.report: dict = {}

    def _write(self, name: str, df: DataFrame) -> DataFrame:
        return materialize(df, f"{self.zone}/{name}")

    # --- stages ---------------------------------------------------------
    @cached_property
    def rfm_base(self) -> DataFrame:
        e = self.events
        return self._write("rfm_base", R.rfm_base(e.purchases, e.support_tickets, e.social_mentions, self.config.as_of))

    @cached_property
    def texts(self) -> DataFrame:
        return S.text_events(self.events.support_tickets, self.events.social_mentions)

    @cached_property
    def sentiment(self) -> DataFrame:
        texts = S.require_rows(self.texts, "ticket or mention")
        scored, engine = S.score_texts(texts, self.classifier)
        self.report["sentiment_engine"] = engine
        log.info("sentiment scored by the %s engine", engine)
        if engine == "keyword":
            table = S.customer_sentiment(texts)
        else:
            table = S.customer_sentiment_from_scores(self._write("scored_texts", scored))
        return self._write("sentiment_customer", table)

    @cached_property
    def features(self) -> DataFrame:
        return self._write("features", FE.churn_features(self.rfm_base, self.sentiment, self.config.features))

    @cached_property
    def models(self):
        from churnlab.operators.models import CANDIDATES, train_churn_models

        return train_churn_models(self.features, self.config.seed, self.candidates or CANDIDATES, self.model_store)

    @cached_property
    def scored(self) -> DataFrame:
        """The features with ``churn_probability``. A fitted model's are written once, as several later statistics read them."""
        if self.probabilities == MODEL:
            from churnlab.operators.models import churn_predictions

            return self._write("model_predictions", churn_predictions(self.models, self.features))
        return self.features.withColumn("churn_probability", FE.standin_probability())

    @cached_property
    def predictions(self) -> DataFrame:
        """customer_id, churned, churn_probability for every feature customer."""
        return self.scored.select("customer_id", "churned", "churn_probability")

    # Health and value are one plan over the written features: their population
    # statistics are scalar subqueries over that table. The wide action stage is
    # written, so later statistics (scenario sizes, budget running costs) nest
    # no further subqueries inside their plans.
    @cached_property
    def health(self) -> DataFrame:
        return H.health_scores(self.scored, self.config.health)

    @cached_property
    def value(self) -> DataFrame:
        return V.customer_value(self.health, self.config.value)

    @cached_property
    def actions(self) -> DataFrame:
        return self._write("customer_actions", A.customer_actions(self.value, self.config.actions))

    @cached_property
    def scenarios(self) -> DataFrame:
        return self._write("campaign_scenarios", A.campaign_scenarios(self.actions))

    # --- published projections -----------------------------------------
    def health_table(self) -> DataFrame:
        """The health_scores table, written."""
        return self._write("health_scores", self.health.select(*H.HEALTH_COLUMNS))

    def value_table(self) -> DataFrame:
        """The customer_value table, written."""
        return self._write("customer_value", self.value.select(*V.VALUE_COLUMNS))

    def actions_table(self) -> DataFrame:
        """The customer_actions table (written as the wide action stage)."""
        return self.actions.select(*A.ACTION_COLUMNS)

    def features_table(self) -> DataFrame:
        return self.features.select(*FE.FEATURE_COLUMNS)

    def spend_table(self) -> DataFrame:
        """Per-customer total spend and priced purchases, equal to the RFM total and frequency."""
        return self.features.select(
            "customer_id", F.col("monetary_total").alias("total_spend"), F.col("frequency").alias("purchases")
        )
