"""One job per published query: ``job(spark, source_dir) -> DataFrame``.

``source_dir`` holds the input tables as ``<name>.parquet``. Jobs that write
stage tables use the zone of that input (see :mod:`churnlab.session`).
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlab.config import DEFAULT_AS_OF, RetentionConfig
from churnlab.operators import features as FE
from churnlab.operators import rfm as R
from churnlab.operators import sentiment as S
from churnlab.operators.measures import NO_SLICERS, Slicers
from churnlab.operators.models import CANDIDATES
from churnlab.plans.batch import MODEL, STANDIN, RetentionRun
from churnlab.session import materialize, run_zone, zone_for
from churnlab.sources.published import latest, publish
from churnlab.sources.tables import EVENT_TABLES, EventTables, load_event_tables, read_table


def retention_run(spark: SparkSession, source_dir: str, probabilities: str = STANDIN, **kw) -> RetentionRun:
    """The batch over ``source_dir``; fitted churn models are kept in the input's model store."""
    kw.setdefault("model_store", zone_for(spark, source_dir, "models"))
    return RetentionRun(spark, load_event_tables(spark, source_dir), run_zone(spark, source_dir, probabilities),
                        probabilities=probabilities, **kw)


def published_address(spark: SparkSession, source_dir: str, name: str) -> str:
    """Where the jobs over ``source_dir`` publish: ``mart``, ``rfm_base``, ``raw``, ``tweet_events`` and others.

    Read it with :func:`churnlab.sources.published.read_published`.
    """
    return f"{zone_for(spark, source_dir, 'published')}/{name}"


# --- RFM ------------------------------------------------------------------
def rfm(spark: SparkSession, source_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return R.rfm(read_table(spark, source_dir, "purchases"), as_of)


def ticket_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.ticket_stats(read_table(spark, source_dir, "support_tickets"))


def mention_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.mention_counts(read_table(spark, source_dir, "social_mentions"))


def rfm_base(spark: SparkSession, source_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Activity per buyer, published in place of the previous table."""
    e = load_event_tables(spark, source_dir)
    base = R.rfm_base(e.purchases, e.support_tickets, e.social_mentions, as_of)
    return publish(spark, published_address(spark, source_dir, "rfm_base"), lambda folder: materialize(base, f"{folder}/rfm_base"))


def lapsed_customers(spark: SparkSession, source_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return R.lapsed_customers(read_table(spark, source_dir, "purchases"), as_of)


def transactions_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.transactions_summary(read_table(spark, source_dir, "purchases"))


def approx_distinct_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.approx_distinct_customers({t: read_table(spark, source_dir, t) for t in EVENT_TABLES})


# --- sentiment ------------------------------------------------------------
def _texts(spark, source_dir):
    return S.text_events(read_table(spark, source_dir, "support_tickets"), read_table(spark, source_dir, "social_mentions"))


def text_events(spark: SparkSession, source_dir: str) -> DataFrame:
    return S.require_rows(_texts(spark, source_dir), "ticket or mention")


def keyword_sentiment(spark: SparkSession, source_dir: str) -> DataFrame:
    return S.keyword_sentiment(_texts(spark, source_dir))


def recent_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    texts = _texts(spark, source_dir)
    return S.recent_texts(S.keyword_sentiment(texts), texts)


def customer_sentiment(spark: SparkSession, source_dir: str) -> DataFrame:
    return retention_run(spark, source_dir).sentiment


def model_sentiment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score all texts with a text classifier.

    ``spark.churnlab.sentimentModel`` may name a saved pipeline of
    :func:`churnlab.operators.sentiment.fit_text_classifier`; if it can't be
    loaded, keywords score the texts. Without the setting, a classifier is
    fitted on what else stands in texts whose keywords lean one way.
    """
    texts = _texts(spark, source_dir)
    saved = spark.conf.get("spark.churnlab.sentimentModel", None)
    classifier = S.load_text_classifier(saved) if saved else S.fit_text_classifier(S.keyword_labels(texts))
    return S.score_texts(texts, classifier)[0]


# --- features -------------------------------------------------------------
def churn_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    run = retention_run(spark, source_dir)
    return FE.churn_rate(FE.join_sentiment(run.rfm_base, run.sentiment))


def churn_features(spark: SparkSession, source_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return retention_run(spark, source_dir, config=RetentionConfig(as_of=as_of)).features_table()


# --- health, value, actions -----------------------------------------------
def health_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    return retention_run(spark, source_dir).health_table()


def customer_value(spark: SparkSession, source_dir: str) -> DataFrame:
    return retention_run(spark, source_dir).value_table()


def customer_actions(spark: SparkSession, source_dir: str) -> DataFrame:
    return retention_run(spark, source_dir).actions_table()


def campaign_scenarios(spark: SparkSession, source_dir: str) -> DataFrame:
    return retention_run(spark, source_dir).scenarios


def policy_cutoffs(spark: SparkSession, source_dir: str) -> DataFrame:
    from churnlab.operators.actions import policy_cutoffs as cutoffs

    return cutoffs(retention_run(spark, source_dir).actions)


# --- analysis -------------------------------------------------------------
def _actions(spark, source_dir):
    return retention_run(spark, source_dir).actions


def portfolio_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    from churnlab.operators.analysis import portfolio_kpis as kpis

    return kpis(retention_run(spark, source_dir).value)


def top_priority(spark: SparkSession, source_dir: str, k: int = 20) -> DataFrame:
    from churnlab.operators.analysis import top_priority as top

    return top(_actions(spark, source_dir), k)


def _tiered(spark, source_dir):
    from churnlab.operators.analysis import strategic_segments as tiers

    run = retention_run(spark, source_dir)
    return materialize(tiers(run.actions), f"{run.zone}/strategic_segments")


def strategic_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    return _tiered(spark, source_dir).select(
        "customer_id", "health_segment", "next_best_action", "score_confidence", "strategic_segment")


def strategic_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    from churnlab.operators.analysis import strategic_summary as summary

    return summary(_tiered(spark, source_dir))


def tier_confidence_pivot(spark: SparkSession, source_dir: str) -> DataFrame:
    from churnlab.operators.analysis import tier_confidence_pivot as pivot

    return pivot(_tiered(spark, source_dir))


def budget_plan(spark: SparkSession, source_dir: str) -> DataFrame:
    from churnlab.operators.analysis import budget_plan as plan

    return plan(_actions(spark, source_dir))


def bootstrap_ci(spark: SparkSession, source_dir: str) -> DataFrame:
    from churnlab.operators.analysis import bootstrap_ci as boot

    return boot(_actions(spark, source_dir))


def action_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    from churnlab.operators.analysis import action_mix as mix

    return mix(_actions(spark, source_dir))


def executive_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    from churnlab.operators import analysis as AN

    run = retention_run(spark, source_dir)
    tiered = materialize(AN.strategic_segments(run.actions), f"{run.zone}/strategic_segments")
    plan = materialize(AN.budget_plan(run.actions), f"{run.zone}/budget_plan")
    return AN.executive_summary(AN.strategic_summary(tiered), plan, AN.action_mix(run.actions))


def segment_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    from churnlab.operators.analysis import segment_counts as counts

    return counts(retention_run(spark, source_dir).health)


def health_histogram(spark: SparkSession, source_dir: str) -> DataFrame:
    from churnlab.operators.analysis import health_histogram as hist

    return hist(retention_run(spark, source_dir).health)


def health_density(spark: SparkSession, source_dir: str) -> DataFrame:
    from churnlab.operators.analysis import health_density as kde

    return kde(retention_run(spark, source_dir).health)


def approx_clv_percentiles(spark: SparkSession, source_dir: str) -> DataFrame:
    from churnlab.operators.analysis import approx_clv_percentiles as pct

    return pct(retention_run(spark, source_dir).features)


# --- BI measures ----------------------------------------------------------
def customer_mart(spark: SparkSession, source_dir: str, slicers: Slicers = NO_SLICERS) -> DataFrame:
    from churnlab.operators.measures import customer_mart as mart

    return mart(_actions(spark, source_dir), slicers)


def _measure(name):
    def job(spark: SparkSession, source_dir: str, slicers: Slicers = NO_SLICERS) -> DataFrame:
        from churnlab.operators import measures as M

        return getattr(M, name)(customer_mart(spark, source_dir, slicers))

    job.__name__ = name
    job.__doc__ = f"The {name.replace('_', ' ')} measure over the customer mart, all of it unless ``slicers`` filter it."
    return job


population_measures = _measure("population_measures")
risk_measures = _measure("risk_measures")
value_measures = _measure("value_measures")
campaign_roi = _measure("campaign_roi")
cost_per_saved_customer = _measure("cost_per_saved_customer")
high_confidence_value = _measure("high_confidence_value")
top_decile_value = _measure("top_decile_value")
budget_targeted_value = _measure("budget_targeted_value")
value_decomposition = _measure("value_decomposition")
segment_confidence_matrix = _measure("segment_confidence_matrix")


def best_scenario(spark: SparkSession, source_dir: str) -> DataFrame:
    from churnlab.operators.measures import best_scenario as best

    return best(retention_run(spark, source_dir).scenarios)


# --- models ---------------------------------------------------------------
def _features(spark, source_dir):
    return retention_run(spark, source_dir).features


def stratified_split(spark: SparkSession, source_dir: str) -> DataFrame:
    from churnlab.operators.models import stratified_split as split

    return split(_features(spark, source_dir))


def _one_model(name):
    def job(spark: SparkSession, source_dir: str) -> DataFrame:
        return retention_run(spark, source_dir, MODEL).models.test_scores[name]

    job.__doc__ = f"Fit the {name.replace('_', ' ')} churn model on the train split and score the test split."
    return job


logistic_churn_model = _one_model("logistic_regression")
forest_churn_model = _one_model("random_forest")
boosted_churn_model = _one_model("boosted_trees")


def train_churn_models(spark: SparkSession, source_dir: str) -> DataFrame:
    run = retention_run(spark, source_dir, MODEL)
    return materialize(run.models.metrics, f"{run.zone}/model_metrics")


def churn_predictions(spark: SparkSession, source_dir: str) -> DataFrame:
    return retention_run(spark, source_dir, MODEL).predictions


def feature_importance(spark: SparkSession, source_dir: str) -> DataFrame:
    from churnlab.operators.models import feature_importance as importance

    run = retention_run(spark, source_dir, MODEL)
    return materialize(importance(run.models), f"{run.zone}/feature_importance")


def _standin_pairs(spark, source_dir):
    return _features(spark, source_dir).select("churned", FE.standin_probability().alias("churn_probability"))


def classification_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    from churnlab.operators.models import classification_counts

    return classification_counts(_standin_pairs(spark, source_dir))


def roc_auc(spark: SparkSession, source_dir: str) -> DataFrame:
    from churnlab.operators.models import roc_auc as auc

    return auc(_standin_pairs(spark, source_dir))


# --- support tweets -------------------------------------------------------
def _tweets(spark, source_dir):
    from churnlab.sources.tweets import tweet_scan
    from churnlab.sources.tables import table_path

    return tweet_scan(spark, table_path(source_dir, "tweets"))


def clean_tweets(spark: SparkSession, source_dir: str) -> DataFrame:
    from churnlab.sources.tweets import clean_tweets as clean

    return clean(_tweets(spark, source_dir))


def _inbound(spark, source_dir, check=True):
    from churnlab.sources.tweets import clean_tweets as clean, inbound_tweets

    return inbound_tweets(clean(_tweets(spark, source_dir)), check)


def tweet_tickets(spark: SparkSession, source_dir: str) -> DataFrame:
    from churnlab.sources.tweets import tweets_to_tickets

    return tweets_to_tickets(_inbound(spark, source_dir))


def tweet_mentions(spark: SparkSession, source_dir: str) -> DataFrame:
    from churnlab.sources.tweets import tweets_to_mentions

    return tweets_to_mentions(_inbound(spark, source_dir))


def author_activity(spark: SparkSession, source_dir: str) -> DataFrame:
    from churnlab.sources.tweets import author_activity as activity

    return activity(_inbound(spark, source_dir, check=False))


def proxy_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    from churnlab.sources.tweets import author_activity as activity, proxy_transactions as proxy

    return proxy(activity(_inbound(spark, source_dir, check=False)))


def adapt_tweets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the tweet dump as the three event tables, in place of earlier ones; row counts."""
    from churnlab.sources.tables import table_path
    from churnlab.sources.tweets import adapt_tweets as adapt

    source = table_path(source_dir, "tweets")
    return publish(spark, published_address(spark, source_dir, "tweet_events"), lambda folder: materialize(adapt(spark, source, folder), f"{folder}/report"))


# --- ingest, publishing, whole runs ----------------------------------------
def ingest_event_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Validate the uploaded files and publish them as the raw zone, in place of the previous copy; rows per table."""
    from churnlab.sources.files import ingest_event_files as ingest
    from churnlab.sources.tables import table_path

    paths = {t: table_path(source_dir, t) for t in EVENT_TABLES}
    return publish(spark, published_address(spark, source_dir, "raw"), lambda folder: ingest(spark, paths, folder))


def _publish(run: RetentionRun, address: str) -> DataFrame:
    from churnlab.plans.mart import publish_mart as tables

    return publish(run.spark, address, lambda folder: materialize(tables(run, folder), f"{folder}/report"))


def publish_mart(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the seven reporting tables together, in place of the earlier ones; rows per table."""
    return _publish(retention_run(spark, source_dir, MODEL), published_address(spark, source_dir, "mart"))


def quality_checks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the reporting tables and check them against the acceptance rules."""
    from churnlab.plans.mart import quality_checks as checks

    run = retention_run(spark, source_dir, MODEL)
    address = published_address(spark, source_dir, "mart")
    _publish(run, address)
    raw = {t: getattr(run.events, t) for t in EVENT_TABLES}
    return checks(spark, latest(spark, address), raw)


def retention_batch_run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw events -> features -> models -> health -> value -> actions -> scenarios -> mart; rows of every stage's table."""
    run = retention_run(spark, source_dir, MODEL)
    published = _publish(run, published_address(spark, source_dir, "mart"))
    return _row_counts({**{t: getattr(run.events, t) for t in EVENT_TABLES}, "rfm_base": run.rfm_base, "sentiment": run.sentiment}).unionByName(published)


def tweet_retention_run(spark: SparkSession, source_dir: str, candidates: Sequence[str] = CANDIDATES) -> DataFrame:
    """Adapt the support-tweet dump to event tables, run the whole batch on them, return the quality report."""
    from churnlab.plans.mart import quality_checks as checks
    from churnlab.sources.tables import table_path
    from churnlab.sources.tweets import adapt_tweets as adapt

    base = run_zone(spark, source_dir, "tweet_run")
    adapt(spark, table_path(source_dir, "tweets"), f"{base}/raw").collect()
    events = EventTables(*(spark.read.parquet(f"{base}/raw/{t}") for t in EVENT_TABLES))
    run = RetentionRun(spark, events, base, probabilities=MODEL, model_store=zone_for(spark, source_dir, "tweet_models"),
                       candidates=candidates)
    address = published_address(spark, source_dir, "tweet_mart")
    _publish(run, address)
    return checks(spark, latest(spark, address), {t: getattr(events, t) for t in EVENT_TABLES})


def _synthetic_events(spark, source_dir, base, n, seed):
    """Written synthetic tables of ``n`` customers (default: as many as bought anything, but at least 800)."""
    from churnlab.sources.generate import generate_dataset, patterns

    given = load_event_tables(spark, source_dir)
    n = n or max(800, given.purchases.where(F.col("customer_id").isNotNull()).select("customer_id").distinct().count())
    events = generate_dataset(spark, patterns(given, seed), n, seed)
    return EventTables(*(materialize(getattr(events, t), f"{base}/raw/{t}") for t in EVENT_TABLES))


def _row_counts(tables: dict[str, DataFrame], *more) -> DataFrame:
    counts = [df.agg(F.count(F.lit(1)).alias("rows"), *more).select(F.lit(name).alias("table"), "*") for name, df in tables.items()]
    return reduce(DataFrame.unionByName, counts)


def synthetic_event_tables(spark: SparkSession, source_dir: str, n: int | None = None, seed: int = 42) -> DataFrame:
    """Write synthetic event tables that follow the given ones; rows and customers of each."""
    events = _synthetic_events(spark, source_dir, run_zone(spark, source_dir, "synthetic"), n, seed)
    return _row_counts({t: getattr(events, t) for t in EVENT_TABLES}, F.count_distinct("customer_id").alias("customers"))


def synthetic_retention_run(spark: SparkSession, source_dir: str, n: int | None = None, seed: int = 42,
                            candidates: Sequence[str] = CANDIDATES) -> DataFrame:
    """Generate synthetic events, run the whole batch on them alone, check it; rows of every table written."""
    from churnlab.plans.mart import quality_checks as checks

    base = run_zone(spark, source_dir, "synthetic_run")
    events = _synthetic_events(spark, source_dir, base, n, seed)
    raw = {t: getattr(events, t) for t in EVENT_TABLES}
    run = RetentionRun(spark, events, base, probabilities=MODEL, model_store=zone_for(spark, source_dir, "synthetic_models"),
                       candidates=candidates)
    address = published_address(spark, source_dir, "synthetic_mart")
    published = _publish(run, address)
    broken = [r["rule"] for r in checks(spark, latest(spark, address), raw).where(~F.col("passed")).collect()]
    if broken:
        raise ValueError(f"the published tables break the rules {broken}")
    return _row_counts(raw).unionByName(published)


def tweet_response_times(spark: SparkSession, source_dir: str) -> DataFrame:
    """How long each customer tweet waited for its first support reply."""
    from churnlab.sources.tweets import response_times

    return response_times(clean_tweets(spark, source_dir))


def support_conversations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Support tweets as conversations: did the customer's mood improve, and who had the last word?"""
    from churnlab.operators.conversations import support_conversations as conversations

    return conversations(_tweets(spark, source_dir))


# --- streams --------------------------------------------------------------
def _stream_dirs(spark, source_dir, name, tables):
    """Output folder and checkpoint of a stream; the checkpoint lives beside the output it describes.

    Both belong to one version of the input files, so a replaced file is read
    again. To go on from earlier state as files arrive, call the functions of
    ``churnlab.streaming.jobs`` with folders of your own.
    """
    from churnlab.sources.tables import table_path
    from churnlab.streaming.jobs import STATE_VERSION, input_version

    version = input_version(spark, *[table_path(source_dir, t) for t in tables])
    out = zone_for(spark, source_dir, "streams") + f"/{STATE_VERSION}/{name}/{version}"
    return out, f"{out}/_checkpoint"


def rfm_stream(spark: SparkSession, source_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    from churnlab.sources.tables import table_path
    from churnlab.streaming.jobs import rfm_stream as run

    out, ckpt = _stream_dirs(spark, source_dir, "rfm_stream", ["purchases"])
    return run(spark, table_path(source_dir, "purchases"), out, ckpt, as_of)


def sentiment_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    from churnlab.sources.tables import table_path
    from churnlab.streaming.jobs import sentiment_stream as run

    out, ckpt = _stream_dirs(spark, source_dir, "sentiment_stream", ["support_tickets", "social_mentions"])
    return run(spark, table_path(source_dir, "support_tickets"), table_path(source_dir, "social_mentions"), out, ckpt)


def negative_contact_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """Negative tickets and mentions of buyers, with what each customer had bought by then."""
    from churnlab.sources.tables import table_path
    from churnlab.streaming.jobs import negative_contact_stream as run

    out, ckpt = _stream_dirs(spark, source_dir, "negative_contact_stream", EVENT_TABLES)
    return run(spark, *[table_path(source_dir, t) for t in EVENT_TABLES], out, ckpt)


def event_ingest_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    from churnlab.sources.tables import table_path
    from churnlab.streaming.jobs import event_ingest_stream as run

    out, ckpt = _stream_dirs(spark, source_dir, "event_ingest_stream", EVENT_TABLES)
    return run(spark, {t: table_path(source_dir, t) for t in EVENT_TABLES}, out + "/raw", ckpt)


def tweet_ticket_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    from churnlab.sources.tables import table_path
    from churnlab.streaming.jobs import tweet_ticket_stream as run

    out, ckpt = _stream_dirs(spark, source_dir, "tweet_ticket_stream", ["tweets"])
    return run(spark, table_path(source_dir, "tweets"), out + "/support_tickets", ckpt)


def retention_cohorts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly first-purchase cohorts and the share of each still buying in each later month."""
    return R.retention_cohorts(read_table(spark, source_dir, "purchases"))


# --- looking back -----------------------------------------------------------
def segment_migration(spark: SparkSession, source_dir: str, first: str = "2025-03-01", months: int = 13) -> DataFrame:
    """Customers moving between health segments from one month start to the next."""
    from churnlab.operators import history as H

    zone = run_zone(spark, source_dir, "migration")
    states = materialize(H.states(load_event_tables(spark, source_dir), H.month_starts(first, months)), f"{zone}/states")
    return H.segment_moves(materialize(H.health_over_time(states), f"{zone}/health_over_time"))


def lapse_after_contact(spark: SparkSession, source_dir: str, until: str = "2025-12-01") -> DataFrame:
    """Whether customers go quiet more often after a negative contact than after a positive one."""
    from churnlab.operators.history import lapse_after_contact as lapse

    return lapse(load_event_tables(spark, source_dir), until)


def as_it_stood(spark: SparkSession, source_dir: str, day: str) -> RetentionRun:
    """The batch as of ``day``, from the events dated on or before it."""
    events = load_event_tables(spark, source_dir)
    until = EventTables(*(getattr(events, t).where(F.col("date") <= F.lit(day).cast("date")) for t in EVENT_TABLES))
    return RetentionRun(spark, until, run_zone(spark, source_dir, f"as_of_{day}"), config=RetentionConfig(as_of=day))


def _bought_after(spark, source_dir, day, days=90):
    """``customer_id`` and ``later_spend`` of everyone with a purchase in the ``days`` after ``day``."""
    start = F.lit(day).cast("date")
    later = read_table(spark, source_dir, "purchases").where((F.col("date") > start) & (F.col("date") <= F.date_add(start, days)))
    return R.transactions_summary(later).select("customer_id", F.col("total_spend").alias("later_spend"))


def churn_backtest(spark: SparkSession, source_dir: str, trained_at: str = "2025-09-02", scored_at: str = "2025-12-01",
                   candidates: Sequence[str] = CANDIDATES) -> DataFrame:
    """Churn models fitted on what customers of an earlier day did next, scoring the customers of a later day.

    The scores and each model's metrics are published as ``churn_backtest``.
    """
    from churnlab.operators import models as M

    def snapshot(day: str) -> DataFrame:
        later = _bought_after(spark, source_dir, day)
        found = as_it_stood(spark, source_dir, day).features.drop("churned").join(later, "customer_id", "left")
        return found.withColumn("churned", F.col("later_spend").isNull().cast("int"))

    def write(folder: str) -> DataFrame:
        scored = materialize(M.backtest(snapshot(trained_at), snapshot(scored_at), candidates=candidates), f"{folder}/scores")
        materialize(M.model_metrics(scored, candidates), f"{folder}/metrics")
        return scored

    return publish(spark, published_address(spark, source_dir, "churn_backtest"), write)


def policy_backtest(spark: SparkSession, source_dir: str, day: str = "2025-12-01") -> DataFrame:
    """Per action recommended on ``day``: how many customers then stopped buying, and what the others spent."""
    later = _bought_after(spark, source_dir, day)
    known = as_it_stood(spark, source_dir, day).actions.select("customer_id", "next_best_action", "churn_probability", "expected_net_value")
    lapsed = F.count_if(F.col("later_spend").isNull())
    return known.join(later, "customer_id", "left").groupBy("next_best_action").agg(
        F.count(F.lit(1)).alias("customers"), F.avg("churn_probability").alias("avg_churn_probability"),
        F.sum("expected_net_value").alias("expected_net_value"), lapsed.alias("lapsed_customers"),
        (lapsed / F.count(F.lit(1))).alias("lapse_share"), F.coalesce(F.sum("later_spend"), F.lit(0.0)).alias("later_spend"))


def churn_calibration(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predicted against observed churn per decile of the fitted model's probabilities."""
    from churnlab.operators.models import calibration

    run = retention_run(spark, source_dir, MODEL)
    return calibration(run.predictions.join(run.models.split.select("customer_id", "split"), "customer_id"))


def repair_event_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the event tables with ids written alike and without double postings, and the rows set aside; counts per table."""
    from churnlab.sources.repair import repair_table

    def write(folder: str) -> DataFrame:
        counts = [repair_table(read_table(spark, source_dir, t), t, folder) for t in EVENT_TABLES]
        return materialize(reduce(DataFrame.unionByName, counts), f"{folder}/report")

    return publish(spark, published_address(spark, source_dir, "repaired_events"), write)


def campaign_contact_list(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whom to contact so that each budget brings the most net value."""
    from churnlab.operators.contacts import contact_lists

    return contact_lists(_actions(spark, source_dir))


def lapse_words(spark: SparkSession, source_dir: str, until: str = "2025-12-01") -> DataFrame:
    """Words that customers who then stop buying write more often than others."""
    from churnlab.operators.history import lapse_words as words

    return words(load_event_tables(spark, source_dir), until)


def spend_forecast(spark: SparkSession, source_dir: str, learnt_at: str = "2025-09-02", day: str = "2025-12-01") -> DataFrame:
    """What each customer will spend in the 90 days after ``day``, beside what they did spend."""
    from churnlab.operators import forecast as FC

    def snapshot(at: str) -> DataFrame:
        recent = FC.recent_spend(read_table(spark, source_dir, "purchases"), at)
        found = as_it_stood(spark, source_dir, at).features.join(recent, "customer_id", "left")
        return found.join(_bought_after(spark, source_dir, at), "customer_id", "left").fillna(0)

    return FC.spend_forecast(snapshot(learnt_at), snapshot(day)).select("customer_id", "forecast_spend", "later_spend")
