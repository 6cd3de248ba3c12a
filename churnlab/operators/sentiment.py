"""Text sentiment: union of customer texts, keyword scores, recent window, per-customer stats.

Keyword scores are (p - n) / (p + n) with p + n <= 10, so every score is a
whole multiple of 1/2520. Per-customer means are computed from the exact sum
of those multiples and divided once, so a mean that sits on a rule threshold
(-0.10, -0.15, -0.2) compares exactly, however the rows are partitioned.
"""

from __future__ import annotations

import logging

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, RegexTokenizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlab.config import NEGATIVE_KEYWORDS, POSITIVE_KEYWORDS
from churnlab.functions.stats import lit, scalars, spread
from churnlab.session import staged

log = logging.getLogger(__name__)

TEXT_COLUMNS = ("customer_id", "date", "text")
SENTIMENT_COLUMNS = ("sentiment_mean", "sentiment_min", "sentiment_max", "sentiment_recent_mean", "sentiment_trend")
SCORE_UNIT = 2520  # least common multiple of 1..10
RECENT_DAYS = 30


def text_events(tickets: DataFrame, mentions: DataFrame) -> DataFrame:
    """Bag union of (customer_id, date, text) of tickets and mentions, rows kept as they are."""
    return tickets.select(*TEXT_COLUMNS).unionByName(mentions.select(*TEXT_COLUMNS))


def require_rows(df: DataFrame, what: str) -> DataFrame:
    if df.isEmpty():
        raise ValueError(f"no {what} rows to score")
    return df


def _keyword_hits(text: Column, words) -> Column:
    return _hits_in(F.lower(text), words)


def _hits_in(low: Column, words) -> Column:
    hits = [F.coalesce(low.contains(F.lit(w)).cast("int"), F.lit(0)) for w in words]
    total = hits[0]
    for h in hits[1:]:
        total = total + h
    return total


def keyword_units(text: Column) -> Column:
    """Keyword score in units of 1/2520 as a long; 0 for NULL text or no keyword."""
    return _units(_keyword_hits(text, POSITIVE_KEYWORDS), _keyword_hits(text, NEGATIVE_KEYWORDS))


def _units(p: Column, n: Column) -> Column:
    per = (F.lit(float(SCORE_UNIT)) / (p + n)).cast("long")
    return F.when((p + n) == 0, F.lit(0).cast("long")).otherwise((p - n).cast("long") * per)


def with_keyword_units(texts: DataFrame, name: str) -> DataFrame:
    """``texts`` with :func:`keyword_units` of ``text`` as the column ``name``, for large tables.

    Lower-cased texts and keyword counts are columns of their own on the way,
    so each is worked out once a row instead of wherever the score needs it.
    """
    low, p, n = f"{name}_low", f"{name}_p", f"{name}_n"
    hits = texts.withColumn(low, F.lower("text")).select(
        *texts.columns, _hits_in(F.col(low), POSITIVE_KEYWORDS).alias(p), _hits_in(F.col(low), NEGATIVE_KEYWORDS).alias(n))
    return hits.select(*texts.columns, _units(F.col(p), F.col(n)).alias(name))


def keyword_score(text: Column) -> Column:
    """(p - n) / (p + n) over distinct keyword hits in the lower-cased text; 0 when none."""
    return keyword_units(text).cast("double") / F.lit(float(SCORE_UNIT))


def keyword_balance(text: Column) -> Column:
    """Positive less negative keywords in the text: its sign is that of the score.

    Use this to select texts. A filter works out the parts of the score anew
    wherever they occur in it, but lower-cases the text only once here.
    """
    return F.transform(F.array(F.lower(text)), lambda low: _hits_in(low, POSITIVE_KEYWORDS) - _hits_in(low, NEGATIVE_KEYWORDS))[0]


def keyword_sentiment(texts: DataFrame) -> DataFrame:
    """Every text row with its keyword ``sentiment_score`` in [-1, 1]."""
    return texts.withColumn("sentiment_score", keyword_score(F.col("text")))


def latest_text_date(texts: DataFrame) -> Column:
    """Latest date of any text (rows of every id included), as a literal."""
    return lit(scalars(texts, d=F.max("date"))["d"], "date")


def recent_texts(scored: DataFrame, texts: DataFrame | None = None, days: int = RECENT_DAYS) -> DataFrame:
    """Scored rows dated on or after (latest text date - ``days``): ``days`` + 1 calendar days."""
    anchor = latest_text_date(texts if texts is not None else scored)
    return scored.where(F.col("date") >= F.date_sub(anchor, days))


def customer_sentiment(texts: DataFrame, units: Column | None = None, days: int = RECENT_DAYS) -> DataFrame:
    """Per customer: mean, min and max score, recent mean (else the mean) and trend.

    ``units`` is the row score in 1/2520 units; the keyword scorer by default.
    One aggregation pass: the recent window is a conditional sum.
    """
    anchor = latest_text_date(texts)
    rows = spread(texts).where(F.col("customer_id").isNotNull())
    rows = with_keyword_units(rows, "_u") if units is None else rows.withColumn("_u", units)
    rows = rows.select("customer_id", "_u", (F.col("date") >= F.date_sub(anchor, days)).alias("_recent"))
    agg = rows.groupBy("customer_id").agg(
        F.sum("_u").alias("_s"),
        F.count(F.lit(1)).alias("_n"),
        F.min("_u").alias("_lo"),
        F.max("_u").alias("_hi"),
        F.sum(F.when(F.col("_recent"), F.col("_u"))).alias("_rs"),
        F.count(F.when(F.col("_recent"), F.lit(1))).alias("_rn"),
    )
    unit = F.lit(float(SCORE_UNIT))
    mean = F.col("_s").cast("double") / (unit * F.col("_n"))
    recent_mean = F.when(F.col("_rn") > 0, F.col("_rs").cast("double") / (unit * F.col("_rn"))).otherwise(mean)
    return agg.select(
        "customer_id",
        mean.alias("sentiment_mean"),
        (F.col("_lo").cast("double") / unit).alias("sentiment_min"),
        (F.col("_hi").cast("double") / unit).alias("sentiment_max"),
        recent_mean.alias("sentiment_recent_mean"),
        (recent_mean - mean).alias("sentiment_trend"),
    )


# --- classifier scoring -------------------------------------------------------
#: Labelled texts a classifier is fitted on at most, and the buckets its words are hashed to.
FIT_TEXTS, WORD_BUCKETS = 20_000, 1 << 14


def fit_text_classifier(labelled: DataFrame, seed: int = 42, at_most: int = FIT_TEXTS) -> PipelineModel:
    """A word-count classifier for ``text`` and ``label`` (1 positive, 0 negative), fitted on ``at_most`` rows drawn by hash.

    The drawn rows are written first, as fitting reads them several times. Rows
    without text come last and are left out after the draw: a filter before it
    would work out the text a second time.
    """
    drawn = labelled.orderBy(F.col("text").isNull(), F.xxhash64(F.lit(seed), "text", "label"), "text").limit(at_most)
    sample = staged(drawn.where(F.col("text").isNotNull()), "fit_texts")
    steps = [
        RegexTokenizer(inputCol="text", outputCol="_words", pattern=r"[^\p{L}]+"),
        HashingTF(inputCol="_words", outputCol="_counts", numFeatures=WORD_BUCKETS),
        LogisticRegression(featuresCol="_counts", labelCol="label", probabilityCol="_p", rawPredictionCol="_margin", predictionCol="_class", regParam=0.01),
    ]
    return Pipeline(stages=steps).fit(sample)


def load_text_classifier(path: str) -> PipelineModel | None:
    """The classifier saved at ``path``; None, with a warning, if there is none that loads."""
    try:
        return PipelineModel.load(path)
    except Exception as exc:
        log.warning("texts are scored by keywords, as the classifier at %s did not load: %s", path, exc)
        return None


def without_keywords(text: Column) -> Column:
    """The text without the words that hold a sentiment keyword; each word is looked through once, from its start."""
    return F.regexp_replace(text, rf"(?iu)(?<!\p{{L}})(?=\p{{L}}*({'|'.join(POSITIVE_KEYWORDS + NEGATIVE_KEYWORDS)}))\p{{L}}+", " ")


def keyword_labels(texts: DataFrame) -> DataFrame:
    """Texts whose keywords lean one way, with that as their ``label`` and the keywords taken out.

    A classifier fitted on them has to learn how happy and unhappy customers
    write otherwise, so it can judge texts without any keyword.
    """
    balance = keyword_balance(F.col("text"))
    return texts.where(balance != 0).select(without_keywords(F.col("text")).alias("text"), (balance > 0).cast("double").alias("label"))


def score_texts(texts: DataFrame, classifier: PipelineModel | None = None) -> tuple[DataFrame, str]:
    """Score texts with the classifier if there is one, else with keywords; returns (rows, engine).

    Classifier scores are its confidence, negative for texts it finds negative;
    NULL texts score 0.
    """
    if classifier is None:
        return keyword_sentiment(texts), "keyword"
    p = vector_to_array("_p")[1]
    scored = classifier.transform(texts.withColumn("_known", F.col("text").isNotNull()).fillna("", ["text"]))
    score = F.when(~F.col("_known"), F.lit(0.0)).when(p >= 0.5, p).otherwise(p - 1)
    text = F.when(F.col("_known"), F.col("text"))
    return scored.select(*[text.alias(c) if c == "text" else c for c in texts.columns], score.alias("sentiment_score")), "classifier"


def customer_sentiment_from_scores(scored: DataFrame, days: int = RECENT_DAYS) -> DataFrame:
    """As :func:`customer_sentiment` for rows that already carry a real-valued ``sentiment_score``."""
    anchor = latest_text_date(scored)
    recent = F.col("date") >= F.date_sub(anchor, days)
    s = F.col("sentiment_score")
    agg = scored.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.avg(s).alias("sentiment_mean"),
        F.min(s).alias("sentiment_min"),
        F.max(s).alias("sentiment_max"),
        F.avg(F.when(recent, s)).alias("_recent"),
    )
    recent_mean = F.coalesce(F.col("_recent"), F.col("sentiment_mean"))
    return agg.select(
        "customer_id", "sentiment_mean", "sentiment_min", "sentiment_max",
        recent_mean.alias("sentiment_recent_mean"),
        (recent_mean - F.col("sentiment_mean")).alias("sentiment_trend"),
    )
