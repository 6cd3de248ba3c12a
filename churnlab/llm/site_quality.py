"""Quality of documents judged with the help of where they come from.

A logistic model gives each document's own evidence. Hosts and the paths below
them add theirs: their mean evidence, shrunk towards the level above by as much
as the spread between sites of that level warrants. A site with few documents
says little and follows the global mean. A document's own evidence is left out
of what its site says about it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlab.llm.groups import with_group
from churnlab.session import checkpoint_root, staged

#: Labelled documents the model is fitted on at most; more would not change nine weights.
FIT_ROWS = 20_000
FEATURES = ("log_words", "distinct_words", "word_length", "upper", "symbols", "digits", "marks", "bars", "repeated_lines")
#: Probabilities are kept this far from 0 and 1.
EDGE = 1e-4


def features(docs: DataFrame, ids: Sequence[str], text: str = "text") -> DataFrame:
    """The id columns and ``FEATURES`` of every whole text, by column functions only; zeros for a text without words."""
    whole = F.coalesce(F.col(text), F.lit(""))
    chars = F.greatest(F.char_length(whole), F.lit(1))

    def share(pattern: str) -> Column:
        return F.regexp_count(whole, F.lit(pattern)) / chars

    words = F.filter(F.split(F.lower(whole), r"[\x20\x09-\x0D]+"), lambda w: w != "")
    lines = F.filter(F.split(whole, "\n"), lambda x: F.trim(x) != "")
    n = F.greatest(F.size("_w"), F.lit(1))
    return docs.select(*ids, words.alias("_w"), (F.size(lines) - F.size(F.array_distinct(lines))).alias("_again"), F.size(lines).alias("_lines"), chars.alias("_c"),
                       share("[A-Z]").alias("upper"), share("[#*$%&<>]").alias("symbols"), share("[0-9]").alias("digits"),
                       share("[!?]").alias("marks"), share("[|]").alias("bars")).select(
        *ids, F.log1p(F.size("_w")).alias("log_words"),
        # distinct words grow more slowly than words
        (F.size(F.array_distinct("_w")) / F.pow(n, F.lit(0.8))).alias("distinct_words"),
        F.least(F.col("_c") / n, F.lit(50.0)).alias("word_length"), "upper", "symbols", "digits", "marks", "bars",
        (F.col("_again") / F.greatest("_lines", F.lit(1))).alias("repeated_lines"))


def fit(rows: DataFrame, label: str = "quality", seed: int = 42, at_most: int = FIT_ROWS) -> PipelineModel:
    """The document model, fitted on ``at_most`` labelled rows of :func:`features`, drawn by a hash of the row."""
    sample = rows.orderBy(F.xxhash64(F.lit(seed), *FEATURES)).limit(at_most)
    steps = [VectorAssembler(inputCols=list(FEATURES), outputCol="_raw"), StandardScaler(inputCol="_raw", outputCol="_x", withMean=True),
             LogisticRegression(featuresCol="_x", labelCol=label, probabilityCol="_p", rawPredictionCol="_margin", predictionCol="_class", regParam=0.001)]
    return Pipeline(stages=steps).fit(staged(sample, "labelled"))


def _logit(p: Column) -> Column:
    kept = F.least(F.greatest(p, F.lit(EDGE)), F.lit(1 - EDGE))
    return F.log(kept / (1 - kept))


def _strength(level: DataFrame, mean: str) -> float:
    """How many documents the level above counts for, from the spread between sites (method of moments for a beta prior).

    The spread left after subtracting what chance gives sites of their size is the sites' own.
    """
    p = F.least(F.greatest(F.col(mean), F.lit(EDGE)), F.lit(1 - EDGE))
    chance = F.col("spread") / F.col("n")
    many = level.where("n > 1")
    row = many.agg(F.avg(F.pow(F.col("total") / F.col("n") - p, F.lit(2)) - chance).alias("own"), F.avg(p * (1 - p)).alias("most")).first()
    if not row["own"] or row["own"] <= 0:
        return 1e6
    return min(max(row["most"] / row["own"] - 1, 1.0), 1e6)


def site_quality(docs: DataFrame, labels: DataFrame, ids: Sequence[str] = ("doc_id",), host: str = "source", path: str = "lang",
                 text: str = "text", threshold: float = 0.5) -> DataFrame:
    """One row per row of ``docs``: the id columns, ``evidence``, ``host_mean``, ``path_mean``, ``score`` and ``kept``.

    ``labels`` holds the id columns and ``quality`` (0 or 1) for some documents,
    of both classes. The score is the document's own odds times its path's odds
    relative to the global ones. Null hosts and paths are sites of their own,
    null texts count as empty. Without labels of both classes the evidence is
    their mean (one half without labels), so nothing tells documents apart.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    site = F.coalesce(F.concat(F.lit("="), F.col(host).cast("string")), F.lit(""))
    below = F.concat(site, F.coalesce(F.concat(F.lit("/="), F.col(path).cast("string")), F.lit("/")))
    keyed = docs.select(*ids, text, site.alias("_host"), below.alias("_path"))
    rows = staged(features(keyed, [*ids, "_host", "_path"], text), "features")
    labelled = rows.join(labels.where(F.col("quality").isNotNull()).select(*ids, F.col("quality").cast("double").alias("quality")).distinct(), list(ids))
    known = labelled.agg(F.count_distinct("quality"), F.avg("quality")).first()
    if known[0] == 2:
        scored = fit(labelled).transform(rows).withColumn("evidence", vector_to_array("_p")[1])
    else:
        scored = rows.withColumn("evidence", F.lit(0.5 if known[1] is None else float(known[1])))
    scored = staged(scored.select(*ids, "_host", "_path", "evidence"), "evidence")

    sums = [F.count(F.lit(1)).alias("n"), F.sum("evidence").alias("total"), F.coalesce(F.var_samp("evidence"), F.lit(0.0)).alias("spread")]
    paths = staged(scored.groupBy("_host", "_path").agg(*sums), "paths")
    total = paths.agg(F.sum("n"), F.sum("total")).first()
    count, mean = total[0] or 0, (total[1] or 0.0) / max(total[0] or 0, 1)
    hosts = staged(scored.groupBy("_host").agg(*sums).withColumn("above", F.lit(mean)), "hosts")
    pull = _strength(hosts, "above")
    host_mean = (pull * mean + F.col("total")) / (pull + F.col("n"))
    up = hosts.select("_host", F.col("n").alias("host_n"), F.col("total").alias("host_total"), host_mean.alias("above"))
    sites = staged(paths.join(up, "_host"), "sites")
    pull_path = _strength(sites, "above")

    judged = with_group(scored.drop("_host"), sites.drop("_host", "spread"), "_path", "n", count)
    own_host = (pull * mean + F.col("host_total") - F.col("evidence")) / (pull + F.col("host_n") - 1)
    own_path = (pull_path * F.col("host_mean") + F.col("total") - F.col("evidence")) / (pull_path + F.col("n") - 1)
    judged = judged.withColumn("host_mean", own_host).withColumn("path_mean", own_path)
    odds = _logit(F.col("evidence")) + _logit(F.col("path_mean")) - _logit(F.lit(mean))
    score = 1 / (1 + F.exp(-odds))
    return judged.select(*ids, "evidence", "host_mean", "path_mean", score.alias("score"), (score >= threshold).alias("kept"))
