"""Looking back: health at earlier dates, quiet customers, backtests. Rows are made up for the tests where they are not read from tables."""

import datetime as dt
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from churnlab.functions import stats
from churnlab.operators import history as H
from churnlab.operators import models as M
from churnlab.plans import jobs
from churnlab.sources.tables import EVENT_TABLES, EventTables, load_event_tables


def cut(events, day):
    return EventTables(*(getattr(events, t).where(F.col("date") <= day) for t in EVENT_TABLES))


@pytest.mark.parametrize("source", ["sf001", "odd"])
def test_health_equals_a_run_on_tables_cut_at_that_day(spark, request, source):
    folder = request.getfixturevalue(source)
    days = H.month_starts("2025-11-01", 4)
    assert days == ["2025-11-01", "2025-12-01", "2026-01-01", "2026-02-01"]
    found = H.health_over_time(H.states(load_event_tables(spark, folder), days)).cache()
    for day in days[1:3]:
        expected = jobs.as_it_stood(spark, folder, day).health.select("customer_id", "health_score", "health_segment").collect()
        assert sorted(found.where(F.col("day") == day).drop("day").collect()) == sorted(expected)
    found.unpersist()


def test_moves_between_segments(spark):
    days = [dt.date(2026, m, 1) for m in (1, 2, 3)]
    rows = [("a", days[0], "Healthy"), ("a", days[1], "Critical"), ("a", days[2], "Critical"), ("b", days[1], "Healthy"), ("b", days[2], "Critical"), ("c", days[2], "At Risk")]
    moves = {tuple(r) for r in H.segment_moves(spark.createDataFrame(rows, "customer_id string, day date, health_segment string")).collect()}
    assert moves == {(days[1], "Healthy", "Critical", 1), (days[1], "New", "Healthy", 1), (days[2], "Critical", "Critical", 1),
                     (days[2], "Healthy", "Critical", 1), (days[2], "New", "At Risk", 1)}


def test_migration_laws(spark, sf001):
    moves = jobs.segment_migration(spark, sf001).collect()
    purchases = load_event_tables(spark, sf001).purchases.where(F.col("customer_id").isNotNull())
    left, arrived = Counter(), Counter()
    for r in moves:
        left[r.month, r.from_segment] += r.customers
        arrived[r.month, r.to_segment] += r.customers
    months = sorted({r.month for r in moves})
    assert len(months) == 12
    for before, month in zip([None, *months], months):
        known = purchases.where(F.col("date") <= month).select("customer_id").distinct().count()
        assert sum(n for (m, _), n in arrived.items() if m == month) == known
        for segment in ("Healthy", "At Risk", "Critical"):
            assert before is None or left[month, segment] == arrived[before, segment]


def test_lapses_equal_brute_force(spark):
    draw, start, until = random.Random(2), dt.date(2025, 6, 1), dt.date(2025, 12, 1)
    day = lambda: start + dt.timedelta(draw.randrange(280))
    customers = ["A", "B", "C", "a", None]
    bought = [(draw.choice(customers), day(), draw.choice([1.0, None])) for _ in range(14)] + [("hot", start + dt.timedelta(90), 1.0)] * 50
    said = [[(draw.choice([*customers, "hot", "never"]), day(), draw.choice(["slow", "great", "hello", None])) for _ in range(200)] for _ in range(2)]
    counts, mood = Counter(), {"slow": "negative", "great": "positive"}
    for source, rows in zip(("support_tickets", "social_mentions"), said):
        for who, when, text in rows:
            gaps = [(day - when).days for c, day, _ in bought if c == who and c is not None]
            if when <= until and any(-90 <= g <= 0 for g in gaps):
                counts[source, mood.get(text, "neutral"), not any(1 <= g <= 90 for g in gaps)] += 1
    texts = "customer_id string, date date, text string"
    purchases = spark.createDataFrame(bought, "customer_id string, date date, amount double")
    for table in (purchases, purchases.unionByName(purchases)):
        events = EventTables(table, *(spark.createDataFrame(rows, texts) for rows in said))
        found = {(r.source, r.mood): (r.contacts, r.lapsed_contacts) for r in H.lapse_after_contact(events, str(until)).collect()}
        assert found == {k[:2]: (counts[(*k[:2], True)] + counts[(*k[:2], False)], counts[(*k[:2], True)]) for k in counts}


def test_lapses_are_the_same_when_tables_are_too_large_to_broadcast(spark, sf001):
    events = load_event_tables(spark, sf001)
    expected = sorted(H.lapse_after_contact(events, "2025-12-01").collect())
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert expected and sorted(H.lapse_after_contact(events, "2025-12-01").collect()) == expected
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


def test_purchase_bits_around_word_borders(spark):
    epoch = dt.date(1970, 1, 1)
    days = [epoch + dt.timedelta(d) for d in (-1, 0, 63, 20_000)]
    bits = H.purchase_days(spark.createDataFrame([("a", d, 1.0) for d in days], "customer_id string, date date, amount double"))
    spans = [(epoch + dt.timedelta(first), epoch + dt.timedelta(first + length)) for first in range(-3, 70) for length in (0, 1, 62, 63, 64, 130)]
    asked = spark.createDataFrame([("a", a, b, any(a <= d <= b for d in days)) for a, b in spans], "customer_id string, a date, b date, expected boolean")
    found = asked.join(bits, "customer_id").where(H.bought_between(F.col("bought"), F.col("a"), F.col("b")) == F.col("expected"))
    assert found.count() == len(spans)


def test_later_rows_never_change_backtest_probabilities(spark, sf001, tmp_path):
    for t in EVENT_TABLES:
        rows = spark.read.parquet(f"{sf001}/{t}.parquet")
        late = rows.where(F.col("date") > "2025-12-01").withColumn("date", F.lit("2025-12-20").cast("date"))
        rows.where(F.col("date") <= "2025-12-01").unionByName(late).write.parquet(str(tmp_path / f"{t}.parquet"))
    one, other = ({(r.customer_id, r.churn_probability): r.churned for r in jobs.churn_backtest(spark, folder, candidates=["logistic_regression"]).collect()}
                  for folder in (sf001, str(tmp_path)))
    assert one.keys() == other.keys() and one != other
    metrics = spark.read.parquet(f"{jobs.latest(spark, jobs.published_address(spark, sf001, 'churn_backtest'))}/metrics").collect()
    assert [r.model for r in metrics] == ["logistic_regression"] and metrics[0].roc_auc >= 0.75


def test_forest_grown_in_parts_holds_few_trees_and_votes_with_all(spark, monkeypatch):
    """Made-up customers whose churn is half chance, so that trees grow deep."""
    draw, grown, fit = random.Random(8), [], M.fit_forest
    rows = [(f"c{i}", int(draw.random() < i / 300), *[float(i + draw.randrange(40)) for _ in M.MODEL_FEATURES]) for i in range(300)]
    people = spark.createDataFrame(rows, ["customer_id", "churned", *M.MODEL_FEATURES])

    def watched(train, trees=250, **kw):
        grown.append(trees)
        return fit(train, trees=trees, max_depth=4, **kw)

    monkeypatch.setattr(M, "fit_forest", watched)
    monkeypatch.setitem(M.FITTERS, "random_forest", watched)
    monkeypatch.setattr(M.forest_votes, "__defaults__", (42, 7, 900))
    scored = M.backtest(people, people, candidates=["random_forest"])
    assert grown == [3, 3, 1] and scored.count() == 300
    assert scored.where("churn_probability between 0 and 1").count() == 300 and M.roc_auc(scored).first()["roc_auc"] >= 0.75


def test_policy_backtest_counts_every_customer(spark, sf001):
    rows = jobs.policy_backtest(spark, sf001).collect()
    purchases = load_event_tables(spark, sf001).purchases.where(F.col("customer_id").isNotNull())
    known = purchases.where("date <= '2025-12-01'").select("customer_id").distinct()
    later = purchases.where("date > '2025-12-01' and date <= '2026-03-01'").join(known, "customer_id")
    assert sum(r.customers for r in rows) == known.count()
    assert sum(r.customers - r.lapsed_customers for r in rows) == later.select("customer_id").distinct().count()
    spent = later.where("not isnan(amount)").agg(F.sum("amount")).first()[0]
    assert sum(r.later_spend for r in rows) == pytest.approx(spent)


def test_calibration_equals_brute_force_with_ties(spark):
    draw = random.Random(4)
    rows = [(f"c{i}", draw.choice(["train", "train", "test"]), draw.choice([0.2, 0.2, 0.2, round(draw.random(), 2)]), draw.randrange(2)) for i in range(600)]
    groups = {}
    for _, split, p, churned in rows:
        mine = [r[2] for r in rows if r[1] == split]
        groups.setdefault((split, 1 + 10 * sum(q < p for q in mine) // len(mine)), []).append((p, churned))
    found = M.calibration(spark.createDataFrame(rows, "customer_id string, split string, churn_probability double, churned int").repartition(3)).collect()
    assert len(found) == len(groups)
    for r in found:
        mine = groups[r.split, r.decile]
        assert (r.customers, r.churned_customers) == (len(mine), sum(c for _, c in mine))
        assert r.mean_probability == pytest.approx(sum(p for p, _ in mine) / len(mine)) and r.churn_share == r.churned_customers / r.customers


def test_lapse_words_equal_brute_force(spark):
    draw, end = random.Random(6), dt.date(2025, 12, 1)
    day = lambda: end + dt.timedelta(draw.randrange(-100, 95))
    people = [f"c{i}" for i in range(12)] + [None]
    bought = [(draw.choice(people), day(), 1.0) for _ in range(25)]
    said = [[(draw.choice(people), day(), draw.choice([None, "", "Slow ÉTÉ, slow", "my x2y", "thanks!", "42"])) for _ in range(60)] for _ in range(2)]
    gap = lambda d: (d - end).days
    active = {c for c, d, _ in bought if c and -90 <= gap(d) <= 0}
    stayed = {c for c, d, _ in bought if 1 <= gap(d) <= 90}
    words = {}
    for c, d, text in said[0] + said[1]:
        if c in active and -90 <= gap(d) <= 0 and text is not None:
            words.setdefault("", set()).add(c)
            for word in "".join(ch if ch.isalpha() else " " for ch in text.lower()).split():
                words.setdefault(word, set()).add(c)
    share = {w: len(cs - stayed) / len(cs) for w, cs in words.items()}
    purchases = spark.createDataFrame(bought, "customer_id string, date date, amount double")
    tables = [spark.createDataFrame(rows, "customer_id string, date date, text string") for rows in said]
    found = H.lapse_words(EventTables(purchases, tables[0].unionByName(tables[0]), tables[1]), str(end)).collect()
    assert {r.word: (r.customers, r.lapsed_customers) for r in found} == {w: (len(cs), len(cs - stayed)) for w, cs in words.items() if w}
    for r in found:
        assert r.lapse_share == pytest.approx(share[r.word]) and r.lift == pytest.approx(share[r.word] / share[""])


def test_lapse_words_of_larger_tables_take_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(stats, "TASK_ROWS", 10)
    day = dt.date(2025, 11, 1)
    texts = spark.createDataFrame([(f"c{i}", day, "made up for the test") for i in range(20)], "customer_id string, date date, text string")
    bought = spark.createDataFrame([(f"c{i}", day, 1.0) for i in range(20)], "customer_id string, date date, amount double")
    found = H.lapse_words(EventTables(bought, texts, texts), "2025-12-01")
    assert "REPARTITION_BY_NUM" in found._jdf.queryExecution().executedPlan().toString()
    assert {(r.word, r.customers, r.lift) for r in found.collect()} == {(w, 20, 1.0) for w in "made up for the test".split()}


def test_spend_forecast_ranks_customers_and_ignores_later_rows(spark, sf01, tmp_path):
    for t in EVENT_TABLES:
        spark.read.parquet(f"{sf01}/{t}.parquet").where("date <= '2025-12-01'").write.parquet(str(tmp_path / f"{t}.parquet"))
    found = jobs.spend_forecast(spark, sf01).toPandas()
    assert found["forecast_spend"].min() >= 0
    assert found["forecast_spend"].rank().corr(found["later_spend"].rank()) >= 0.6
    cut = jobs.spend_forecast(spark, str(tmp_path)).toPandas().set_index("customer_id")
    assert cut["later_spend"].max() == 0
    assert (cut["forecast_spend"] - found.set_index("customer_id")["forecast_spend"]).abs().max() < 1e-6
