"""Plan shape: scans read only the columns a job needs, and the keyword path runs no Python."""

from churnlab.operators import sentiment as S
from churnlab.plans import jobs
from churnlab.sources.tables import load_event_tables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_rfm_reads_three_columns(spark, sf001):
    plan = _plan(jobs.rfm(spark, sf001))
    assert "ReadSchema: struct<customer_id:string,date:date,amount:double>" in plan


def test_text_scan_prunes_columns(spark, sf001):
    plan = _plan(jobs.keyword_sentiment(spark, sf001))
    assert plan.count("ReadSchema: struct<customer_id:string,date:date,text:string>") == 2
    assert "EvalPython" not in plan


def test_actions_plan_has_no_python(spark, sf001):
    plan = _plan(jobs.customer_actions(spark, sf001))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_customer_sentiment_lower_cases_each_text_once(spark, sf001):
    events = load_event_tables(spark, sf001)
    plan = _plan(S.customer_sentiment(S.text_events(events.support_tickets, events.social_mentions)))
    assert plan.count("lower(text") == 1


def test_statistics_of_scored_customers_join_nothing(spark, sf001):
    run = jobs.retention_run(spark, sf001, "model", candidates=["logistic_regression"])
    assert run.scored.columns == [*run.features.columns, "churn_probability"]
    assert "Join" not in _plan(run.scored)
