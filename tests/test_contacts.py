"""Contact lists against the best choice there is. Customers are made up for the tests where they are not read from tables."""

import random
from itertools import combinations

import pytest

from churnlab.operators import contacts as C
from churnlab.operators.analysis import budget_plan
from churnlab.plans import jobs

SCHEMA = "customer_id string, next_best_action string, final_action_cost double, expected_net_value double"


def test_best_choice_equals_trying_all():
    draw = random.Random(1)
    for _ in range(60):
        costs, values = [draw.choice([0, 3, 12, 18]) for _ in range(8)], [draw.random() * 9 for _ in range(8)]
        limit = draw.randrange(70)
        found = C.best_choice(costs, values, limit)
        every = [c for n in range(9) for c in combinations(range(8), n) if sum(costs[i] for i in c) <= limit]
        assert sum(costs[i] for i in found) <= limit
        assert sum(values[i] for i in found) == pytest.approx(max(sum(values[i] for i in c) for c in every))


@pytest.mark.parametrize("near", [100, 15])
def test_lists_are_as_good_as_the_best(spark, monkeypatch, near):
    monkeypatch.setattr(C, "_NEAR", near)
    draw = random.Random(near)
    rows = [(f"c{i:03}", "call", draw.choice([3.0, 12.0, 18.0, 22.0, 25.0, 55.0]), draw.lognormvariate(3, 2) - 5) for i in range(300)]
    rows += [("none", "call", None, 9e9), ("loss", "call", 3.0, -1.0), ("zero", "call", 3.0, 0.0)]
    budgets = (2.0, 40.0, 500.0, 1999.5, 1e6)
    found = C.contact_lists(spark.createDataFrame(rows, SCHEMA).repartition(3), budgets).collect()
    worth = [r for r in rows if r[2] and r[3] > 0]
    for budget in budgets:
        mine = [r for r in found if r.budget == budget]
        best = [worth[i] for i in C.best_choice([int(r[2]) for r in worth], [r[3] for r in worth], int(budget))]
        assert sum(r.final_action_cost for r in mine) <= budget and len({r.customer_id for r in mine}) == len(mine)
        assert sum(r.expected_net_value for r in mine) >= 0.999 * sum(r[3] for r in best)
    assert not [r for r in found if r.budget == 2.0]


def test_never_worse_than_spending_in_priority_order(spark, sf001):
    plan = {r.budget: r.expected_net_value for r in budget_plan(jobs.retention_run(spark, sf001).actions).collect()}
    lists = jobs.campaign_contact_list(spark, sf001).groupBy("budget").sum("expected_net_value", "final_action_cost").collect()
    assert len(lists) == len(plan)
    for budget, value, cost in lists:
        assert value >= plan[budget] - 1e-6 and cost <= budget


def test_nobody_worth_contacting(spark):
    assert C.contact_lists(spark.createDataFrame([], SCHEMA)).collect() == []
