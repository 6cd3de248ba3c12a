"""Whom to contact with a fixed budget so that it brings the most."""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlab.config import PLAN_BUDGETS
from churnlab.functions.ranking import ranked

#: Customers on either side of the break that are chosen one by one.
_NEAR = 100


def contact_lists(actions: DataFrame, budgets: Sequence[float] = PLAN_BUDGETS) -> DataFrame:
    """One row per budget and chosen customer: budget, customer_id, next_best_action, final_action_cost, expected_net_value.

    Customers are ranked by net value per unit of cost. Taking them in that
    order until the budget breaks is nearly the best choice; what it leaves
    over is put right among the customers next to the break, who are chosen one
    by one. No choice can be worth more than the ranked order with a part of
    the customer at the break, and the result stays within a small part of one
    customer's value of that. Costs count in cents. Customers without positive
    value or with a missing cost are never chosen; ties go to the smaller id.
    """
    cost, value = F.col("final_action_cost"), F.col("expected_net_value")
    worth = actions.where((value > 0) & (cost >= 0)).select("customer_id", "next_best_action", "final_action_cost", "expected_net_value")
    cents = F.round(cost * 100).cast("long")
    order = ranked(worth, [(value / F.greatest(cost, F.lit(0.01))).desc(), F.col("customer_id").asc()], running={"_upto": cents}, row_number="_rank")

    limits = [math.floor(b * 100) for b in budgets]
    fit = order.agg(*[F.count_if(F.col("_upto") <= limit) for limit in limits]).first()
    place = F.col("_rank")
    near = order.where(" or ".join(f"_rank between {n - _NEAR + 1} and {n + _NEAR}" for n in fit))
    near = sorted(near.select("_rank", cents, "expected_net_value", "_upto").collect())  # at most 2 * _NEAR rows a budget
    chosen = []
    for budget, limit, n in zip(budgets, limits, fit):
        mine = [r for r in near if n - _NEAR < r[0] <= n + _NEAR]
        spent = mine[0][3] - mine[0][1] if mine else 0
        picked = [mine[i][0] for i in best_choice([r[1] for r in mine], [r[2] for r in mine], limit - spent)]
        chosen.append(F.when((place <= n - _NEAR) | place.isin(picked), F.lit(float(budget))))
    return order.select(F.explode(F.array_compact(F.array(*chosen))).alias("budget"), "customer_id", "next_best_action", "final_action_cost", "expected_net_value")


def best_choice(costs: Sequence[int], values: Sequence[float], limit: int) -> list[int]:
    """Places of the items that are worth the most together and cost at most ``limit``, by dynamic programming."""
    unit = math.gcd(*costs) or 1
    room = min(limit, sum(costs)) // unit
    best = np.zeros(room + 1)
    taken = []
    for cost, value in zip(costs, values):
        cost //= unit
        with_it = np.full(room + 1, -1.0)
        with_it[cost:] = best[: room + 1 - cost] + value if cost <= room else []
        taken.append(with_it > best)
        best = np.maximum(best, with_it)
    found = []
    for i in reversed(range(len(costs))):
        if taken[i][room]:
            found.append(i)
            room -= costs[i] // unit
    return found
