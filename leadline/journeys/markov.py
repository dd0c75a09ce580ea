"""Markov chain attribution: the removal effect of each lead origin on conversion probability.

Each customer's sequence of origins is a path in an absorbing Markov chain. Removing an origin
gives a sparse linear system for the conversion probability from every other origin. Each task
solves the systems for a batch of origins from its tenant's transition counts, so no dense matrix
is ever materialized.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from leadline.crm import CUSTOMER_KEY, LEAD_SOLD
from leadline.functions.sql import exprs, explode_variants, sums
from leadline.operators.joins import with_group_totals
from leadline.operators.ordering import forward_fill
from leadline.operators.rows import union_by_name
from leadline.session import checkpoint

_ORIGINS_PER_TASK = 64
_TOLERANCE = 1e-13


def origin_removal_effects(deals: DataFrame) -> DataFrame:
    """Return each origin's journey count and the conversion probability with and without it."""
    # Prefix origin names so that a null origin can use the empty string as a distinct state.
    state_expr = "coalesce('=' || deal_origin_name, '')"
    touchpoints = deals.where(
        "customer_id IS NOT NULL AND created_at IS NOT NULL"
    ).selectExpr(
        *CUSTOMER_KEY,
        f"struct(false AS ends, created_at, deal_id, {state_expr} AS state) AS touch",
        f"{LEAD_SOLD} AS sold",
    )
    transition_counts = checkpoint(_count_transitions(touchpoints))
    transitions = with_group_totals(
        transition_counts,
        ["tenant"],
        "state, next",
        f"ceil(count_if(next IS NULL) / {_ORIGINS_PER_TASK}) AS tasks",
    )
    return _solve_conversion_probabilities(
        transitions.selectExpr("*", "explode(sequence(0, tasks - 1)) AS task")
    ).selectExpr(
        "tenant",
        "if(state = '', NULL, substr(state, 2)) AS origin",
        "journeys",
        "base AS base_probability",
        "least(greatest(removed, 0), base) AS removed_probability",
    )


def _count_transitions(touchpoints: DataFrame) -> DataFrame:
    """Count the transitions (``steps``) from each ``state`` to each ``next`` state.

    Each state also has a summary row with a null ``next``. It holds the state's arrival, start and
    journey counts, and its ``steps`` is the number of transitions to a sale.
    """
    # Model a sale as an extra touchpoint with a null state that sorts after all real ones.
    sale_touch = (
        "named_struct('ends', true, 'created_at', NULL, 'deal_id', NULL, 'state', NULL)"
    )
    with_sales = touchpoints.selectExpr(
        *CUSTOMER_KEY,
        f"explode(if(sold, array(touch, {sale_touch}), array(touch))) AS touch",
    )
    transitions = (
        forward_fill(with_sales, CUSTOMER_KEY, ["touch"], "touch")
        .where("NOT (previous <=> touch)")
        .groupBy(*exprs("tenant", "previous.state AS origin", "touch.state AS target"))
        .agg(*exprs("count(*) AS moves"))
    )
    starts = "nvl2(origin, 0, moves)"
    endpoint_rows = [
        {
            "state": "origin",
            "next": "target",
            "steps": "moves",
            "arrivals": "0",
            "starts": "0",
        },
        {
            "state": "target",
            "next": "NULL",
            "steps": "0",
            "arrivals": "moves",
            "starts": starts,
        },
    ]
    customer_states = touchpoints.selectExpr(*CUSTOMER_KEY, "touch.state").distinct()
    return (
        union_by_name(
            [
                transitions.selectExpr("tenant", explode_variants(endpoint_rows)).where(
                    "state IS NOT NULL"
                ),
                customer_states,
            ]
        )
        .groupBy("tenant", "state", "next")
        .agg(
            *exprs(
                *sums("steps", "arrivals", "starts"), "count(customer_id) AS journeys"
            )
        )
    )


def _solve_conversion_probabilities(transitions: DataFrame) -> DataFrame:
    """Compute the conversion probability with (``base``) and without (``removed``) each state.

    Uses the generalized conjugate residual method. Each state has as many incoming as outgoing
    transitions, which makes the systems positive definite once scaled by those counts, so the
    method cannot break down.
    """

    # Nested so that it is pickled by value and executors do not need this package installed.
    def solve(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(["state", "next"])
        states = pdf[pdf["next"].isna()]
        edges = pdf[pdf["next"].notna()]
        src, dst = map(
            pd.Index(states["state"]).get_indexer, (edges["state"], edges["next"])
        )
        scale = states["arrivals"].to_numpy() ** -0.5
        weights = edges["steps"].to_numpy() * scale[src] * scale[dst]
        sales, starts = (
            states[name].to_numpy() * scale for name in ("steps", "starts")
        )

        def expected_sales_without(removed_idx: int) -> float:
            mask = np.arange(len(states)) != removed_idx
            residual = sales * mask
            expected_sales = 0.0
            basis = []
            while np.linalg.norm(residual) > _TOLERANCE * np.linalg.norm(sales):
                propagated = np.bincount(src, weights * residual[dst], len(states))
                a_p = (residual - propagated) * mask
                starts_dot_p = starts @ residual
                for prev_a_p, prev_starts_dot_p in basis:
                    beta = a_p @ prev_a_p
                    a_p = a_p - beta * prev_a_p
                    starts_dot_p = starts_dot_p - beta * prev_starts_dot_p
                norm = np.linalg.norm(a_p)
                a_p = a_p / norm
                starts_dot_p = starts_dot_p / norm
                basis.append((a_p, starts_dot_p))
                alpha = residual @ a_p
                residual = residual - alpha * a_p
                expected_sales = expected_sales + alpha * starts_dot_p
            return expected_sales

        task_slice = slice(pdf["task"].iloc[0], None, pdf["tasks"].iloc[0])
        num_journeys = states["starts"].sum()
        return states[["tenant", "state", "journeys"]][task_slice].assign(
            base=states["steps"].sum() / num_journeys,
            removed=[
                expected_sales_without(i) / num_journeys
                for i in range(len(states))[task_slice]
            ],
        )

    schema = "tenant STRING, state STRING, journeys BIGINT, base DOUBLE, removed DOUBLE"
    return transitions.groupBy("tenant", "task").applyInPandas(solve, schema)
