import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta
from decimal import Decimal
from itertools import pairwise

import numpy as np
import pytest

from leadline import Tables
from leadline.journeys import markov, queries
from tests.comparison import assert_same_rows
from tests.rows import deal, order, values

START, SALE, LOSS = object(), object(), object()


def journeys_by_tenant(deals):
    touches_by_customer = defaultdict(set)
    converted_customers = set()
    for row in deals:
        if row.customer_id is not None and row.created_at is not None:
            origin = row.deal_origin_name
            touches_by_customer[row.tenant, row.customer_id].add(
                (row.created_at, row.deal_id, origin is not None, origin)
            )
            if row.converted_at is not None:
                converted_customers.add((row.tenant, row.customer_id))
    paths = defaultdict(list)
    for customer_key, touches in touches_by_customer.items():
        outcome = SALE if customer_key in converted_customers else LOSS
        paths[customer_key[0]].append(
            [START, *(touch[-1] for touch in sorted(touches)), outcome]
        )
    return paths


def conversion_probability(paths, removed_state):
    """Solve the absorbing Markov chain, treating transitions into ``removed_state`` as losses."""
    transitions = Counter(transition for path in paths for transition in pairwise(path))
    exits = Counter(state for path in paths for state in path[:-1])
    matrix = [
        [0 if b == removed_state else transitions[a, b] / exits[a] for b in exits]
        for a in exits
    ]
    sale_probs = [transitions[state, SALE] / exits[state] for state in exits]
    return float(np.linalg.solve(np.eye(len(exits)) - matrix, sale_probs)[0])


def reference_removal_effects(deals):
    return [
        (
            tenant,
            origin,
            journey_count,
            conversion_probability(paths, LOSS),
            conversion_probability(paths, origin),
        )
        for tenant, paths in journeys_by_tenant(deals).items()
        for origin, journey_count in Counter(
            o for path in paths for o in set(path[1:-1])
        ).items()
    ]


@pytest.mark.parametrize("dataset", ["sample", "awkward"])
def test_removal_effects_match_reference_implementation(request, uncoalesced, dataset):
    tables = request.getfixturevalue(dataset)
    expected = reference_removal_effects(
        Tables.open(uncoalesced, tables).deals.collect()
    )
    assert_same_rows(
        queries.origin_markov_attribution(uncoalesced, tables).collect(), expected
    )


def test_removal_effects_with_hundreds_of_origins_and_a_long_journey(spark, source):
    rng = random.Random(0)
    paths = [rng.choices(range(200), k=rng.randrange(1, 6)) for _ in range(600)]
    paths.append([0, *range(200, 230)] * 100)
    rows = [
        deal(
            step,
            customer_id=customer_id,
            deal_origin_name=str(origin),
            sold=None if customer_id % 3 else "07-02",
        )
        for customer_id, path in enumerate(paths)
        for step, origin in enumerate(path)
    ]
    deals_df = Tables.open(
        spark, source(deals=[*rows, deal(tenant="small", sold="07-02")])
    ).deals
    result_df = markov.origin_removal_effects(deals_df)
    assert_same_rows(result_df.collect(), reference_removal_effects(deals_df.collect()))


def test_order_is_attributed_to_latest_prior_lead_with_an_ad(spark, source):
    tables = source(
        deals=[
            deal(1, "01-01 23:00", customer_id=1, source_id="first"),
            deal(3, "07-01 10:00", customer_id=1, source_id="a"),
            deal(2, "07-01 10:00", customer_id=1, source_id="z"),
            deal(4, "07-02", customer_id=1),
            deal(5, "01-01", customer_id=None, source_id="nobody's"),
        ],
        sales_orders=[
            order(1, "01-01 22:00", customer_id=1),
            order(2, "01-02 01:00", customer_id=1),
            order(3, "07-01 10:00", customer_id=1),
            order(4, "07-03", customer_id=1),
            order(5, "07-03", customer_id=None),
        ],
    )
    attributed_df = queries.order_ad_attribution(spark, tables)
    assert values(attributed_df, "order_id", "source_id", "days_since_lead") == [
        (1, None, None),
        (2, "first", 1),
        (3, "a", 0),
        (4, "a", 2),
        (5, None, None),
    ]


def test_approx_percentiles_are_within_rank_error_tolerance(spark, sample):
    sales_by_ad = defaultdict(list)
    deals_df = Tables.open(spark, sample).deals
    for row in deals_df.dropna(subset=["created_at", "converted_at"]).collect():
        if row.converted_at >= row.created_at and (row.total_price or 0) > 0:
            hours = (row.converted_at - row.created_at) // timedelta(hours=1)
            sales_by_ad[row.tenant, row.source_id].append(
                {"hours": hours, "price": row.total_price}
            )
    estimates = queries.approx_ad_sale_percentiles(spark, sample).collect()
    assert {(row.tenant, row.source_id): row.sales for row in estimates} == {
        ad_key: len(sales) for ad_key, sales in sales_by_ad.items()
    }
    for row in estimates:
        for percentile, metric in (
            (50, "hours"),
            (75, "hours"),
            (50, "price"),
            (90, "price"),
        ):
            ordered = sorted(
                sale[metric] for sale in sales_by_ad[row.tenant, row.source_id]
            )
            estimate = row[f"p{percentile}_{metric}"]
            ranks = range(
                bisect_left(ordered, estimate) + 1, bisect_right(ordered, estimate) + 1
            )
            target_rank = percentile / 100 * row.sales
            assert any(
                abs(rank - target_rank) <= 0.01 * row.sales + 1 for rank in ranks
            )


def test_approx_price_percentiles_return_input_values_beyond_double_precision(
    spark, source
):
    prices = [Decimal("1234567890123456.78")] * 2 + [Decimal("9999999999999999.99")]
    tables = source(deals=[deal(sold="07-02", price=price) for price in prices])
    estimates_df = queries.approx_ad_sale_percentiles(spark, tables)
    assert values(estimates_df, "p50_price", "p90_price") == [(prices[0], prices[2])]
