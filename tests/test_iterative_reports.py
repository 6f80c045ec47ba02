"""Test outlier trimming and steady-state brand shares against brute-force implementations."""

import random
import statistics
from collections import Counter, defaultdict
from itertools import pairwise

import numpy as np
import pytest

from tests.builders import make_dataframe, noon_plus, make_sale
from tests.comparison import assert_rows_equal
from tillstream.operators.joins import fits_broadcast
from tillstream.operators.switching import compute_steady_state_shares
from tillstream.operators.trimming import trim_outlier_amounts
from tillstream.sources.shop import read_archive


def reference_trimmed_stats(sales):
    amounts_by_product = defaultdict(list)
    for row in sales:
        if row["productId"] is not None and (row["totalPrice"] or 0) > 0:
            amounts_by_product[row["productId"]].append(row["totalPrice"])
    for product_id, values in amounts_by_product.items():
        retained, passes = values, 0
        while len(retained) > 1:
            mean, max_deviation = (
                statistics.fmean(retained),
                3 * statistics.stdev(retained) + 0.005,
            )
            inliers = [
                value for value in retained if abs(value - mean) <= max_deviation
            ]
            if len(inliers) == len(retained):
                break
            retained, passes = inliers, passes + 1
        removed_count = len(values) - len(retained)
        yield product_id, len(retained), removed_count, statistics.fmean(retained), min(
            retained
        ), max(retained), passes


def reference_brand_shares(sales):
    fields = ("customerId", "transactionDate", "productBrand")
    distinct_purchases = {
        tuple(map(row.get, fields))
        for row in sales
        if (row["productQuantity"] or 0) > 0
    }
    purchases = sorted(
        purchase for purchase in distinct_purchases if None not in purchase
    )
    counts = Counter(brand for _, _, brand in purchases)
    brands = list(counts)
    transition_counts = np.zeros((len(brands), len(brands)))
    for previous, current in pairwise(purchases):
        if previous[0] == current[0]:
            transition_counts[brands.index(previous[2]), brands.index(current[2])] += 1
    transition_counts[transition_counts.sum(axis=1) == 0] = 1
    transition_matrix = 0.99 * transition_counts / transition_counts.sum(
        axis=1, keepdims=True
    ) + 0.01 / len(brands)
    steady_state = np.linalg.matrix_power(transition_matrix, 8192)[0]
    return [
        (b, counts[b] / len(purchases), float(steady_state[n]))
        for n, b in enumerate(brands)
    ]


@pytest.mark.parametrize("shop", ["sample_shop", "awkward_shop"])
def test_reports_match_reference_on_full_archives(spark, request, shop):
    archive = read_archive(spark, request.getfixturevalue(shop))
    sales = archive.toArrow().to_pylist()
    assert_rows_equal(trim_outlier_amounts(archive), reference_trimmed_stats(sales))
    assert_rows_equal(
        compute_steady_state_shares(archive), reference_brand_shares(sales)
    )


def test_trims_outliers_masked_by_larger_outliers(spark):
    rng = random.Random(3)
    amounts_by_product = {
        "layered": [rng.uniform(90, 110) for _ in range(40)] + [1e12, 1e6, 0.5],
        "close": [1e9] * 30 + [1e9 + 0.004, 1e9 + 500],
        "two prices": [10.0] * 20 + [11.0],
        "lone": [5.0, -5.0, 0.0, None],
        None: [1.0],
    }
    sales = [
        make_sale(productId=product_id, totalPrice=x)
        for product_id, xs in amounts_by_product.items()
        for x in xs
    ]
    assert_rows_equal(
        trim_outlier_amounts(make_dataframe(spark, sales)),
        reference_trimmed_stats(sales),
    )


def test_size_estimate_does_not_compound_across_iterations(spark):
    amounts = [10.0] * 30 + [100.0**exponent for exponent in range(1, 9)]
    sales = [make_sale(productId="layered", totalPrice=amount) for amount in amounts]
    trimmed = trim_outlier_amounts(make_dataframe(spark, sales))
    assert_rows_equal(trimmed, [("layered", 30, 8, 10.0, 10.0, 10.0, 8)])
    assert fits_broadcast(trimmed)


def make_purchase_histories(**brands_by_customer):
    return [
        make_sale(
            customerId=customer, productBrand=brand, transactionDate=noon_plus(days=day)
        )
        for customer, brands in brands_by_customer.items()
        for day, brand in enumerate(brands)
    ]


def test_steady_state_shares_with_cyclic_absorbing_and_dangling_states(spark):
    sales = make_purchase_histories(
        cycling="ABABA", trapped="CDDD", leaving="CE", once="F"
    )
    assert_rows_equal(
        compute_steady_state_shares(make_dataframe(spark, sales)),
        reference_brand_shares(sales),
    )


def test_steady_state_shares_when_brand_has_no_outgoing_transitions(spark):
    sales = make_purchase_histories(ana="AABBA" * 6, bo="AC", cy="BC")
    assert_rows_equal(
        compute_steady_state_shares(make_dataframe(spark, sales)),
        reference_brand_shares(sales),
    )


def test_steady_state_shares_with_slowly_mixing_chain(spark):
    sales = make_purchase_histories(
        loyal="".join(brand * (40 + 15 * n) for n, brand in enumerate("ABCDEFGHIJA"))
    )
    assert_rows_equal(
        compute_steady_state_shares(make_dataframe(spark, sales)),
        reference_brand_shares(sales),
    )
