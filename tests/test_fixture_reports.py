"""The yearly reports on the hand-built fixture, against values worked out by hand."""

from __future__ import annotations

import pytest

from ledgerlens.plans import reports
from tests.fixture import write_tables


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    return write_tables(spark, str(tmp_path_factory.mktemp("fixture")))


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_type_share_counts_text_success_and_null_type(spark, folder):
    got = rows(reports.transaction_type_share(spark, folder))
    assert got == [
        ("payment", 9, 16, "56.25%"),
        (None, 2, 16, "12.50%"),
        ("transfer", 2, 16, "12.50%"),
        ("refund", 1, 16, "6.25%"),
        ("top-up", 1, 16, "6.25%"),
    ]


def test_category_share_drops_null_type_keeps_null_category(spark, folder):
    got = rows(reports.category_share_by_type(spark, folder))
    assert got == [
        ("refund", "order", 1, 1, "100.00%"),
        ("top-up", "card", 1, 1, "100.00%"),
        ("transfer", "bank", 2, 2, "100.00%"),
        ("withdrawal", "atm", 1, 1, "100.00%"),
        ("payment", "billing", 5, 9, "55.56%"),
        ("payment", "telco", 3, 9, "33.33%"),
        ("payment", None, 1, 9, "11.11%"),
    ]


def test_top_payers_use_status_code_only(spark, folder):
    got = rows(reports.top_paying_customers(spark, folder))
    assert got == [
        (1, 3, 3, 2, 999999),
        (2, 2, 1, 1, 1000000),
        (None, 1, 1, 1, 2500000),
        (3, 1, 1, 0, 10000000),
        (4, 1, 1, 1, None),
        (6, 0, 1, 1, 9999999),
    ]


def test_metric_summary(spark, folder):
    got = {r[0]: tuple(r[1:]) for r in reports.customer_metric_summary(spark, folder).collect()}
    assert got == {
        "The number of transaction": (0, 3, 1.0),
        "The number of scenarios": (1, 3, 1.0),
        "The number of categories": (0, 2, 1.0),
        "The total charged amount": (-502, 10000000, 4083249.333333),
    }


def test_scenario_count_distribution(spark, folder):
    assert rows(reports.scenario_count_distribution(spark, folder)) == [(1, 5), (3, 1)]


def test_spend_bands_null_band_first_and_edges(spark, folder):
    assert rows(reports.spend_band_distribution(spark, folder)) == [
        (None, 1),
        ("0-01M", 2),
        ("01M-02M", 1),
        ("02M-03M", 0),
        ("09M-10M", 1),
        ("more > 10M", 1),
    ]


def test_duplicated_lookup_row_duplicates_facts(spark, tmp_path):
    from tests.fixture import SCENARIO

    folder = write_tables(spark, str(tmp_path), scenario=SCENARIO + [SCENARIO[0]])
    share = {r[0]: r[1] for r in reports.type_counts_with_total(spark, folder).collect()}
    # scenario 10 carries four successful facts with an id; listed twice, they count twice
    assert share["payment"] == 9 + 4
    profile = {r[0]: r for r in reports.customer_payment_profile(spark, folder).collect()}
    assert profile[2]["number_scenarios"] == 1
