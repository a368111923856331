"""Every job that has reference SQL returns what DuckDB returns for it at sf0.01."""

from __future__ import annotations

import pytest

from ledgerlens.plans import breakdowns, customers, incidents, mart, quality, reports, trends, value
from tests.compare import assert_same_rows, duckdb_rows

MODULES = [reports, quality, customers, trends, breakdowns, incidents, value, mart]


def _pairs():
    out = []
    for mod in MODULES:
        for name in dir(mod):
            if name.endswith("_SQL") and not name.startswith("_"):
                job = getattr(mod, name[: -len("_SQL")].lower(), None)
                if job is not None:
                    out.append(pytest.param(job, getattr(mod, name), id=job.__name__))
    return out


@pytest.mark.parametrize("job,sql", _pairs())
def test_job_matches_reference_sql(spark, sf001, job, sql):
    df = job(spark, sf001)
    cols, expected = duckdb_rows(sf001, sql)
    assert df.columns == cols
    assert_same_rows(df.collect(), expected)


ORDERED = [
    (reports.transaction_type_share, reports.TRANSACTION_TYPE_SHARE_SQL),
    (reports.category_share_by_type, reports.CATEGORY_SHARE_BY_TYPE_SQL),
    (reports.top_paying_customers, reports.TOP_PAYING_CUSTOMERS_SQL),
    (reports.scenario_count_distribution, reports.SCENARIO_COUNT_DISTRIBUTION_SQL),
    (reports.spend_band_distribution, reports.SPEND_BAND_DISTRIBUTION_SQL),
]


@pytest.mark.parametrize("job,sql", ORDERED, ids=[j.__name__ for j, _ in ORDERED])
def test_report_row_order(spark, sf001, job, sql):
    _, expected = duckdb_rows(sf001, sql)
    assert_same_rows(job(spark, sf001).collect(), expected, ordered=True)
