"""A small hand-built star schema with the awkward cases the jobs must handle.

All rows are made up for the tests: NULL ids and keys, orphan keys, a status
that means success only by its text, mixed spellings, a repeated lookup row,
ties at a top-k cut, band edges, negative and NULL amounts.
"""

from __future__ import annotations

import datetime as dt
import os

from ledgerlens.sources.schemas import FACT_SCHEMA, LOOKUP_SCHEMAS

T0 = dt.datetime(2019, 3, 1, 10, 0, 0)

STATUS = [(1, "Success"), (2, "SUCCESS "), (-1, "Failed")]
SCENARIO = [
    (10, "Payment", "Bill", "Billing"),
    (11, "Payment", "Phone", "Telco"),
    (12, "payment", "Bill 2", "billing"),
    (13, "Payment", "Other", None),
    (20, "Transfer", "To bank", "Bank"),
    (30, "Top-up", "Card", "Card"),
    (40, "Withdrawal", "ATM", "ATM"),
    (50, "Refund", "Order", "Order"),
]
# (transaction_id, customer_id, scenario_id, status_id, charged_amount)
FACTS = [
    (1, 1, 10, 1, 400000),
    (2, 1, 11, 1, 599999),
    (3, 1, 12, 1, 0),
    (4, 2, 10, 1, 1000000),
    (5, 2, 10, 1, None),
    (6, 3, 13, 1, 10000000),
    (7, 4, 11, 1, None),
    (8, 5, 11, 2, -502),
    (9, None, 10, 1, 2500000),
    (None, 6, 10, 1, 9999999),
    (11, 1, 10, -1, 700),
    (12, 1, 10, 7, 700),
    (13, 2, 20, 1, 100),
    (14, 3, 20, 1, 100),
    (15, 2, 99, 1, 100),
    (16, 3, None, 1, 100),
    (17, 4, 30, 1, 100),
    (18, 4, 40, 1, 100),
    (19, 4, 50, 1, 100),
]


def fact_rows(rows=FACTS, start=T0):
    out = []
    for i, (tid, cust, scen, status, amount) in enumerate(rows):
        out.append(
            (tid, cust, scen, 1, None, 1, status, amount, 0, amount, start + dt.timedelta(minutes=7 * i))
        )
    return out


def write_tables(spark, folder: str, facts_2019=None, facts_2020=None, scenario=None, status=None) -> str:
    """Write the fixture as a data folder of Parquet tables and return it."""
    frames = {
        "fact_transaction_2019": spark.createDataFrame(facts_2019 or fact_rows(), FACT_SCHEMA),
        "fact_transaction_2020": spark.createDataFrame(
            facts_2020 or fact_rows(FACTS[:3], dt.datetime(2020, 2, 1)), FACT_SCHEMA
        ),
        "dim_scenario": spark.createDataFrame(scenario or SCENARIO, LOOKUP_SCHEMAS["dim_scenario"]),
        "dim_status": spark.createDataFrame(status or STATUS, LOOKUP_SCHEMAS["dim_status"]),
        "dim_payment_channel": spark.createDataFrame([(1, "Wallet balance")], LOOKUP_SCHEMAS["dim_payment_channel"]),
        "dim_platform": spark.createDataFrame([(1, "android")], LOOKUP_SCHEMAS["dim_platform"]),
    }
    for name, df in frames.items():
        df.coalesce(1).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder
