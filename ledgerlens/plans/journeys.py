"""Where customers go next: services used one after another, and services to offer."""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.time import utc_date
from ledgerlens.operators.enrich import success_codes
from ledgerlens.operators.scan import tasks_for
from ledgerlens.plans.models import pair_counts, whole_customers
from ledgerlens.sources import outputs
from ledgerlens.sources.tables import Tables

# --- frequent sequences -----------------------------------------------------------


def needed_rows(keys: list[str], length: int) -> Callable[[Iterable[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Drop rows without which every sequence of up to ``length`` scenarios can still be followed.

    A sequence is followed soonest by taking each entry's first row after the entry
    before.  A row's rank is the length of the shortest sequence that, followed so, ends
    there; rows of a rank above ``length`` are never taken.  Rows come sorted by ``keys``
    and time, and only the last time of each scenario and each rank is held.
    """

    def keep(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        owner, now, waiting, used, reached = None, None, [], {}, {}
        for batch in batches:
            needed = []
            for key, at, scenario in zip(zip(*(batch[k] for k in keys)), batch["at"], batch["scenario_id"]):
                if key != owner:
                    owner, now, waiting, used, reached = key, at, [], {}, {}
                elif at != now:  # rows at one time do not follow each other
                    for s, rank in waiting:
                        used[s] = reached[rank] = now
                    now, waiting = at, []
                since = used.get(scenario)
                rank = 1 if since is None else 1 + next((r for r in range(1, length + 1) if reached.get(r, since - 1) >= since), length)
                waiting.append((scenario, rank))
                needed.append(rank <= length)
            yield batch[needed]

    return keep


def frequent_sequences(uses: DataFrame, share: float = 0.1, length: int = 10) -> DataFrame:
    """Sequences of two or more scenarios that at least ``share`` of the customers follow.

    ``uses`` has ``customer_id``, ``scenario_id`` and ``transaction_time``.  Sequences of up
    to ``length`` entries are searched first; while some are that long, the length is
    doubled, so none is missed.  Rows that such sequences don't need are dropped per
    customer and day, and then per customer, so that a very busy one stays small.
    """
    cloudpickle.register_pickle_by_value(sys.modules[__name__])  # workers need not have this package
    distinct = uses.select("customer_id", "scenario_id", F.unix_micros("transaction_time").alias("at"), utc_date("transaction_time").alias("day")).distinct()
    customers, n = uses.agg(F.countDistinct("customer_id"), F.count("*")).first()
    tasks = tasks_for(uses, n)
    while True:
        rows = distinct
        for keys in (["customer_id", "day"], ["customer_id"]):
            rows = rows.repartition(tasks, *keys).sortWithinPartitions(*keys, "at").mapInPandas(needed_rows(keys, length), rows.schema)
        steps = rows.repartition(tasks, "customer_id").groupBy("customer_id", "at").agg(F.collect_list("scenario_id").alias("together"))
        paths = steps.groupBy("customer_id").agg(F.array_sort(F.collect_list(F.struct("at", "together")))["together"].alias("sequence"))
        mined = PrefixSpan(minSupport=share, maxPatternLength=length).findFrequentSequentialPatterns(paths)
        one_by_one = F.forall("sequence", lambda together: F.size(together) == 1)
        found = mined.where(one_by_one).select(F.flatten("sequence").alias("scenarios"), F.col("freq").alias("customers")).checkpoint()
        if found.where(F.size("scenarios") == length).isEmpty():
            break
        length *= 2
    begun = found.select(F.col("scenarios").alias("begun"), F.col("customers").alias("begun_by"))
    return (
        found.where(F.size("scenarios") > 1)
        .join(begun, F.expr("slice(scenarios, 1, size(scenarios) - 1)") == F.col("begun"))
        .select("scenarios", "customers", (F.col("customers") / customers).alias("support"), (F.col("customers") / F.col("begun_by")).alias("continued"))
    )


def _successful_uses(facts: DataFrame, status: DataFrame) -> DataFrame:
    """Successful rows with a customer and a scenario, each once."""
    known = facts.where("customer_id is not null and scenario_id is not null")
    return known.join(success_codes(status).distinct(), "status_id", "left_semi")


def frequent_scenario_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Services that at least a tenth of all customers use one after another, and how many take the last step."""
    t = Tables(spark, root)
    return frequent_sequences(_successful_uses(t.facts(), t.status))


# --- recommendations --------------------------------------------------------------

#: The scenarios' weights on each other are solved for on the driver and sent to every task.
MAX_SCENARIOS = 2_000


def scenario_weights(used: DataFrame, scenarios: list[int], penalty: float = 0.2) -> np.ndarray:
    """How much the use of one scenario (row) speaks for another (column), from distinct customer-scenario pairs.

    The weights are those with which a customer's other scenarios best tell, by least
    squares, whether they use a given one.  ``penalty``, a share of the number of
    customers, keeps weights small; 0.1 to 0.3 did best at telling the later uses of 2019 from the earlier ones.
    """
    place = {s: i for i, s in enumerate(scenarios)}
    shared = np.zeros((len(scenarios), len(scenarios)))
    for a, b, n in pair_counts(used).collect():  # at most one row per pair of scenarios
        shared[place[a], place[b]] = shared[place[b], place[a]] = n
    for s, n in used.groupBy("scenario_id").count().collect():
        shared[place[s], place[s]] = n
    customers = used.select(F.countDistinct("customer_id")).first()[0]
    inverse = np.linalg.inv(shared + max(penalty * customers, 1.0) * np.eye(len(scenarios)))
    weights = -inverse / np.diag(inverse)
    np.fill_diagonal(weights, 0.0)
    return weights


def recommend(used: DataFrame, scenarios: list[int], weights: np.ndarray, top: int = 5) -> DataFrame:
    """Per customer, the ``top`` scenarios not among their own that these speak for most; ties to the smaller id."""
    ids = np.array(scenarios, dtype="int64")

    def best(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for block in whole_customers(batches):
            row, customers = pd.factorize(block["customer_id"])
            own = np.zeros((len(customers), len(ids)))
            own[row, np.searchsorted(ids, block["scenario_id"])] = 1.0
            score = np.where(own > 0, -np.inf, np.round(own @ weights, 9))
            order = np.argsort(-score, axis=1, kind="stable")[:, :top]
            new = np.isfinite(np.take_along_axis(score, order, axis=1))
            who, rank = np.nonzero(new)
            yield pd.DataFrame({"customer_id": np.asarray(customers)[who], "rank": rank + 1, "scenario_id": ids[order[new]]})

    for module in (__name__, whole_customers.__module__):
        cloudpickle.register_pickle_by_value(sys.modules[module])
    by_customer = used.select("customer_id", "scenario_id").repartition("customer_id").sortWithinPartitions("customer_id")
    return by_customer.mapInPandas(best, "customer_id long, rank int, scenario_id long")


def scenario_recommendations(spark: SparkSession, root: str, base: str | None = None) -> DataFrame:
    """For each customer of 2019, the five services to offer next, with their uses of each in 2020.

    Only 2019 is learned from.  The weights are written as a table
    ``(scenario_id, other_id, weight)``, with which new customers can be scored.
    """
    t = Tables(spark, root)
    scenarios = [r[0] for r in t.scenario.select("scenario_id").distinct().orderBy("scenario_id").limit(MAX_SCENARIOS + 1).collect()]
    if len(scenarios) > MAX_SCENARIOS:
        raise ValueError(f"recommendations are made for at most {MAX_SCENARIOS} scenarios")
    known = t.scenario.select("scenario_id").distinct()
    uses = lambda year: _successful_uses(t.fact(year), t.status).join(known, "scenario_id", "left_semi")
    used = uses(2019).select("customer_id", "scenario_id").distinct().checkpoint()
    weights = scenario_weights(used, scenarios)
    learned = [(a, b, float(w)) for a, row in zip(scenarios, weights) for b, w in zip(scenarios, row)]
    outputs.write_version(
        spark.createDataFrame(learned, "scenario_id long, other_id long, weight double").coalesce(1), outputs.job_root(spark, "scenario_recommendations", root, base), "weights"
    )
    later = uses(2020).groupBy("customer_id", "scenario_id").agg(F.count("*").alias("n"))
    return recommend(used, scenarios, weights).join(later, ["customer_id", "scenario_id"], "left").select(
        "customer_id", "rank", "scenario_id", F.coalesce("n", F.lit(0)).cast("long").alias("later_uses")
    )
