"""Models and pattern mining over customers: churn, segments, forecasts, co-usage.

Training uses Spark ML estimators (distributed gradient-boosted trees, k-means,
FP-growth); the co-usage counts multiply customer-by-scenario incidence blocks
inside tasks instead of listing scenario pairs per customer.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.fpm import FPGrowth
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.time import month_start, utc_date
from ledgerlens.operators.enrich import successful, successful_payments, successful_typed, with_success_flag
from ledgerlens.plans.reports import payment_profile
from ledgerlens.sources import outputs
from ledgerlens.sources.tables import Tables

# --- churn --------------------------------------------------------------------

CHURN_FEATURES = [
    "n_payments",
    "log_amount",
    "n_scenarios",
    "n_categories",
    "active_days",
    "active_months",
    "days_since_last",
    "days_since_first",
    "payments_last_90d",
    "payments_last_30d",
    "success_rate",
]


def churn_features(facts_2019: DataFrame, scenario: DataFrame, status: DataFrame, year_end: str = "2019-12-31") -> DataFrame:
    """Per 2019 paying customer: activity, spend, variety and recency features from 2019 rows only."""
    pay = successful_payments(facts_2019, scenario, status, distinct_lookup_rows=True).where(
        F.col("customer_id").isNotNull()
    )
    end = F.lit(year_end).cast("date")
    day = utc_date("transaction_time")
    feats = pay.groupBy("customer_id").agg(
        F.count(F.lit(1)).cast("double").alias("n_payments"),
        F.log1p(F.greatest(F.coalesce(F.sum("charged_amount"), F.lit(0)), F.lit(0))).alias("log_amount"),
        F.countDistinct("scenario_id").cast("double").alias("n_scenarios"),
        F.countDistinct("category").cast("double").alias("n_categories"),
        F.countDistinct(day).cast("double").alias("active_days"),
        F.countDistinct(month_start("transaction_time")).cast("double").alias("active_months"),
        F.datediff(end, F.max(day)).cast("double").alias("days_since_last"),
        F.datediff(end, F.min(day)).cast("double").alias("days_since_first"),
        F.count(F.when(F.datediff(end, day) < 90, 1)).cast("double").alias("payments_last_90d"),
        F.count(F.when(F.datediff(end, day) < 30, 1)).cast("double").alias("payments_last_30d"),
    )
    attempts = (
        with_success_flag(facts_2019, status)
        .where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.avg(F.col("is_success").cast("double")).alias("success_rate"))
    )
    return feats.join(attempts, "customer_id", "left").fillna(0.0, ["success_rate"])


def churn_prediction(spark: SparkSession, root: str, base: str | None = None, seed: int = 11) -> DataFrame:
    """Probability that a 2019 paying customer makes no successful payment in 2020.

    Customers with ``customer_id % 5 == 0`` are held out: they are never used
    in training and are the ones scored.  The fitted pipeline is saved as a new
    version under the job's folder for scoring new customers.
    """
    t = Tables(spark, root)
    feats = churn_features(t.fact(2019), t.scenario, t.status)
    paid_2020 = (
        successful_payments(t.fact(2020), t.scenario, t.status, distinct_lookup_rows=True)
        .where(F.col("customer_id").isNotNull())
        .select("customer_id")
        .distinct()
        .withColumn("_paid", F.lit(1))
    )
    labelled = feats.join(paid_2020, "customer_id", "left").withColumn(
        "churned", F.when(F.col("_paid").isNull(), 1).otherwise(0)
    ).drop("_paid")
    held_out = F.pmod(F.col("customer_id"), F.lit(5)) == 0
    train = labelled.where(~held_out)
    test = labelled.where(held_out)
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=CHURN_FEATURES, outputCol="features"),
            GBTClassifier(labelCol="churned", featuresCol="features", maxDepth=3, maxIter=40, seed=seed),
        ]
    )
    model = pipeline.fit(train)
    model.write().save(outputs.new_version(outputs.job_root(spark, "churn_prediction", root, base), "model"))
    scored = model.transform(test)
    return scored.select(
        "customer_id",
        vector_to_array("probability")[1].alias("churn_probability"),
        F.col("churned").cast("int"),
    )


# --- segments -----------------------------------------------------------------

SEGMENT_FEATURES = ["f_trans", "f_amount", "f_categories"]


#: A customer changes segment only for a squared distance smaller by this much, so that the rounds end.
LEAST_GAIN = 1e-7


def _nearest(centers: dict[int, list[float]]) -> Column:
    """The cluster whose centre is nearest, or the present one if no other is clearly nearer."""
    distances = F.array(
        *[
            F.struct(sum((F.col(f) - x) ** 2 for f, x in zip(SEGMENT_FEATURES, center)).alias("distance"), F.lit(c).alias("label"))
            for c, center in centers.items()
        ]
    )
    best = F.array_min(distances)
    own = F.filter(distances, lambda d: d["label"] == F.col("cluster"))[0]
    return F.when(own["distance"] - best["distance"] > LEAST_GAIN, best["label"]).otherwise(F.col("cluster"))


def kmeans_segments(points: DataFrame, k: int = 5, seed: int = 3) -> DataFrame:
    """Spark ML k-means, then Lloyd rounds until every point is nearest its own cluster mean.

    Spark's k-means stops on a tolerance, so its final centres are not exactly
    the means of their members.  Each extra round reassigns points to the
    current means (k centres travel to the tasks, never points to the driver)
    and the rounds stop when no point moves.  Fewer than ``k`` distinct points make
    fewer clusters.
    """
    points = points.checkpoint()
    k = min(k, points.select(*SEGMENT_FEATURES).distinct().limit(k).count())
    if k < 2:
        return points.withColumn("cluster", F.lit(0))
    assembled = VectorAssembler(inputCols=SEGMENT_FEATURES, outputCol="_v").transform(points)
    model = KMeans(k=k, seed=seed, featuresCol="_v", maxIter=100, tol=0.0).fit(assembled)
    labelled = model.transform(assembled).select(*points.columns, F.col("prediction").cast("int").alias("cluster"))
    while True:
        labelled = labelled.checkpoint()
        means = labelled.groupBy("cluster").agg(*[F.avg(f) for f in SEGMENT_FEATURES]).collect()  # at most k rows
        moved = labelled.withColumn("_next", _nearest({r[0]: list(r[1:]) for r in means}))
        if moved.where("_next <> cluster").isEmpty():
            return labelled
        labelled = moved.drop("cluster").withColumnRenamed("_next", "cluster")


def customer_segments_kmeans(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """Five segments of 2019 paying customers by activity, spend and variety."""
    t = Tables(spark, root)
    prof = payment_profile(t.fact(2019), t.scenario, t.status).where(
        F.col("customer_id").isNotNull() & F.col("total_amount").isNotNull()
    )
    points = prof.select(
        "customer_id",
        F.log1p(F.col("number_trans").cast("double")).alias("f_trans"),
        F.log1p(F.greatest(F.col("total_amount"), F.lit(0)).cast("double")).alias("f_amount"),
        F.col("number_categories").cast("double").alias("f_categories"),
    )
    return kmeans_segments(points, k).select("customer_id", *SEGMENT_FEATURES, "cluster")


# --- forecast -----------------------------------------------------------------


def monthly_volume_forecast(spark: SparkSession, root: str, horizon: int = 3) -> DataFrame:
    """Successful transactions per type for the ``horizon`` months after the data ends.

    Per type, a least-squares line through its monthly counts over the whole
    span of months (months without rows count as 0) is extended forward, with a
    floor at zero.  Only the per-type sums of y and x*y depend on the data; the
    sums over x follow from the number of months, so no month-by-type grid is built.
    """
    t = Tables(spark, root)
    typed = successful_typed(t.facts(), t.scenario, t.status, distinct_lookup_rows=True)
    monthly = typed.groupBy(month_start("transaction_time").alias("month"), "transaction_type").agg(
        F.count(F.lit(1)).alias("y")
    )
    first = monthly.select(F.min("month")).scalar()
    last = monthly.select(F.max("month")).scalar()
    m = F.months_between(last, first).cast("double") + 1
    x = F.months_between("month", first).cast("double")
    fit = monthly.groupBy("transaction_type").agg(
        F.sum("y").cast("double").alias("sy"), F.sum(x * F.col("y")).alias("sxy")
    )
    sx = m * (m - 1) / 2
    sxx = (m - 1) * m * (2 * m - 1) / 6
    denom = m * sxx - sx * sx
    slope = F.when(denom != 0, (m * F.col("sxy") - sx * F.col("sy")) / denom).otherwise(F.lit(0.0))
    fit = fit.withColumn("slope", slope).withColumn("intercept", (F.col("sy") - F.col("slope") * sx) / m)
    ahead = fit.select("*", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("step"))
    return ahead.select(
        "transaction_type",
        F.add_months(last, F.col("step")).alias("month"),
        F.greatest(F.col("intercept") + F.col("slope") * (m - 1 + F.col("step")), F.lit(0.0)).alias(
            "forecast_transactions"
        ),
        F.col("slope").alias("monthly_trend"),
    )


# --- co-usage and rules ------------------------------------------------------------


def _customer_scenarios(t: Tables) -> DataFrame:
    ok = successful(t.facts(), t.status).where(F.col("customer_id").isNotNull() & F.col("scenario_id").isNotNull())
    return ok.select("customer_id", "scenario_id").distinct()


def _gram_pairs(chunk: pd.DataFrame) -> pd.DataFrame:
    """Pair counts of one block of whole customers: the upper triangle of X^T X."""
    cust_codes, _ = pd.factorize(chunk["customer_id"])
    scen_codes, scen_values = pd.factorize(chunk["scenario_id"])
    incidence = np.zeros((cust_codes.max() + 1, len(scen_values)), dtype=np.float32)
    incidence[cust_codes, scen_codes] = 1.0
    gram = np.rint(incidence.T @ incidence).astype(np.int64)
    a, b = np.triu_indices(len(scen_values), k=1)
    keep = gram[a, b] > 0
    sa = np.asarray(scen_values)[a[keep]]
    sb = np.asarray(scen_values)[b[keep]]
    return pd.DataFrame(
        {
            "scenario_a": np.minimum(sa, sb).astype("int64"),
            "scenario_b": np.maximum(sa, sb).astype("int64"),
            "customers": gram[a, b][keep],
        }
    )


def whole_customers(batches):
    """Blocks of whole customers from batches sorted by customer.

    The last customer of a batch may continue in the next one, so its rows are
    carried over.
    """
    carry = None
    for batch in batches:
        if carry is not None:
            batch = pd.concat([carry, batch], ignore_index=True)
        if batch.empty:
            continue
        last = batch["customer_id"].iloc[-1]
        done = batch[batch["customer_id"] != last]
        carry = batch[batch["customer_id"] == last]
        if not done.empty:
            yield done
    if carry is not None and not carry.empty:
        yield carry


def pair_counts(pairs: DataFrame) -> DataFrame:
    """How many customers use both scenarios of a pair, from distinct customer-scenario pairs."""
    # Ship the block functions with the task, so workers need not have this package installed.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    blocks = pairs.select("customer_id", "scenario_id").repartition("customer_id").sortWithinPartitions("customer_id").mapInPandas(
        lambda batches: map(_gram_pairs, whole_customers(batches)), "scenario_a long, scenario_b long, customers long"
    )
    return blocks.groupBy("scenario_a", "scenario_b").agg(F.sum("customers").alias("customers"))


def scenario_co_usage(spark: SparkSession, root: str) -> DataFrame:
    """Scenario pairs used by the same customers, with shared customer counts and lift.

    Customer-scenario pairs are clustered by customer; each task multiplies its
    block of the customer-by-scenario incidence matrix by its transpose and
    emits one count per scenario pair, so output per task is bounded by the
    number of scenarios squared, never by customers times pairs.
    """
    t = Tables(spark, root)
    pairs = _customer_scenarios(t)
    together = pair_counts(pairs)
    users = pairs.groupBy("scenario_id").agg(F.count(F.lit(1)).alias("n"))
    n_customers = pairs.select(F.countDistinct("customer_id")).scalar()
    ua = users.select(F.col("scenario_id").alias("scenario_a"), F.col("n").alias("na"))
    ub = users.select(F.col("scenario_id").alias("scenario_b"), F.col("n").alias("nb"))
    return together.join(ua, "scenario_a").join(ub, "scenario_b").select(
        "scenario_a",
        "scenario_b",
        F.col("customers").cast("long"),
        (F.col("customers") * n_customers / (F.col("na") * F.col("nb"))).cast("double").alias("lift"),
    )


def scenario_association_rules(
    spark: SparkSession, root: str, min_support: float = 0.2, min_confidence: float = 0.5
) -> DataFrame:
    """Rules 'customers using these scenarios also use that one' from FP-growth frequent sets."""
    t = Tables(spark, root)
    baskets = _customer_scenarios(t).groupBy("customer_id").agg(F.collect_set("scenario_id").alias("items"))
    model = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=min_confidence).fit(baskets)
    rules = model.associationRules
    return rules.where(F.size("consequent") == 1).select(
        F.array_sort("antecedent").cast("array<bigint>").alias("antecedent"),
        F.col("consequent")[0].cast("long").alias("consequent"),
        F.col("support").cast("double"),
        F.col("confidence").cast("double"),
        F.col("lift").cast("double"),
    )
