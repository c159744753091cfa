"""Predict the probability that a customer buys a previously purchased product again.

The model is trained on the previous period: features are computed as of an earlier date, and labels come from
purchases between that date and the cutoff. Scoring uses the same features as of the cutoff, so no future data leaks
into a score.
"""

from collections.abc import Mapping
from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    col,
    count,
    count_if,
    datediff,
    exp,
    inline,
    isnull,
    lit,
    log1p,
    rint,
    struct,
    when,
)

from abasto.functions.times import day, to_timestamp_ntz, subtract_months
from abasto.operators.customers.purchases import PURCHASE_KEYS
from abasto.operators.joins import skew_join
from abasto.sources.schemas import CUSTOMER_KEY, PRODUCT_KEY
from abasto.sources.scratch import materialize

# Frequency and recency features, all log-transformed.
FEATURES = [
    "n_lines",
    "idle_days",
    "customer_lines",
    "customer_products",
    "customer_idle_days",
    "lines_per_buyer",
]

# Number of bins per unit of a log-transformed feature. Finer bins produce more aggregated training rows.
GRID_STEPS = 4

_SCORE_DECIMALS = 5


def build_examples(
    sales: DataFrame,
    periods: Mapping[str, tuple[date, date]],
    months: int,
    grid_steps: int = GRID_STEPS,
) -> DataFrame:
    """Build one example per named ``period``, customer and product bought in the ``months`` before the period starts.

    Features use only that lookback window, and the ``bought_again`` label uses the period itself. All periods are
    computed in a single pass.
    """
    issued_at = col("issued_at")

    def tag_period(name: str, start: date, end: date) -> Column:
        age = when(issued_at < to_timestamp_ntz(start), datediff(day(start), issued_at))
        in_range = (issued_at >= subtract_months(start, months)) & (
            issued_at < to_timestamp_ntz(end)
        )
        return when(in_range, struct(lit(name).alias("period"), age.alias("age")))

    pairs = (
        sales.select(
            *PURCHASE_KEYS,
            inline(
                array(*(tag_period(name, *dates) for name, dates in periods.items()))
            ),
        )
        .filter("period IS NOT NULL")
        .groupBy("period", *PURCHASE_KEYS)
        .agg(
            count("age").alias("n_lines"),
            F.min("age").alias("idle_days"),
            bool_or(isnull("age")).alias("bought_again"),
        )
        .filter("n_lines > 0")
    )
    pairs = materialize(pairs, "purchase-pairs")
    customer_keys = [*CUSTOMER_KEY, "period"]
    product_keys = [*PRODUCT_KEY, "period"]
    customer_stats = pairs.groupBy(*customer_keys).agg(
        F.sum("n_lines").alias("customer_lines"),
        count("*").alias("customer_products"),
        F.min("idle_days").alias("customer_idle_days"),
    )
    product_stats = pairs.groupBy(*product_keys).agg(
        avg("n_lines").alias("lines_per_buyer")
    )
    binned = {name: rint(log1p(name) * grid_steps) / grid_steps for name in FEATURES}
    return skew_join(
        skew_join(pairs, customer_stats, customer_keys), product_stats, product_keys
    ).withColumns(binned)


def train(examples: DataFrame) -> PipelineModel:
    """Fit a logistic regression.

    Features are coarsely binned, so identical examples aggregate into weighted rows and the cost of each optimizer
    iteration barely grows with the data. One pseudo-observation per class keeps the fit defined when there is no
    purchase history.
    """
    counts = examples.groupBy(
        *FEATURES, col("bought_again").cast("double").alias("label")
    ).count()
    prior = examples.sparkSession.range(0, 2, numPartitions=1).selectExpr(
        *(f"0D AS {name}" for name in FEATURES), "double(id) AS label", "1L AS count"
    )
    regression = LogisticRegression(
        weightCol="count", regParam=1e-4, maxIter=25, tol=1e-4, family="binomial"
    )
    stages = [VectorAssembler(inputCols=FEATURES, outputCol="features"), regression]
    # Sort so that the summation order is deterministic regardless of how the invoices were partitioned.
    return Pipeline(stages=stages).fit(
        materialize(counts.unionByName(prior).orderBy(counts.columns), "training-cells")
    )


def score(model: PipelineModel, examples: DataFrame) -> DataFrame:
    """Apply the model coefficients as a column expression, which uses codegen and avoids building a vector per row."""
    regression = model.stages[-1]
    terms = (
        col(name) * float(weight)
        for name, weight in zip(FEATURES, regression.coefficients, strict=True)
    )
    probability = F.round(
        1 / (1 + exp(-sum(terms, lit(regression.intercept)))), _SCORE_DECIMALS
    )
    return examples.select(
        "tenant", "customer_id", "sku", "bought_again", probability.alias("score")
    )


def area_under_roc(scores: DataFrame) -> DataFrame:
    """Return a single row with the exact ROC AUC, counting ties as half.

    Scores are rounded, so the unpartitioned window has at most 100,001 rows.
    """
    score_window = Window.orderBy("score")
    return (
        scores.groupBy("score")
        .agg(
            count_if("bought_again").alias("hits"),
            count_if(~col("bought_again")).alias("misses"),
        )
        .withColumn("misses_up_to", F.sum("misses").over(score_window))
        .selectExpr(
            "coalesce(sum(hits + misses), 0) AS n_scored",
            "try_divide(sum(hits * (misses_up_to - misses / 2)), double(sum(hits)) * sum(misses)) AS area_under_roc",
        )
    )
