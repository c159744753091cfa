"""Jobs that train and save a model, then evaluate it on a holdout set of the most recent days.

The training jobs log evaluation metrics and publish them with the predictions, in a version whose ``model`` metadata is
the path of the saved model. Pass that path as ``model`` to score new data without retraining. The backtests evaluate
the chat jobs that train their models at run time.
"""

import logging
import uuid
from datetime import date

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr

from abasto.functions.times import get_holdout_period, to_timestamp_ntz
from abasto.learning import intents, repeat_purchases
from abasto.operators.changes import with_match_flag
from abasto.operators.chat import faq
from abasto.operators.chat.intake import get_labelled_messages, route_messages
from abasto.operators.chat.understanding import IntentModel
from abasto.operators.customers.purchases import get_sold_lines
from abasto.plans.update import JobRun, updating
from abasto.settings import AS_OF, HISTORY_MONTHS, HOLDOUT_DAYS, INTENT_HOLDOUT_DAYS
from abasto.sources.scratch import materialize
from abasto.sources.tables import Source, Tables

logger = logging.getLogger(__name__)


def learn_request_intents(
    spark: SparkSession,
    source: Source,
    *,
    output: str | None = None,
    model: str | None = None,
    as_of: date = AS_OF,
    holdout_days: int = INTENT_HOLDOUT_DAYS,
) -> DataFrame:
    """Train an intent classifier on labelled chat messages and return its predictions for the holdout set."""
    with updating(spark, source, "learn_request_intents", output) as job_run:
        cutoff, _ = get_holdout_period(as_of, holdout_days)
        messages = (
            route_messages(job_run.tables["chat_events"], job_run.tables["companies"])
            .filter("body IS NOT NULL")
            .select(
                "event_id",
                "intent_label",
                "body",
                (col("received_at") >= to_timestamp_ntz(cutoff)).alias("is_held_out"),
            )
        )
        messages = materialize(messages, "intent-messages")
        fitted_model = (
            PipelineModel.load(model)
            if model
            else intents.train(messages.filter("NOT is_held_out"))
        )
        predictions = intents.predict(
            fitted_model, messages.filter("is_held_out")
        ).drop("body", "is_held_out")
        return _publish_predictions(
            job_run,
            "intent",
            predictions,
            intents.accuracy(predictions),
            model or _save_model(fitted_model, job_run),
        )


def learn_repeat_purchases(
    spark: SparkSession,
    source: Source,
    *,
    output: str | None = None,
    model: str | None = None,
    as_of: date = AS_OF,
    holdout_days: int = HOLDOUT_DAYS,
    months: int = HISTORY_MONTHS,
    grid_steps: int = repeat_purchases.GRID_STEPS,
) -> DataFrame:
    """Train a model of repurchase probability per customer and product. Return holdout scores with actual outcomes.

    Log-transformed features are rounded to multiples of ``1 / grid_steps``, so that identical examples can be
    aggregated into one weighted training row.
    """
    with updating(spark, source, "learn_repeat_purchases", output) as job_run:
        sold_lines = get_sold_lines(
            job_run.tables["invoices"], job_run.tables["invoice_lines"]
        )
        holdout_period = get_holdout_period(as_of, holdout_days)
        periods = {"held_out": holdout_period} | (
            {}
            if model
            else {"training": get_holdout_period(holdout_period[0], holdout_days)}
        )
        examples = repeat_purchases.build_examples(
            sold_lines, periods, months, grid_steps
        )
        fitted_model = (
            PipelineModel.load(model)
            if model
            else repeat_purchases.train(examples.filter("period = 'training'"))
        )
        scores = materialize(
            repeat_purchases.score(
                fitted_model, examples.filter("period = 'held_out'")
            ),
            "repeat-scores",
        )
        metrics = repeat_purchases.area_under_roc(scores)
        return _publish_predictions(
            job_run,
            "repeat",
            scores,
            metrics,
            model or _save_model(fitted_model, job_run),
        )


def faq_matching_backtest(
    spark: SparkSession,
    source: Source,
    *,
    as_of: date = AS_OF,
    holdout_days: int = INTENT_HOLDOUT_DAYS,
) -> DataFrame:
    """Evaluate similarity-based FAQ matching against the holdout labels, for both seen and unseen wordings."""
    tables = Tables(spark, source)
    is_held_out = col("asked_at") >= to_timestamp_ntz(
        get_holdout_period(as_of, holdout_days)[0]
    )
    labelled = tables["faq_questions"].filter("faq_label IS NOT NULL")
    faq_terms = faq.train_faq_terms(labelled.filter(~is_held_out))
    answers = faq.answer_by_similarity(
        labelled.filter(is_held_out), tables["companies"], faq_terms
    )
    return faq.evaluate_matching(
        answers, tables["companies"], labelled.filter(~is_held_out)
    )


def agent_intent_backtest(
    spark: SparkSession,
    source: Source,
    *,
    as_of: date = AS_OF,
    holdout_days: int = INTENT_HOLDOUT_DAYS,
) -> DataFrame:
    """Measure the catalog agent's classification accuracy on the holdout set, by intent and seen or unseen wording."""
    tables = Tables(spark, source)
    is_held_out = col("received_at") >= to_timestamp_ntz(
        get_holdout_period(as_of, holdout_days)[0]
    )
    labelled = get_labelled_messages(
        tables["companies"], tables["chat_events"], tables["catalog_chats"]
    )
    labelled = materialize(labelled, "labelled")
    training_set = labelled.filter(~is_held_out)
    predictions = IntentModel.learned(training_set, tables).understood(
        labelled.filter(is_held_out)
    )
    return (
        with_match_flag(
            predictions,
            training_set.select("words").distinct(),
            ["words"],
            "is_seen_wording",
        )
        .groupBy("intent_label", "is_seen_wording")
        .agg(
            count("*").alias("n_messages"),
            expr("count_if(meant = intent_label) AS n_right"),
        )
        .withColumn("accuracy", expr("n_right / n_messages"))
    )


def _save_model(fitted_model: PipelineModel | None, job_run: JobRun) -> str | None:
    if fitted_model is None:
        return None
    path = f"{job_run.output}/models/{uuid.uuid4().hex}"
    fitted_model.save(path)
    return path


def _publish_predictions(
    job_run: JobRun,
    kind: str,
    predictions: DataFrame,
    metrics: DataFrame,
    model: str | None,
) -> DataFrame:
    version = job_run.publish(
        {f"{kind}_predictions": predictions, f"{kind}_quality": metrics}, model=model
    )
    if logger.isEnabledFor(logging.INFO):
        logger.info(
            "held-out quality of %s: %s",
            model,
            version.read(f"{kind}_quality").first().asDict(),
        )
    return version.read(f"{kind}_predictions")
