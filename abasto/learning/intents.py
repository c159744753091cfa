"""Intent classification for chat messages, trained on labelled chats.

Naive Bayes is used because it trains in a single pass with partial aggregation and tolerates label noise. Feature
hashing keeps the model size independent of the vocabulary.
"""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.sql import DataFrame
from pyspark.sql.functions import concat, expr, lit, regexp_replace, split

from abasto.functions.text import normalize_text

_NUM_FEATURES = 1 << 15
_SMOOTHING = 0.02


def train(messages: DataFrame) -> PipelineModel | None:
    """Fit a classifier on ``body`` and ``intent_label``. Return None if there are no labelled messages."""
    examples = _add_ngrams(messages.filter("intent_label IS NOT NULL"))
    if examples.isEmpty():
        return None
    indexer = StringIndexer(
        inputCol="intent_label", outputCol="label", stringOrderType="alphabetAsc"
    ).fit(examples)
    stages = [
        HashingTF(
            inputCol="terms",
            outputCol="features",
            numFeatures=_NUM_FEATURES,
            binary=True,
        ),
        NaiveBayes(smoothing=_SMOOTHING, probabilityCol="", rawPredictionCol=""),
        IndexToString(
            inputCol="prediction",
            outputCol="predicted_intent",
            labels=indexer.labelsArray[0],
        ),
    ]
    return Pipeline(stages=stages).fit(indexer.transform(examples))


def predict(model: PipelineModel | None, messages: DataFrame) -> DataFrame:
    """Add a ``predicted_intent`` column, using only ``body`` as input."""
    if model is None:
        return messages.withColumn("predicted_intent", lit(None).cast("string"))
    return model.transform(_add_ngrams(messages)).select(
        *messages.columns, "predicted_intent"
    )


def accuracy(predictions: DataFrame) -> DataFrame:
    """Return a single row with the number of labelled predictions and their accuracy."""
    return predictions.selectExpr(
        "count(intent_label) AS n_labelled",
        "avg(CAST(predicted_intent = intent_label AS int)) AS accuracy",
    )


def _add_ngrams(messages: DataFrame) -> DataFrame:
    """Add unigrams and bigrams. Start and end tokens distinguish a standalone "mas" from one inside a sentence."""
    tokens = split(
        concat(
            lit("^ "), regexp_replace(normalize_text("body"), "[0-9]+", "0"), lit(" $")
        ),
        " ",
    )
    bigrams = "zip_with(slice(terms, 1, size(terms) - 1), slice(terms, 2, size(terms)), (a, b) -> a || ' ' || b)"
    return messages.withColumn("terms", tokens).withColumn(
        "terms", expr(f"concat(terms, {bigrams})")
    )
