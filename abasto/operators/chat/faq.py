"""Answer customer questions from a tenant's own FAQ, falling back to its FAQ file."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    inline,
    lit,
    map_keys,
    when,
)

from abasto.functions.text import normalize_text
from abasto.learning.wordings import (
    SEED_EXAMPLE_WEIGHT,
    SPANISH_VOCABULARY,
    Vocabulary,
    predict_labels,
    aggregate_term_weights,
)
from abasto.operators.changes import with_match_flag
from abasto.operators.joins import join_settings, skew_join
from abasto.operators.ordering import first_per_key
from abasto.sources.faq_files import parse_faq_files
from abasto.sources.scratch import materialize

# Minimum vote share, and minimum margin over the runner-up label, for an entry to match a question.
MIN_SIMILARITY = 0.45
MIN_MARGIN = 0.2
# Scales both thresholds for entries with labelled examples, since the training data also covers competing labels.
LEARNED_ALLOWANCE = 0.55
# The label for a question that no FAQ entry answers.
NO_ENTRY_LABEL = "none"

_ENTRY_KEYS = ["entry", "tenant"]
_QUESTION_KEYS = ["wording", "tenant"]
_EXAMPLE_COLUMNS = ["tenant", "label", "terms", "weight"]


def faq_entries(companies: DataFrame) -> DataFrame:
    """Return one answer and its ``source`` per tenant and normalized question (``wording``)."""
    tenant_entries = (
        companies.select("tenant", inline("faq"))
        .filter("answer != ''")
        .selectExpr("*", "0 AS line_no", "'own' AS source")
    )
    fallback_entries = parse_faq_files(companies, "tenant", "faq_csv").withColumn(
        "source", lit("fallback")
    )
    return (
        tenant_entries.unionByName(fallback_entries)
        .groupBy("tenant", normalize_text("question").alias("wording"))
        .agg(expr("min(struct(line_no, answer, source, question)) AS best"))
        .filter("wording != ''")
        .select(*_QUESTION_KEYS, "best.question", "best.answer", "best.source")
    )


def answer_by_exact_match(questions: DataFrame, companies: DataFrame) -> DataFrame:
    """Add ``answer`` and ``source`` where ``input_text`` matches an FAQ question, ignoring case, accents and punctuation."""
    normalized_questions = questions.withColumn("wording", normalize_text("input_text"))
    return join_settings(
        normalized_questions, faq_entries(companies), _QUESTION_KEYS
    ).fillna({"source": "none"})


def train_faq_terms(
    labelled_questions: DataFrame, vocabulary: Vocabulary = SPANISH_VOCABULARY
) -> DataFrame:
    """Train cross-tenant term weights on questions with a ``faq_label``, to store for :func:`answer_by_similarity`."""
    grouped = labelled_questions.filter("faq_label IS NOT NULL").groupBy(
        normalize_text("input_text").alias("wording"), _labelled_entry_text()
    )
    examples = grouped.count().select(
        expr("string(NULL)"), "meant", vocabulary.terms("wording"), "count"
    )
    return materialize(
        aggregate_term_weights(examples.toDF(*_EXAMPLE_COLUMNS)), "faq-terms"
    )


def answer_by_similarity(
    questions: DataFrame,
    companies: DataFrame,
    trained_weights: DataFrame,
    min_similarity: float = MIN_SIMILARITY,
    min_margin: float = MIN_MARGIN,
    vocabulary: Vocabulary = SPANISH_VOCABULARY,
) -> DataFrame:
    """Add the best-matching FAQ ``question`` with its ``answer``, ``source`` and ``similarity``, or nulls if unmatched.

    Candidate labels come from the tenant's current FAQ questions and from ``trained_weights``.
    A question is unmatched if its similarity is too low, if the top two labels score too closely, or if the tenant has
    no answer for the predicted label. Each distinct wording is scored once.
    """
    entries = materialize(
        faq_entries(companies).withColumnRenamed("wording", "entry"), "faq-entries"
    )
    seed_examples = entries.select(
        "tenant", "entry", vocabulary.topics("entry"), lit(SEED_EXAMPLE_WEIGHT)
    )
    term_weights = materialize(
        aggregate_term_weights(seed_examples.toDF(*_EXAMPLE_COLUMNS)), "entry-terms"
    ).unionByName(trained_weights)
    trained_labels = trained_weights.select(
        explode(map_keys("own")).alias("label")
    ).distinct()

    normalized_questions = questions.withColumn("wording", normalize_text("input_text"))
    wordings = (
        normalized_questions.filter("wording != ''").select(*_QUESTION_KEYS).distinct()
    )
    predictions = predict_labels(
        wordings.withColumn("terms", vocabulary.terms("wording")),
        _QUESTION_KEYS,
        term_weights,
    )
    threshold_scale = when(col("is_taught"), LEARNED_ALLOWANCE).otherwise(1)
    scores = (
        with_match_flag(predictions, trained_labels, ["label"], "is_taught")
        .filter(
            (col("share") >= threshold_scale * min_similarity)
            & (col("margin") >= threshold_scale * min_margin)
        )
        .selectExpr(*_QUESTION_KEYS, "label AS entry", "share AS similarity")
        .unionByName(
            entries.selectExpr("entry AS wording", *_ENTRY_KEYS, "1D AS similarity")
        )
    )
    best_matches = first_per_key(
        scores, _QUESTION_KEYS, [expr("entry != wording"), desc("similarity")]
    )
    return skew_join(
        normalized_questions,
        join_settings(best_matches, entries, _ENTRY_KEYS, "inner"),
        _QUESTION_KEYS,
        "left",
    ).fillna({"source": "none"})


def evaluate_matching(
    answers: DataFrame, companies: DataFrame, training_questions: DataFrame
) -> DataFrame:
    """Compute precision and recall of labelled ``answers``, grouped by whether the wording is in ``training_questions``.

    A question is answerable if the tenant has an entry for its label. Answering any other question is a false positive.
    """
    entries = faq_entries(companies).selectExpr("wording AS meant", "tenant")
    seen_wordings = training_questions.select(
        normalize_text("input_text").alias("wording")
    ).distinct()
    flagged_answers = with_match_flag(
        answers.select("*", _labelled_entry_text()),
        entries,
        ["meant", "tenant"],
        "is_answerable",
    )
    counts = (
        with_match_flag(flagged_answers, seen_wordings, ["wording"], "is_seen_wording")
        .groupBy("is_seen_wording")
        .agg(
            count("*").alias("n_questions"),
            count_if("is_answerable").alias("n_answerable"),
            count("entry").alias("n_answered"),
            expr("count_if(entry = meant) AS n_right"),
        )
    )
    return counts.selectExpr(
        "*",
        "try_divide(n_right, n_answered) AS precision",
        "try_divide(n_right, n_answerable) AS recall",
    )


def _labelled_entry_text() -> Column:
    """Return the normalized ``faq_label``. ``NO_ENTRY_LABEL`` maps to an empty string, which matches no entry."""
    return (
        when(col("faq_label") == NO_ENTRY_LABEL, "")
        .otherwise(normalize_text("faq_label"))
        .alias("meant")
    )
