"""Short-text classification by weighted term voting, with support for rejecting out-of-domain input.

Each unigram and bigram votes for the labels of the training examples that contain it. Terms that occur with many
labels, such as greetings, get almost no weight. Out-of-vocabulary words lower the vote share of every label, which lets
callers abstain. Training is a single counting pass, and the model is a table that is joined to the input's terms.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    array_prepend,
    array_remove,
    array_union,
    coalesce,
    concat_ws,
    explode,
    explode_outer,
    expr,
    lit,
    regexp_replace,
    split,
    str_to_map,
    transform,
    zip_with,
)

from abasto.operators.joins import skew_join

# Spanish stop words, which carry no topic information on their own.
STOP_WORDS = """
    a al algo algun alguna buenas buenos como con cual cuales cuando cuanta cuanto de debo del donde el en es esa ese
    esta estan este favor gracias hacen hacer hago hay hola la las le les lo los me mi mis no nos o para podria por
    porfa puede pueden puedo que quiero quisiera se si son soy su sus te tengo tiene tienen tienes tu tus un una uno
    usted ustedes y ya yo
"""

# Common trade synonyms, one group per line. They help with cold start, before labelled examples are available.
SYNONYMS = """
    pedido orden ordenes encargo
    cancelar anular
    devolver devuelvo devuelven devolucion devoluciones
    entregar despachar repartir llegar
    horario hora abrir cierran
    vendedor asesor preventista
"""

# Suffixes removed by stemming: infinitive, plural verb, plural and gender endings.
_SUFFIX_PATTERN = "(?<=.{3})(?:[aei]r|[ae]n|[aeo]s|[aeos])$"
_UNKNOWN_WORD_WEIGHT = 0.7
# A seed example (correct by definition, such as an FAQ's own question) counts as this many labelled examples.
SEED_EXAMPLE_WEIGHT = 5


@dataclass(frozen=True)
class Vocabulary:
    """Extracts terms from lowercase, unaccented text. A synonym matches any inflection with exactly the same stem."""

    stop_words: Sequence[str] = tuple(STOP_WORDS.split())
    synonyms: Sequence[Sequence[str]] = tuple(
        tuple(line.split()) for line in SYNONYMS.strip().splitlines()
    )

    def topics(self, text: Column | str) -> Column:
        """Return the distinct word stems, excluding stop words."""
        words = F.filter(
            split(text, " "), lambda word: ~word.isin("", *self.stop_words)
        )
        return array_distinct(transform(words, self._stem))

    def terms(self, text: Column | str) -> Column:
        """Return the topic stems and all bigrams. Start and end tokens distinguish standalone words."""
        stems = transform(array_remove(split(text, " "), ""), self._stem)
        pairs = zip_with(
            array_prepend(stems, "^"),
            array_append(stems, "$"),
            lambda a, b: concat_ws(" ", a, b),
        )
        return array_union(self.topics(text), pairs)

    def _stem(self, word: Column) -> Column:
        stem = regexp_replace(regexp_replace(word, "[0-9]+", "0"), _SUFFIX_PATTERN, "")
        synonym_map = {
            re.sub(_SUFFIX_PATTERN, "", synonym): group[0]
            for group in self.synonyms
            for synonym in group
        }
        return coalesce(
            str_to_map(lit(",".join(map(":".join, synonym_map.items()))))[stem], stem
        )


SPANISH_VOCABULARY = Vocabulary()


def aggregate_term_weights(examples: DataFrame) -> DataFrame:
    """Build the model table: for each ``term`` and ``tenant``, a map from label to total example weight.

    ``examples`` must have ``terms``, ``label``, ``weight`` and ``tenant`` columns. Examples with a null ``tenant``
    apply to all tenants.
    """
    return (
        examples.select("tenant", "label", "weight", explode("terms").alias("term"))
        .groupBy("term", "tenant", "label")
        .agg(F.sum("weight").alias("n"))
        .groupBy("term", "tenant")
        .agg(expr("map_from_entries(collect_list(struct(label, n))) AS own"))
    )


def predict_labels(
    texts: DataFrame, keys: Sequence[str], term_weights: DataFrame
) -> DataFrame:
    """Return the top ``label`` for each text, with its vote ``share`` and its ``margin`` over the runner-up.

    ``texts`` must have a ``terms`` column and be unique on ``keys``, which must include ``tenant``. Texts with no known
    terms are dropped.
    """
    shared_weights = term_weights.filter("tenant IS NULL").selectExpr(
        "term", "own AS shared"
    )
    terms = texts.select(*keys, explode_outer("terms").alias("term"))
    weight_sql = f"""IF(n = 0, IF(contains(term, ' '), 0, {_UNKNOWN_WORD_WEIGHT}),
                    pow(aggregate(map_values(tally), 0D, (purity, k) -> purity + pow(k / n, 2)), 2) * n / (n + 1))"""
    merged_counts_sql = "map_zip_with(nvl(shared, map()), nvl(own, map()), (label, a, b) -> nvl(a, 0) + nvl(b, 0))"
    votes = (
        skew_join(
            skew_join(terms, shared_weights, ["term"], "left"),
            term_weights,
            ["term", "tenant"],
            "left",
        )
        .withColumn("tally", expr(merged_counts_sql))
        .withColumn(
            "n", expr("aggregate(map_values(tally), 0D, (total, k) -> total + k)")
        )
        .withColumn("weight", expr(weight_sql))
        .select("*", explode_outer("tally").alias("label", "k"))
        .groupBy(*keys, "label")
        .agg(expr("round(sum(weight * nvl(try_divide(k, n), 1)), 9) AS votes"))
    )
    ranked_labels = expr(
        "sort_array(collect_list(nvl2(label, struct(votes, label), NULL)), false) AS ranked"
    )
    return (
        votes.groupBy(*keys)
        .agg(F.sum("votes").alias("total"), ranked_labels)
        .filter("size(ranked) > 0")
        .selectExpr(
            *keys,
            "ranked[0].label AS label",
            "round(ranked[0].votes / total, 4) AS share",
            "round((ranked[0].votes - nvl(get(ranked, 1).votes, 0)) / total, 4) AS margin",
        )
    )
