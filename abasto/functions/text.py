"""Normalisation, tokenisation and phonetic encoding of Spanish text."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    greatest,
    length,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_replace,
    sort_array,
    soundex,
    split,
    struct,
    transform,
    translate,
    trim,
    when,
)

# Spanish accented letters and their ASCII equivalents.
ACCENTED = "áéíóúüñ"
UNACCENTED = "aeiouun"

SOUND_CODE_LENGTH = 4


def non_empty(text: Column | str) -> Column:
    """Replace empty strings with null."""
    return nullif(text, lit(""))


def strip_accents(lower_text: Column | str) -> Column:
    return translate(lower_text, ACCENTED, UNACCENTED)


def clean_text(text: Column | str) -> Column:
    """Lowercase, collapse non-alphanumeric characters to single spaces and trim. Spanish accents are preserved."""
    return trim(regexp_replace(lower(text), f"[^a-z0-9{ACCENTED}]+", " "))


def normalize_text(text: Column | str) -> Column:
    """Normalise case, accents, punctuation and whitespace for matching."""
    return strip_accents(clean_text(text))


def tokenize_query(query: Column | str) -> Column:
    """Split a query into words of at least three characters and singularise them.

    For example, ``corazones`` becomes ``corazon`` and ``gomitas`` becomes ``gomita``.
    """

    def singularize(word: Column) -> Column:
        n = length(word)
        suffix_len = (
            when((n >= 5) & word.endswith("es"), 2)
            .when((n >= 4) & word.endswith("s"), 1)
            .otherwise(0)
        )
        return F.left(word, n - suffix_len)

    return transform(
        F.filter(split(query, " "), lambda word: length(word) >= 3), singularize
    )


def sound_code(lower_text: Column | str) -> Column:
    """Return the Soundex code of the leading letters, or null if the text does not start with a letter."""
    return non_empty(soundex(regexp_extract(strip_accents(lower_text), "^[a-z]*", 0)))


def phonetic_similarity(left: Column, right: Column) -> Column:
    """Count the matching positions (0 to 4) of two Soundex codes. Return 0 if either is null."""
    matches = [
        (left.substr(i, 1) == right.substr(i, 1)).cast("int")
        for i in range(1, SOUND_CODE_LENGTH + 1)
    ]
    return coalesce(sum(matches), lit(0))


def page_number(text: Column | str) -> Column:
    """Parse a page number, defaulting to 1 unless the input is a positive integer of up to nine digits."""
    digits = regexp_extract(trim(text), r"\A[0-9]{1,9}\z", 0)
    return greatest(digits.try_cast("int"), lit(1))


def collect_sorted(sort_key: Column | str, value: Column | str) -> Column:
    """Collect values into an array ordered by ``sort_key``. Intended for small groups, such as a page or a document."""
    sort_key, value = (col(c) if isinstance(c, str) else c for c in (sort_key, value))
    return sort_array(
        collect_list(struct(sort_key.alias("place"), value.alias("value")))
    )["value"]
