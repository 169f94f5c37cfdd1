"""Column expressions for tokenization, literals and deterministic sampling. Null text is treated as having no words."""

import json
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    coalesce,
    concat,
    from_json,
    length,
    lit,
    lower,
    octet_length,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    shiftrightunsigned,
    sort_array,
    translate,
    when,
    xxhash64,
)

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_WORD_CHARACTERS = r"a-zA-Z0-9\x{80}-\x{10FFFF}"


def null_to_empty(text: Column | str) -> Column:
    return coalesce(text, lit(""))


def word_count(text: Column | str) -> Column:
    """Count the words delimited by ASCII whitespace."""
    return regexp_count(null_to_empty(text), lit(_WORD_PATTERN)).cast("bigint")


def extract_words(text: Column | str) -> Column:
    """Extract words without punctuation, as runs of ASCII letters, digits and non-ASCII characters."""
    return regexp_extract_all(null_to_empty(text), lit(f"[{_WORD_CHARACTERS}]+"), 0)


def strip_punctuation(text: Column) -> Column:
    """Return the words matched by `extract_words` as one string, with a single space before and after each."""
    return regexp_replace(
        concat(lit(" "), text, lit(" ")), f"[^{_WORD_CHARACTERS}]+", " "
    )


def ascii_lower(word: Column) -> Column:
    """Lowercase only A to Z. The much slower `translate` is used only for words with non-ASCII characters."""
    is_ascii = octet_length(word) == length(word)
    return when(is_ascii, lower(word)).otherwise(
        translate(word, ascii_uppercase, ascii_lowercase)
    )


def array_join_distinct(values: Column) -> Column:
    """Join the sorted, distinct strings of an array with commas. Return an empty string for a null array."""
    return null_to_empty(array_join(sort_array(array_distinct(values)), ","))


def collection_literal(value: object, data_type: str) -> Column:
    """Build a single literal from a large array or map, since `lit` would create one expression per element."""
    return from_json(lit(json.dumps(value)), data_type)


def hash_uniform(seed: Column | int, key: Column) -> Column:
    """Hash the seed and key to a deterministic, uniformly distributed value in [0, 1)."""
    return shiftrightunsigned(xxhash64(lit(seed), key), 11) / float(2**53)
