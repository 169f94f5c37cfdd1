"""String normalization, display names and surrogate keys."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    btrim,
    col,
    concat,
    conv,
    lit,
    lower,
    md5,
    regexp_extract_all,
    regexp_like,
    replace,
    substr,
    substring,
    transform,
    upper,
    when,
)

# Code points with the Unicode White_Space property. Spark's built-in trim only removes ASCII spaces.
WHITE_SPACE = "\t\n\v\f\r \x85\xa0" + "".join(
    map(chr, (0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000))
)

# Words are delimited by whitespace and any ASCII punctuation except the apostrophe, backtick and equals sign.
_WORD_PATTERN = r"(?s)(?=.)[[^\p{IsWhite_Space}\p{Punct}]'`=]*+.?"
_LOWERCASE_WORD_PATTERN = r"^[a-z]*+\z"

_MAX_BIGINT = 2**63 - 1


def trim_whitespace(text: Column | str) -> Column:
    return btrim(text, lit(WHITE_SPACE))


def normalize_lower(name: str, *known_values: str) -> Column:
    """Trim and lowercase a column. As a fast path, skip `known_values`, which must already be normalized."""
    return _normalize_unless_known(name, known_values, lower(trim_whitespace(name)))


def normalize_upper(name: str, *known_values: str) -> Column:
    """Trim and uppercase a column. As a fast path, skip `known_values`, which must already be normalized."""
    return _normalize_unless_known(name, known_values, upper(trim_whitespace(name)))


def spaced(key: Column | str) -> Column:
    """Format a partner key for display by replacing underscores with spaces."""
    return replace(key, lit("_"), lit(" "))


def title_case(text: Column | str) -> Column:
    """Uppercase the first character of each word. Unlike `initcap`, this also treats punctuation as a delimiter."""
    capitalized = array_join(
        transform(regexp_extract_all(text, lit(_WORD_PATTERN), 0), _capitalize), ""
    )
    return when(
        regexp_like(text, lit(_LOWERCASE_WORD_PATTERN)), _capitalize(text)
    ).otherwise(capitalized)


def surrogate_key(key: Column | str) -> Column:
    """Hash a business key to a deterministic, non-negative surrogate key. Return null for a null key.

    Using 63 bits of the MD5 hash means fact tables get their ids without a join, ids are stable across reloads, and
    any SQL engine can reproduce them.
    """
    return (
        conv(substring(md5(key), 1, 16), 16, -10)
        .cast("bigint")
        .bitwiseAND(lit(_MAX_BIGINT))
    )


def _capitalize(word: Column | str) -> Column:
    return concat(upper(substring(word, 1, 1)), substr(word, lit(2)))


def _normalize_unless_known(
    name: str, known_values: tuple[str, ...], normalized: Column
) -> Column:
    return (
        when(col(name).isin(*known_values), col(name)).otherwise(normalized)
        if known_values
        else normalized
    )
