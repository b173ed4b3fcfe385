"""Word tokenization expressions."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    concat,
    concat_ws,
    lit,
    lower,
    regexp_extract_all,
    replace,
    split,
)

# The only word delimiters besides the space. Tabs and non-breaking spaces do not split words.
_LINE_BREAKS = ("\r", "\n")

# At most one of each is stripped from a word's end, in this order: 'w.,' -> 'w', 'w,.' -> 'w,'.
_TRAILING_PUNCTUATION = (",", ".")

# Code point ranges for Thai and Lao, Burmese, Khmer, kana, and Chinese characters.
_UNSPACED_SCRIPTS = r"\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u3040-\u30FF\u3400-\u9FFF"

# ASCII letters are matched first purely for speed: Unicode category lookups are much slower.
_TERM = rf"(?:[a-z]++|[\p{{L}}\p{{M}}&&[^{_UNSPACED_SCRIPTS}]])++|[{_UNSPACED_SCRIPTS}]{{1,2}}"


def words(text: Column) -> Column:
    """Split text into lowercase words, preserving order. Null input returns null."""
    return case_sensitive_words(lower(text))


def case_sensitive_words(text: Column) -> Column:
    """Like ``words``, but preserve case.

    The text is first normalised so that every word is followed by a space. Trailing punctuation
    then always precedes a space, so a few literal replacements avoid a regex match per word.
    """
    space = lit(" ")
    text = concat(text, space)
    for delimiter in (*_LINE_BREAKS, *(f"{char} " for char in _TRAILING_PUNCTUATION)):
        text = replace(text, lit(delimiter), space)
    return array_remove(split(text, " "), "")


def tokenize_post() -> Column:
    """Tokenize a post's title and content into terms for model features.

    A term is a lowercase run of letters, so punctuation and numbers are dropped. Scripts written
    without spaces are split into two-character chunks. Null values are treated as empty.
    """
    return regexp_extract_all(lower(concat_ws(" ", "title", "content")), lit(_TERM), 0)
