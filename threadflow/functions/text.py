"""Text helpers for link handling, tokenization and stop words."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    explode,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    rtrim,
    sha2,
    transform,
    unhex,
)

LINK_PATTERN = r"http\S+"
# Pattern used to build legacy silver tables. It is double-escaped, so it matches no real link.
LEGACY_LINK_PATTERN = r"http\\S+"

ASCII_WORD_PATTERN = r"\w+"
UNICODE_WORD_PATTERN = r"[\p{L}\p{M}\p{N}_]+"

# Link fragments and filler words that the gold layer removes in addition to standard stop words.
EXTRA_STOP_WORDS = tuple(
    "https co get like just people know time think see good make want need way even really".split()
)


def load_default_stop_words(
    language: str = "english", extra_words: Iterable[str] = EXTRA_STOP_WORDS
) -> set[str]:
    """Return Spark's stop words for a language plus ``extra_words``. Requires an active session."""
    from pyspark.ml.feature import StopWordsRemover

    return {
        word.lower()
        for word in [*StopWordsRemover.loadDefaultStopWords(language), *extra_words]
    }


def strip_links(text: Column | str, pattern: str = LINK_PATTERN) -> Column:
    """Remove links from text, preserving the surrounding whitespace."""
    return regexp_replace(text, pattern, "")


def tokenize(text: Column | str, pattern: str = ASCII_WORD_PATTERN) -> Column:
    """Split text into lowercase tokens, preserving order and duplicates; null for null text."""
    return regexp_extract_all(lower(text), lit(pattern), 0)


def explode_tokens(tokens_col: str) -> Column:
    """Explode an array column into one row per element.

    Without the coalesce, Spark would infer a non-empty filter that repeats the tokenization.
    """
    return explode(coalesce(tokens_col, array()))


def link_hosts(text: Column | str) -> Column:
    """Extract the host of each URL that ``strip_links`` removes, lowercased and without www."""

    def extract_host(link: Column) -> Column:
        host = lower(regexp_extract(link, r"^https?://([A-Za-z0-9.-]*)", 1))
        return rtrim(regexp_replace(host, r"^www\.", ""), lit("."))

    return array_remove(
        transform(regexp_extract_all(text, lit(LINK_PATTERN), 0), extract_host), ""
    )


def digest(text: Column | str) -> Column:
    """Return a 32-byte SHA-256 hash, for comparing long texts without shuffling them."""
    return unhex(sha2(text, 256))
