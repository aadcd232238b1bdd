"""Word list lookups on token arrays that keep each text in a single row."""

from collections import defaultdict
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, zip_with

from threadflow.functions.text import digest
from threadflow.operators.joins import skew_join

MAX_INLINE_WORDS = 20_000
# An unescaped dollar sign could trigger Spark SQL variable substitution.
_SQL_ESCAPES = str.maketrans({"\\": r"\\", "'": r"\'", "$": r"\u0024"})


def _to_sql_literals(words: Iterable[str]) -> str:
    return ", ".join(f"'{word.translate(_SQL_ESCAPES)}'" for word in sorted(words))


class InlineWords:
    """A short word list, inlined in the query plan as hash sets."""

    def __init__(self, words: Mapping[str, int] | Iterable[str]):
        self._values = (
            dict(words) if isinstance(words, Mapping) else dict.fromkeys(words, 1)
        )

    def lookup(self, df: DataFrame, tokens_sql: str) -> tuple[DataFrame, str]:
        """Return ``df`` and SQL mapping the variable ``token`` to its value (null if unlisted)."""
        if not self._values:
            return df, "CAST(NULL AS INT)"
        words_by_value = defaultdict(list)
        for word, value in self._values.items():
            words_by_value[value].append(word)
        cases = " ".join(
            f"WHEN token IN ({_to_sql_literals(words)}) THEN {value:d}"
            for value, words in words_by_value.items()
        )
        if len(words_by_value) == 1:
            return df, f"CASE {cases} END"
        return (
            df,
            f"CASE WHEN token IN ({_to_sql_literals(self._values)}) THEN CASE {cases} END END",
        )


class JoinedWords:
    """A word list of any size. A join attaches to each row the entries matching its tokens."""

    def __init__(self, entries: DataFrame):
        self._entries = entries

    def lookup(self, df: DataFrame, tokens_sql: str) -> tuple[DataFrame, str]:
        """Return ``df`` with helper columns and SQL mapping the variable ``token`` to its value."""
        keyed_df = df.withColumn(
            "_text", digest(expr(f"array_join({tokens_sql}, ' ')"))
        )
        matches = (
            keyed_df.selectExpr(
                "_text", f"explode(array_distinct({tokens_sql})) AS word"
            )
            .join(self._entries, "word")
            .groupBy("_text")
            .agg(expr("map_from_entries(collect_set(struct(word, value))) AS _found"))
        )
        return (
            skew_join(keyed_df, matches, ["_text"], "left"),
            "try_element_at(_found, token)",
        )


WordList = InlineWords | JoinedWords


def word_list(
    df: DataFrame, value_sql: str = "1", max_inline: int = MAX_INLINE_WORDS
) -> WordList:
    """Build a word list mapping the ``word`` column to integer ``value_sql``, inlined if short."""
    entries = df.selectExpr("word", f"{value_sql} AS value")
    head = entries.take(max_inline + 1)
    return InlineWords(dict(head)) if len(head) <= max_inline else JoinedWords(entries)


def _rewrite_tokens(
    df: DataFrame, tokens_col: str, words: WordList, template: str
) -> DataFrame:
    prepared_df, value_sql = words.lookup(df, tokens_col)
    rewritten_tokens = expr(template.format(tokens=tokens_col, value=value_sql))
    return prepared_df.withColumn(tokens_col, rewritten_tokens).select(*df.columns)


def remove_words(df: DataFrame, tokens_col: str, words: WordList) -> DataFrame:
    """Remove the listed words from the array ``tokens_col``, preserving order and duplicates."""
    return _rewrite_tokens(
        df, tokens_col, words, "filter({tokens}, token -> isnull({value}))"
    )


def keep_words(df: DataFrame, tokens_col: str, words: WordList) -> DataFrame:
    """Keep only the listed words in the array ``tokens_col``."""
    return _rewrite_tokens(
        df, tokens_col, words, "filter({tokens}, token -> isnotnull({value}))"
    )


def mask_words(df: DataFrame, tokens_col: str, words: WordList) -> DataFrame:
    """Replace the listed words with nulls, preserving the positions of the other tokens."""
    return _rewrite_tokens(
        df,
        tokens_col,
        words,
        "transform({tokens}, token -> nvl2({value}, NULL, token))",
    )


def remove_nested_words(df: DataFrame, array_col: str, words: WordList) -> DataFrame:
    """Remove the listed words from the ``tokens`` field of every struct in ``array_col``."""
    prepared_df, value_sql = words.lookup(
        df, f"flatten(array_compact({array_col}.tokens))"
    )
    filtered_tokens = expr(
        f"transform({array_col}.tokens, tokens -> filter(tokens, token -> {value_sql} IS NULL))"
    )
    updated_items = zip_with(
        array_col,
        filtered_tokens,
        lambda item, tokens: item.withField("tokens", tokens),
    )
    return prepared_df.withColumn(array_col, updated_items).select(*df.columns)
