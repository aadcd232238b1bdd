"""Detect credentials in text, using a random forest to filter out false positives.

A high-recall regex extracts candidates. Features cover each candidate's length, character
transitions, dictionary word coverage, document path and surrounding context. The forest is
trained on labelled findings and compiled into a single SQL expression, so a scan uses only
built-in functions and needs no shuffle.
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    expr,
    greatest,
    lit,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from threadflow.workspace import stage

REDACTED = "[SECRET]"
CONTEXT_CHARACTERS = 48

_QUOTE = "[\"'`]"
_ASSIGNMENT_PREFIX = r"[:=][ \t]{0,4}+"
_SECRET_WORD = "(?i:key|token|secret|passw(?:or)?d|pwd|credential|auth|bearer)"
# The search for an END line stops at the next BEGIN line, so unclosed blocks take linear time.
_KEY_BLOCK = (
    r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY[A-Z ]{0,6}-----"
    r"(?:(?:[^-]++|-(?!----(?:BEGIN|END) ))*+-----END [A-Z ]{1,40}-----"
    r"|(?:\r?\n[\w-]++: [^\r\n]*+)*+[\w+/=\r\n]*+)"
)
_SECRET_ASSIGNMENT = rf"{_SECRET_WORD}[sS]?{_QUOTE}?[ \t]{{0,4}}[:=]{{1,2}}"
_NO_BLOCK = f"(?!{_QUOTE}?-----BEGIN)"
_NO_URL = rf"(?!{_QUOTE}?[\w+]{{1,20}}://)"
# An equals sign after a secret-like name is an assignment; elsewhere it may be Base64 padding.
_PADDING = rf"(?:(?<!{_SECRET_WORD}[sS]?)={{1,2}})?"
_TO_CLOSING_QUOTE = "|".join(rf"{q}(?:[^{q}\\\r\n]++|\\.)++(?={q})" for q in "\"'`")
_URL_PARAMETER = r"(?<=[?&][\w.-]{1,64}=)(?:[^\s\"'`&]++|&(?![\w.;%\[\]-]++=))++"
# Match up to whitespace, an opening or closing quote, or the next secret-like assignment.
_WHOLE_RUN = (
    rf"(?![:=]|>[\s\"'`]){_QUOTE}?+(?:[^\s\"'`,;&]++|[,;&](?![\w.-]*?{_SECRET_ASSIGNMENT})"
    rf"|(?<![\s\"'`,:=(\[{{]){_QUOTE}(?=[^\s\"'`,;:)\]}}>]))++"
)
_NAMED_VALUE = (
    rf"[:=](?<={_SECRET_ASSIGNMENT})[ \t]{{0,4}}+{_NO_BLOCK}{_NO_URL}"
    f"(?:{_TO_CLOSING_QUOTE}|{_URL_PARAMETER}|{_WHOLE_RUN})"
)
_QUOTED_VALUE = rf"{_NO_URL}{_QUOTE}[^\s\"'`]{{8,}}+"
_BARE_VALUE = rf"(?!//)[^\s\"'`,;:=&?@()\[\]]{{8,}}+{_PADDING}"
# At least 20 characters, with a digit or a case change, plus up to two dot-separated segments.
_TOKEN = (
    r"(?<![\w+/-])(?=[\w+/-]{20})(?=[\w+/-]*?(?:\d|[a-z][A-Z])|AKIA)"
    rf"[\w+/-]++(?:\.[\w-]{{10,}}+){{0,2}}{_PADDING}"
)
CANDIDATE = f"{_KEY_BLOCK}|{_NAMED_VALUE}|{_ASSIGNMENT_PREFIX}{_NO_BLOCK}(?:{_QUOTED_VALUE}|{_BARE_VALUE})|{_TOKEN}"

# Words that are common in prose, code and placeholders but rare in random strings.
DICTIONARY = tuple("""
    access account admin and api app array auth backup base build cache change check class client
    code com config content count create data date debug default demo dev dummy enter env environ
    error event example fake false field file for form get handler here host http image index info
    input insert internal item key list load local log login main manager message model name net
    network new node none not null number object option org page pass password path placeholder
    please port post private project public read redacted replace request required response result
    root sample secret server service session set settings size source state storage string system
    table test text the this time title todo token true type undefined update url user value
    version view web window with word work write your
    """.split())

_NAME_END = r"s?\W{0,8}(?:is\W{1,3})?$"
_SECRET_NAME = f"{_SECRET_WORD}{_NAME_END}"
_NON_SECRET_NAME = (
    r"(?:sha\d*|md5|hash|checksum|digest|commit|revision|etag|uuid|fingerprint|integrity|base64"
    rf"|(?<![a-z])id){_NAME_END}"
)
_KEY_PREFIX = (
    r"^(?:gh[pousr]_|xox[abpr]-|sk[-_]|AIza|glpat-|npm_|hf_|AKIA|eyJ|-----BEGIN)"
)
_SAMPLE = r"example|sample|dummy|fake|test|fixture|readme|docs?/"


def extract_features(finding: Column, dictionary: Sequence[str]) -> Column:
    """Build a feature array from a struct of ``value``, ``before``, ``after`` and ``path``."""
    value, before, after, path = (
        coalesce(finding[name], lit(""))
        for name in ("value", "before", "after", "path")
    )
    length = greatest(F.length(value), lit(1))
    word_pattern = "|".join(
        re.escape(word) for word in sorted(dictionary, key=len, reverse=True)
    )

    def match_rate(pattern: str) -> Column:
        return regexp_count(value, lit(pattern)) / length

    features = [
        length,
        match_rate(r"[a-z]+|[A-Z][a-z]+|[A-Z]+|\d+|[^A-Za-z\d]+"),
        match_rate(r"\d(?=[A-Za-z])|[A-Za-z](?=\d)"),
        match_rate(r"(?i)[b-df-hj-np-tv-z](?=[b-df-hj-np-tv-z]{2})"),
        match_rate(r"(.)(?=\1)"),
        match_rate(r"\d"),
        match_rate(r"[^A-Za-z\d]"),
        1 - F.length(regexp_replace(value, f"(?i){word_pattern}", "")) / length,
        value.rlike(_KEY_PREFIX),
        path.rlike(f"(?i){_SAMPLE}"),
        path.rlike(r"(?i)\.env|config|settings|deploy|credential|secret"),
        before.rlike(f"(?i){_SECRET_NAME}"),
        before.rlike(f"(?i){_NON_SECRET_NAME}"),
        before.rlike(r"://[^\s/:]*:$") & after.startswith("@"),
        concat(before, after).rlike(f"(?i){_SAMPLE}"),
    ]
    return array(*(feature.cast("double") for feature in features))


@dataclass(frozen=True)
class SecretForest:
    """A forest compiled to SQL that maps ``features`` to the fraction of trees voting secret."""

    votes: str
    dictionary: tuple[str, ...]


def _parse_tree_to_sql(lines: Iterator[str]) -> str:
    """Parse the next subtree of a forest's debug string into nested SQL conditionals."""
    line = next(lines)
    if leaf := re.fullmatch(r"Predict: (\d)\.0", line):
        return leaf[1]
    feature, threshold = re.fullmatch(r"If \(feature (\d+) <= (\S+)\)", line).groups()
    left_sql = _parse_tree_to_sql(lines)
    _ = next(lines)
    right_sql = _parse_tree_to_sql(lines)
    return f"if(features[{feature}] <= {float(threshold)!r}D, {left_sql}, {right_sql})"


def train_secret_forest(
    findings: DataFrame,
    num_trees: int = 25,
    max_depth: int = 8,
    max_findings: int = 100_000,
    dictionary: Sequence[str] = DICTIONARY,
) -> SecretForest:
    """Train a random forest on up to ``max_findings`` distinct labelled findings.

    ``findings`` needs ``value``, ``before``, ``after``, ``path`` and the boolean ``is_secret``.
    Null strings are treated as empty and rows with null labels are dropped. If no labelled rows
    remain, the model classifies every candidate as a secret.
    """
    labelled_df = findings.select(
        "value", "before", "after", "path", "is_secret"
    ).distinct()
    labelled_df = labelled_df.filter(col("is_secret").isNotNull())
    # Materialize the sample because training reads its input several times.
    labelled_df = stage(
        labelled_df.orderBy(xxhash64(*labelled_df.columns)).limit(max_findings)
    )
    if labelled_df.isEmpty():
        return SecretForest("1D", tuple(dictionary))
    training_df = labelled_df.select(
        array_to_vector(
            extract_features(struct(*labelled_df.columns), dictionary)
        ).alias("features"),
        col("is_secret").cast("boolean").cast("double").alias("label"),
    )
    forest = RandomForestClassifier(
        numTrees=num_trees,
        maxDepth=max_depth,
        featureSubsetStrategy="0.5",
        minInstancesPerNode=2,
        seed=0,
    ).fit(training_df)
    lines = iter([line.strip() for line in forest.toDebugString.splitlines()])
    tree_exprs = [
        _parse_tree_to_sql(lines) for line in lines if line.startswith("Tree ")
    ]
    return SecretForest(
        f"({' + '.join(tree_exprs)}) / {len(tree_exprs)}D", tuple(dictionary)
    )


def _build_prefix_sum_sql(array_sql: str) -> str:
    """Build SQL for an array's prefix sums, using recursive doubling to scale to many candidates."""
    steps_sql = f"sequence(0, int(log2(size({array_sql}) + 1)))"
    merge_sql = "transform(sums, (sum, i) -> sum + coalesce(get(sums, i - shiftleft(1, step)), 0))"
    return f"aggregate({steps_sql}, {array_sql}, (sums, step) -> {merge_sql})"


def _scan(
    docs: DataFrame, forest: SecretForest, path_col: str | None, threshold: float
) -> DataFrame:
    """Return each input row as a ``row`` struct, with its ``findings`` and ``redacted`` text."""
    text = col("text").cast("string")
    context_chars = CONTEXT_CHARACTERS
    matches = regexp_extract_all(coalesce(text, lit("")), lit(CANDIDATE), 0)
    doc_path = col(path_col).cast("string") if path_col in docs.columns else lit("")
    matches_df = docs.select(
        struct("*").alias("row"),
        text.alias("text"),
        doc_path.alias("path"),
        matches.alias("hits"),
    )
    # The text alternates between gaps and matches. Strip any assignment prefix to get each value.
    values = transform(
        "hits",
        lambda match: regexp_replace(match, f"^{_ASSIGNMENT_PREFIX}{_QUOTE}?", ""),
    )
    gaps = when(size("hits") > 0, split("text", CANDIDATE)).otherwise(array("text"))
    prefixes_sql = (
        "zip_with(hits, values, (hit, value) -> left(hit, length(hit) - length(value)))"
    )
    # Include the previous match in the context, since it may be the name this value is assigned to.
    before_sql = "concat_ws('', get(openings, i - 1), get(values, i - 1), openings[i])"
    candidate_sql = (
        f"named_struct('value', value, 'before', right({before_sql}, {context_chars}), "
        f"'after', left(gaps[i + 1], {context_chars}), 'path', path)"
    )
    features = transform(
        expr(f"transform(values, (value, i) -> {candidate_sql})"),
        lambda finding: extract_features(finding, forest.dictionary),
    )
    is_secret_sql = f"chances[i] >= {float(threshold)!r}D"
    finding_sql = (
        "named_struct('start', ends[i] - length(value), 'end', ends[i], "
        f"'probability', chances[i], 'is_secret', {is_secret_sql})"
    )
    redacted_parts_sql = f"transform(values, (value, i) -> openings[i] || if({is_secret_sql}, '{REDACTED}', value))"
    return (
        matches_df.withColumns({"values": values, "gaps": gaps})
        .withColumn(
            "openings", expr(f"transform({prefixes_sql}, (lead, i) -> gaps[i] || lead)")
        )
        .withColumn(
            "sizes", expr("zip_with(openings, values, (a, b) -> length(a) + length(b))")
        )
        .withColumn("described", features)
        # A generator is evaluated once per row; a column could be inlined into the loops below.
        .selectExpr(
            "row",
            f"""inline(array(named_struct(
                'values', values, 'openings', openings, 'closing', element_at(gaps, -1),
                'ends', {_build_prefix_sum_sql("sizes")},
                'chances', transform(described, features -> {forest.votes}))))""",
        )
        .selectExpr(
            "row",
            f"transform(values, (value, i) -> {finding_sql}) AS findings",
            f"array_join({redacted_parts_sql}, '') || closing AS redacted",
        )
    )


def scan_secrets(
    docs: DataFrame,
    forest: SecretForest,
    path_col: str | None = "source",
    threshold: float = 0.5,
) -> DataFrame:
    """Scan each document for secrets.

    Returns ``doc_id``, ``n_candidates``, ``n_secrets``, ``findings`` and the redacted ``text``.
    ``path_col`` names an optional column holding the document's source path. Each finding spans
    the zero-based character range [``start``, ``end``). ``is_secret`` is true if ``probability``,
    the fraction of trees voting secret, is at least ``threshold``.

    Null text stays null and, like empty text, has no findings. A null path is treated as empty.
    Each input row produces one output row, even with a null or duplicate id. Empty input returns
    an empty DataFrame.
    """
    return _scan(docs, forest, path_col, threshold).selectExpr(
        "bigint(row.doc_id) AS doc_id",
        "size(findings) AS n_candidates",
        "size(filter(findings, finding -> finding.is_secret)) AS n_secrets",
        "findings",
        "redacted AS text",
    )


def redact_secrets(
    docs: DataFrame,
    forest: SecretForest,
    path_col: str | None = "source",
    threshold: float = 0.5,
) -> DataFrame:
    """Redact the secrets that ``scan_secrets`` finds in ``text``, keeping all rows and columns."""
    redacted_row = col("row").withField("text", col("redacted")).alias("row")
    return _scan(docs, forest, path_col, threshold).select(redacted_row).select("row.*")
