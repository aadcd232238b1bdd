import hashlib

import pytest
from pyspark.sql.functions import array, explode, struct

from tests.llm.corpora import make_edge_case_rows, documents, generate_text
from tests.support import assert_rows_equal, create_df, get_physical_plan
from threadflow.llm.secret_examples import generate_starter_findings
from threadflow.llm.secrets import (
    extract_features,
    redact_secrets,
    scan_secrets,
    train_secret_forest,
)

# All credentials in this file are fake test values.
HEX_TOKEN = hashlib.sha1(b"made up").hexdigest()
ALPHANUMERIC_TOKEN = "q7XzR2mK9vTbW4nLp8JdY3cFh6GsA1eU"
PRIVATE_KEY_BLOCK = f"-----BEGIN RSA PRIVATE KEY-----\n{ALPHANUMERIC_TOKEN}\n{ALPHANUMERIC_TOKEN[::-1]}\n-----END RSA PRIVATE KEY-----"
SECRET_CASES = [
    ('so token = "', HEX_TOKEN, '" then'),
    ('TOKEN = "', HEX_TOKEN.upper(), '"!! MORE'),
    ('{"api_key": "', ALPHANUMERIC_TOKEN, '"}'),
    ("export DB_PASSWORD=", "x9!Tq2#vLm4z", "\n"),
    ("文字 push with ", f"ghp_{ALPHANUMERIC_TOKEN}", " today"),
    ("Authorization: Bearer ", ALPHANUMERIC_TOKEN, ""),
    ('url = "postgres://app:', "r8Kq2ZxV7wPd", '@host/db"'),
    ("see https://example.com/a?user=me&access_token=", HEX_TOKEN, "&page=2"),
    ("key: ", PRIVATE_KEY_BLOCK, "\nand more"),
]
NON_SECRET_TEXTS = [
    f'sha1 = "{HEX_TOKEN}"',
    f"fixed in commit {HEX_TOKEN}.",
    'api_key = "your_api_key_here"',
    "password: xxxxxxxxxxxx",
    "request_id=123e4567-e89b-12d3-a456-426614174000",
    "Note: everything is fine",
    "call DefaultSessionStorageManager2 now",
    "at https://example.com/blog/2024/network-settings-update",
]


@pytest.fixture(scope="module")
def forest(spark):
    return train_secret_forest(generate_starter_findings(spark))


def test_secrets_are_located_and_redacted(spark, forest):
    docs_df = documents(spark, enumerate(map("".join, SECRET_CASES)))
    for row in scan_secrets(docs_df, forest).collect():
        prefix, secret, suffix = SECRET_CASES[row.doc_id]
        assert row.text == f"{prefix}[SECRET]{suffix}"
        spans = [
            (finding.start, finding.end)
            for finding in row.findings
            if finding.is_secret
        ]
        assert spans == [(len(prefix), len(prefix + secret))]


def test_fully_redacts_values_after_secret_keywords_and_long_key_blocks(spark, forest):
    # These passwords and keys are fake test values.
    unterminated_key = (
        "-----BEGIN PGP PRIVATE KEY BLOCK-----\nVersion: made-up 1.0\n"
        + f"\n{ALPHANUMERIC_TOKEN}" * 9000
    )
    cases = [
        ("password=", "p@ssw0rd123", ""),
        ("password=", "Tr0ub4dor&3xyz", " next"),
        ("pwd: ", "x9(Tq,2;v:L?m)4z", "\n"),
        ("pwd=", "x9T!q2v", ""),
        ('password = "', "x9Tq 2'vLm4z", '" next'),
        ('run -e "PASSWORD=', "x9@Tq2vLm4z", '" now'),
        ("Note: password=", "x9@Tq2vLm4z", ""),
        ("myDatabaseAdminPassword=", "x9@Tq2vLm4z", ""),
        ("auth=true;password=", "x9@Tq2vLm4z", ""),
        ('password := "', "x9@Tq2vLm4z", '"'),
        ("https://host/a?password=", "x9@Tq2&vLm4z", "&page=2"),
        ('{"key":1,"token":"', HEX_TOKEN, '"}'),
        ('private_key = "', PRIVATE_KEY_BLOCK, '"'),
        ("", f"{unterminated_key}\n-----END PGP PRIVATE KEY BLOCK-----", "\nand more"),
        ("", unterminated_key, ""),
    ]
    result_df = scan_secrets(documents(spark, enumerate(map("".join, cases))), forest)
    texts = [row.text[:200] for row in result_df.orderBy("doc_id").collect()]
    assert texts == [f"{prefix}[SECRET]{suffix}" for prefix, _, suffix in cases]


def test_preserves_prose_and_code_after_secret_keywords(spark, forest):
    texts = [
        "Here is the key: never give up.",
        "Her secret: butter, and lots of it.",
        'The secret: "keep it simple" always',
        "token = read_token(path)",
        "def login(password: str, key=None):",
    ]
    result_df = scan_secrets(documents(spark, enumerate(texts)), forest)
    assert_rows_equal(result_df.select("doc_id", "text"), list(enumerate(texts)))


def test_forest_filters_false_positives(spark, forest):
    result_df = scan_secrets(documents(spark, enumerate(NON_SECRET_TEXTS)), forest)
    expected = [(text, True, 0) for text in NON_SECRET_TEXTS]
    assert_rows_equal(
        result_df.selectExpr("text", "n_candidates > 0", "n_secrets"), expected
    )


def test_accuracy_on_unseen_findings(spark, forest):
    holdout_df = generate_starter_findings(spark, 8000).subtract(
        generate_starter_findings(spark)
    )
    features = extract_features(
        struct("value", "before", "after", "path"), forest.dictionary
    )
    holdout_df = holdout_df.select(
        "is_secret", explode(array(features)).alias("features")
    )
    assert (
        holdout_df.selectExpr(f"avg(int(({forest.votes} >= 0.5) = is_secret))").first()[
            0
        ]
        > 0.97
    )


def test_custom_labels_determine_predictions(spark):
    values = [hashlib.md5(bytes([i])).hexdigest() for i in range(200)]
    path_labels = [("app/.env", True), ("tests/data.py", False)]
    labeled_rows = [
        (value, "token=", None, *path_labels[n % 2]) for n, value in enumerate(values)
    ]
    labeled_rows += [(None, None, None, None, False), (HEX_TOKEN, "", "", "", None)]
    findings_df = create_df(
        spark,
        labeled_rows,
        "value string, before string, after string, path string, is_secret boolean",
    )
    docs_df = documents(
        spark,
        [(n, f"token={HEX_TOKEN[:32]}", path_labels[n][0]) for n in (0, 1)],
        "source string",
    )
    for labels_df, expected in (
        (findings_df, [(0, 1), (1, 0)]),
        (findings_df.limit(0), [(0, 1), (1, 1)]),
    ):
        result_df = scan_secrets(docs_df, train_secret_forest(labels_df))
        assert_rows_equal(result_df.select("doc_id", "n_secrets"), expected)


def test_preserves_edge_case_rows_and_fully_scans_long_texts(spark, forest):
    docs_df = documents(
        spark, [(*row, None) for row in make_edge_case_rows()], "source string"
    )
    assert_rows_equal(redact_secrets(docs_df, forest), docs_df)
    assert redact_secrets(docs_df.limit(0), forest).collect() == []
    text = generate_text(1, 50_000) + f' token = "{HEX_TOKEN}"' * 5000
    result = scan_secrets(documents(spark, [(1, text)]), forest).first()
    assert result.text == text.replace(HEX_TOKEN, "[SECRET]")
    assert [text[finding.start : finding.end] for finding in result.findings] == [
        HEX_TOKEN
    ] * 5000


def test_scan_uses_builtin_functions_without_shuffle(spark, forest):
    docs_df = spark.range(3).selectExpr("id AS doc_id", "string(id) AS text")
    plan = get_physical_plan(scan_secrets(docs_df, forest))
    assert not [
        keyword for keyword in ("Python", "Arrow", "UDF", "Exchange") if keyword in plan
    ]
    assert (
        plan.count("-----END") == 2
    ), "a text is searched once, and split once if it has hits"
