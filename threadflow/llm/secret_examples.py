"""Generate labelled findings as seed data until a team has reviewed enough of its own.

All values are synthetic: random strings in credential formats, and common false positives such as
digests, identifiers, paths and placeholders.
"""

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    concat,
    concat_ws,
    elt,
    get,
    initcap,
    lit,
    pmod,
    replace,
    sequence,
    substr,
    transform,
    translate,
    upper,
    when,
    xxhash64,
)

_HEX = "0123456789abcdef"
_BASE62 = string.ascii_letters + string.digits

_SECRET_NAMES = (
    "token api_key apiKey secret password passwd pwd access_token auth_token client_secret "
    "SECRET_KEY PRIVATE_KEY DB_PASSWORD API_TOKEN x-api-key credentials"
).split()
_NON_SECRET_NAMES = (
    "sha1 sha256 md5 checksum digest commit revision etag hash request_id uuid id fingerprint "
    "integrity trace_id build_id"
).split()
_PLAIN_NAMES = "name title Note path file label class author Subject value type".split()
_ASSIGNMENTS = (' = "', '="', " = '", "=", ": ", '": "', " = ")
_PROSE = ("and then ", "see ", "it is ", "with ", "\n", "as in ", "(", "use ")
_KEY_PREFIXES = (
    "ghp_",
    "xoxb-",
    "sk-",
    "sk_live_",
    "AIza",
    "glpat-",
    "npm_",
    "hf_",
    "AKIA",
    "eyJ",
)
_WORDS = (
    "account backup client config database default example handler internal manager message "
    "network request response service session settings storage update version window"
).split()
_OTHER_WORDS = (
    "afternoon bibliothek carretera different ensemble followed gesundheit important jardinier "
    "knowledge lighthouse mantequilla necessary otherwise quelquefois schwierig together"
).split()
_PLACEHOLDERS = (
    "your_api_key_here YOUR-TOKEN-HERE <password> ${API_TOKEN} changeme replace_me_please "
    "example-secret xxxxxxxxxxxxxxxx 00000000000000000000 ************ os.environ password "
    "placeholder undefined required {{secret}} test_token_1 dummy_password"
).split()
_SHORT_WORDS = (
    "a I in to the The you We it's der la und yes no None null true str int 0 1 42"
).split()
_CODE = (
    "get_token() os.getenv( self.key) config[ args.password, $TOKEN %s { [] ... str) input("
).split()
_LIVE_PATHS = (
    ".env",
    "config/production.yml",
    "deploy/settings.py",
    "src/client.js",
    "web",
    "",
)
_SAMPLE_PATHS = (
    "docs/example.md",
    "tests/fixtures.py",
    "README.md",
    "src/client.js",
    "web",
    "",
)


def _random_int(salt: str, upper_bound: int, *extra_cols: Column) -> Column:
    return pmod(xxhash64("id", lit(salt), *extra_cols), lit(upper_bound)).cast("int")


def _random_choice(salt: str, options: Sequence[str | Column]) -> Column:
    return elt(_random_int(salt, len(options)) + 1, *map(lit, options))


def _random_string(
    salt: str, alphabet: str, min_length: int, max_length: int
) -> Column:
    positions = sequence(
        lit(1), min_length + _random_int(salt, max_length - min_length + 1)
    )

    def random_char(position: Column) -> Column:
        return substr(
            lit(alphabet), _random_int(salt, len(alphabet), position) + 1, lit(1)
        )

    return array_join(transform(positions, random_char), "")


def _random_assignment_prefix(names: Sequence[str]) -> Column:
    return concat(
        _random_choice("prose", _PROSE),
        _random_choice("name", names),
        _random_choice("sign", _ASSIGNMENTS),
    )


def _build_finding_templates() -> list[tuple[bool, Column, Column]]:
    """Return an (is_secret, preceding text, value) template for each type of finding."""
    prose = _random_choice("prose", _PROSE)
    secret_assignment = _random_assignment_prefix(_SECRET_NAMES)
    any_prefix = _random_choice(
        "setting", [prose, secret_assignment, _random_assignment_prefix(_PLAIN_NAMES)]
    )
    hex_string = _random_string("hex", _HEX, 24, 64)
    uuid = concat_ws(
        "-",
        *(
            _random_string(f"uuid{n}", _HEX, size, size)
            for n, size in enumerate((8, 4, 4, 4, 12))
        ),
    )
    hex_or_uuid = _random_choice(
        "hashed", [hex_string, hex_string, upper(hex_string), uuid]
    )
    encoded = _random_choice(
        "code",
        [
            _random_string("b62", _BASE62, 16, 64),
            _random_string("b64", _BASE62 + "+/", 24, 88),
        ],
    )
    password = _random_string("password", _BASE62 + "!#%*_@&?,;:()", 6, 20)
    weak_password = concat(
        initcap(_random_choice("w0", _OTHER_WORDS)),
        _random_string("year", "0123456789!", 2, 5),
    )
    leetspeak_password = concat(
        translate(_random_choice("w0", _WORDS + _OTHER_WORDS), "aoe", "@03"),
        _random_string("tail", "0123456789&?", 1, 4),
    )
    api_key = concat(
        _random_choice("prefix", _KEY_PREFIXES), _random_string("key", _BASE62, 16, 48)
    )
    pem_key = concat(
        lit("-----BEGIN PRIVATE KEY-----\n"), _random_string("block", _BASE62, 64, 400)
    )
    words = [_random_choice(f"w{n}", _WORDS + _OTHER_WORDS) for n in range(3)]
    joined_words = array_join(
        array(*words, _random_int("suffix", 2030).cast("string")), " "
    )
    identifier = _random_choice(
        "style",
        [
            replace(joined_words, lit(" "), _random_choice("joint", "_-/.")),
            replace(initcap(joined_words), lit(" ")),
        ],
    )
    word = _random_choice(
        "case", [words[0], initcap(words[0]), upper(words[0]), concat(*words)]
    )
    short_word = _random_choice("short", _SHORT_WORDS)
    phrase = concat(
        _random_choice(
            "wording",
            [short_word, word, concat_ws(" ", words[0], short_word, words[1])],
        ),
        _random_choice("stop", ["", "", ",", ".", ";", ")"]),
    )
    return [
        (True, secret_assignment, hex_or_uuid),
        (True, secret_assignment, encoded),
        (
            True,
            secret_assignment,
            _random_choice("strength", [password, weak_password, leetspeak_password]),
        ),
        (
            True,
            _random_choice(
                "header", ["Authorization: Bearer ", "the access token is "]
            ),
            encoded,
        ),
        (
            True,
            _random_choice("login", ["postgres://admin:", "https://deploy:"]),
            password,
        ),
        (True, any_prefix, _random_choice("format", [api_key, api_key, pem_key])),
        (
            False,
            _random_assignment_prefix(_NON_SECRET_NAMES),
            _random_choice("digest", [hex_or_uuid, encoded]),
        ),
        (
            False,
            _random_choice(
                "mention", [prose, "commit ", _random_assignment_prefix(_PLAIN_NAMES)]
            ),
            hex_or_uuid,
        ),
        (
            False,
            _random_choice("data", [prose, "data:image/png;base64,", "/watch?v="]),
            encoded,
        ),
        (False, secret_assignment, _random_choice("placeholder", _PLACEHOLDERS)),
        (
            False,
            secret_assignment,
            _random_choice("talk", [phrase, phrase, _random_choice("call", _CODE)]),
        ),
        (False, any_prefix, identifier),
        (
            False,
            any_prefix,
            _random_choice(
                "plain", [word, word, _random_string("count", "0123456789", 8, 14)]
            ),
        ),
    ]


def generate_starter_findings(spark: SparkSession, num_rows: int = 6000) -> DataFrame:
    """Generate findings with ``before``, ``value``, ``after``, ``path`` and ``is_secret``."""
    labels, prefixes, values = zip(*_build_finding_templates())
    is_secret = get(array(*map(lit, labels)), _random_int("kind", len(labels)))
    findings = spark.range(num_rows, numPartitions=1).select(
        "id",
        _random_choice("kind", prefixes).alias("before"),
        _random_choice("kind", values).alias("value"),
        is_secret.alias("is_secret"),
    )
    is_example = _random_int("sample", 10) < when(col("is_secret"), 1).otherwise(4)
    suffix = (
        when(col("before").contains("://"), "@db.example.com/main")
        .when(
            is_example,
            _random_choice("after", ['" # example only', " for example", '"\n']),
        )
        .otherwise(_random_choice("after", ['"\n', '", ', " and ", "\n", ""]))
    )
    path = when(is_example, _random_choice("path", _SAMPLE_PATHS)).otherwise(
        _random_choice("path", _LIVE_PATHS)
    )
    return findings.select(
        "before", "value", suffix.alias("after"), path.alias("path"), "is_secret"
    )
