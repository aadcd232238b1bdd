"""Generate a small test archive with a high proportion of edge-case rows.

All data is synthetic, including the intentionally malformed JSON.
"""

import json
import math
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from threadflow.schemas import LAYER_SCHEMAS
from threadflow.sources.archive import TABLE_SCHEMAS

START_TIME = datetime(2025, 3, 10, tzinfo=UTC)
# IDs this large lose precision and collide when cast to floating point.
LARGE_LONG = 2**62
INT_MAX = 2**31 - 1

COMMUNITIES = ["Morocco"] * 4 + ["morocco", "", "a/b=c %2F*~", "المغرب", "007"]
AUTHORS = [f"user{n}" for n in range(14)] + [
    "User1",
    "",
    "émile",
    "Abbott",
    "RemindBOT",
    None,
]
WORDS = (
    "tax TAX rent rail tram good Good bad awful like not no never isn't the a just vote plan 3lach"
    " a_b café مرحبا 😀 İz ẞ httpd http HTTP://Loud.example http\\SS https://WWW.News.example./x,"
    ' http://news.example:80 (https://www.www.b.example) https://www. "quoted" tax,rent'
).split()
WORD_SEPARATORS = [" "] * 8 + ["\n", "\t", "\x0b", " ", ". ", "\r\n"]
NOTICES = [
    "\nWelcome to r/Morocco! Rules",
    "Welcome to r/Morocco!",
    "\nwelcome to r/morocco!",
]
EDGE_CASE_EPOCHS = [
    None,
    math.nan,
    math.inf,
    -1.0,
    0.5,
    1741564800123.0,
    253402300800.0,
]
EDGE_CASE_BODIES = [None, "", "the a", "tax rent"]
EDGE_CASE_SCORES = [None, 0, INT_MAX, -INT_MAX - 1]
EDGE_CASE_JSON_VALUES = [
    *[None, True, 7, 12.0, 12.5, -0.0, INT_MAX + 1, 10**19, 1741564800123],
    *[
        "",
        "12",
        "-4",
        "007",
        "+3",
        " 5",
        "5\n",
        "2.5",
        "1e3",
        "NaN",
        "2025-03-10",
        "[]",
    ],
    *[{}, {"body": 1}],
]
INVALID_PAYLOADS = [
    None,
    "",
    " ",
    "null",
    "7",
    '"text"',
    "[1, 2]",
    '[{"title": "x"}]',
    "{oops",
]


class _EdgeCaseGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)

    def rarely(self, default, edge_cases: list, probability: float = 0.08):
        return (
            self.random.choice(edge_cases)
            if self.random.random() < probability
            else default
        )

    def text(self, max_words: int = 14) -> str:
        words = self.random.choices(WORDS, k=self.random.randint(1, max_words))
        return "".join(word + self.random.choice(WORD_SEPARATORS) for word in words)[
            :-1
        ]

    def time(self) -> datetime:
        """Return a timestamp, usually half-hour aligned so ties and boundary values are common."""
        half_hours = self.random.choice(
            [0, 1, 7, 8, 10, 15]
        ) * 48 + self.random.randrange(6)
        return START_TIME + timedelta(
            minutes=30 * half_hours, microseconds=self.rarely(0, [1, -1], 0.2)
        )

    def posts(self) -> list[dict]:
        poll_times = sorted({self.time() for _ in range(6)})
        rows = []
        for post_index in range(40):
            community = self.random.choice(COMMUNITIES)
            created_utc = self.time().timestamp()
            for polled_at in self.random.sample(poll_times, self.random.randint(1, 3)):
                rows.append(
                    {
                        "post_id": LARGE_LONG + post_index,
                        "community": self.rarely(community, COMMUNITIES),
                        "polled_at": polled_at,
                        "author": self.random.choice(AUTHORS),
                        "title": self.rarely(self.text(), [None, "", "😀" * 60]),
                        "selftext": self.rarely(self.text(30), EDGE_CASE_BODIES, 0.2),
                        "url": self.rarely(
                            f"https://forum.example/{post_index}", [None, ""]
                        ),
                        "score": self.rarely(
                            self.random.randrange(6), EDGE_CASE_SCORES, 0.2
                        ),
                        "created_utc": self.rarely(created_utc, EDGE_CASE_EPOCHS, 0.15),
                    }
                )
        return rows

    def comments(self) -> list[dict]:
        rows, comment_ids_by_post = [], {}
        for i in range(700):
            comment_id = LARGE_LONG + i
            post_id = LARGE_LONG + self.rarely(self.random.randrange(43), [0], 0.3)
            previous_ids = comment_ids_by_post.setdefault(post_id, [])
            parent_id = self.random.choice([None, *previous_ids[-3:]])
            previous_ids.append(comment_id)
            row = {
                "comment_id": comment_id,
                "post_id": post_id,
                "parent_id": self.rarely(
                    parent_id, [comment_id, comment_id + 1, 0], 0.02
                ),
                "sibling_pos": self.random.randrange(3),
                "kind": self.rarely("comment", ["more", "More"], 0.03),
                "community": self.random.choice(COMMUNITIES),
                "author": self.rarely(self.random.choice(AUTHORS), ["Echo", "Echo2"]),
                "body": self.rarely(self.text(), ["", *NOTICES]),
                "score": self.rarely(
                    self.random.randrange(-2, 5), EDGE_CASE_SCORES[1:]
                ),
                "created_utc": self.rarely(
                    self.time().timestamp(), EDGE_CASE_EPOCHS, 0.03
                ),
            }
            if row["author"] in ("Echo", "Echo2"):
                row["body"] = self.random.choice(
                    ["vote plan now", "Vote plan now", "😀", "ｚ"]
                )
            for fetched_at in sorted(
                {self.time() for _ in range(self.rarely(1, [2, 4], 0.2))}
            ):
                rows.append({**row, "fetched_at": fetched_at})
                changes = [
                    ("author", None),
                    ("body", None),
                    ("body", "bad tax"),
                    ("score", None),
                ]
                changes += [
                    ("post_id", LARGE_LONG + 1),
                    ("kind", "more"),
                    ("created_utc", 1741564800.0),
                ]
                row.update(self.random.sample(changes, 1))
        return rows

    def damaged(self, fields: dict, corruption_rate: float) -> dict:
        for name in list(fields):
            if self.random.random() < corruption_rate:
                value = fields.pop(name)
                replacement = {name: self.random.choice(EDGE_CASE_JSON_VALUES)}
                fields.update(
                    self.rarely(replacement, [{}, {name.upper(): value}], 0.25)
                )
        return fields

    def payload(self, corruption_rate: float) -> str | None:
        post_index = self.rarely(self.random.randrange(24), [0], 0.3)
        post_generator = _EdgeCaseGenerator(post_index)
        post_bodies = [post_generator.text(20), post_generator.text(20)]
        comment_bodies = [post_generator.text() for _ in range(4)] + NOTICES
        comments = [
            {
                "body": self.random.choice(comment_bodies),
                "score": self.random.randrange(-2, 9),
                "created_utc": START_TIME.timestamp() + self.random.choice([0, 0.5, 1]),
            }
            for _ in range(self.random.choice([0, 1, 2, 3, 12]))
        ]
        fields = {
            "category": self.rarely(self.random.choice(["new", "hot"]), ["HOT"]),
            "title": self.text(),
            "score": self.rarely(self.random.randrange(50), EDGE_CASE_SCORES),
            "url": f"https://forum.example/{post_index // 2}",
            "created_utc": START_TIME.timestamp()
            + post_index * 86_463
            + self.random.choice([0, 0.75]),
            "post_body": self.rarely(post_bodies[0], post_bodies, 0.4),
            "comments": [
                self.rarely(self.damaged(c, corruption_rate / 2), [None], 0.01)
                for c in comments
            ],
        }
        extra_fields = [
            {"flair": "Débat", "upvote_ratio": 1},
            {"selftext": "tax", "upvote_ratio": "n/a"},
        ]
        fields = self.damaged(fields, corruption_rate) | self.rarely(
            {}, [*extra_fields, {"a.b": [1]}], 0.3
        )
        text = json.dumps(fields, ensure_ascii=self.random.random() < 0.5)
        corrupt_payloads = [
            text[:-1],
            text[:40],
            text + "}",
            text + text,
            text.replace("[{", "[{x"),
            "{}",
        ]
        return self.rarely(
            text, [*INVALID_PAYLOADS, *corrupt_payloads, f" {text}\n"], 0.12
        )

    def messages(self) -> list[dict]:
        rows = []
        for i in range(400):
            payload = self.payload(0.04)
            value = None if payload is None else payload.encode()
            rows.append(
                {
                    "topic": self.rarely("posts", ["posts:0"]),
                    "msg_partition": i % 2,
                    "msg_offset": INT_MAX - 50 + i // 2,
                    "msg_time": self.time(),
                    "msg_key": self.rarely(None, [b"\xff"]),
                    "msg_value": self.rarely(
                        value, [b"\x00\xff\xfe", b'{"title": "\xff"}'], 0.02
                    ),
                }
            )
        return rows

    def stored_posts(self) -> list[dict]:
        comments = json.dumps(
            [{"body": body, "score": 1} for body in [*NOTICES, self.text()]]
        )
        wrong_type_comments = ['{"body": "x"}', '[{"body": 4, "score": "1"}]']
        edge_case_comments = [None, "", "[]", comments[:-3], *wrong_type_comments]
        return [
            {
                "id": self.random.choice(["a", "A", "é", "😀", "ｚ"]) + str(i % 9),
                "category": self.rarely("new", [None, "New"]),
                "title": self.rarely("title", [None, "", "null"]),
                "score": self.rarely(1, EDGE_CASE_SCORES),
                "url": self.rarely("u", [None]),
                "created_utc": self.rarely(
                    1741564863.0, [None, math.nan, 0.0, -0.0, 2e12], 0.4
                ),
                "post_body": self.rarely(
                    "The TAX plan", [None, "", "The TAX plan "], 0.2
                ),
                "comments": self.rarely(comments, edge_case_comments, 0.3),
                "written_at": START_TIME + timedelta(seconds=i // 9),
            }
            for i in range(120)
        ]

    def shuffled_with_repeats(self, rows: list[dict]) -> list[dict]:
        rows = rows + self.random.choices(rows, k=len(rows) // 8)
        return self.random.sample(rows, len(rows))


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    generator = _EdgeCaseGenerator(seed)
    sentiments = ["positive", "negative", "neutral"] * 3 + ["Positive", None]
    english_stop_words = ["the", "a", "t", "not", "no", "just", "isn't", "back\\slash"]
    tables = {
        "forum_posts": generator.shuffled_with_repeats(generator.posts()),
        "forum_comments": generator.shuffled_with_repeats(generator.comments()),
        "post_messages": generator.shuffled_with_repeats(generator.messages()),
        "stored_posts": generator.shuffled_with_repeats(generator.stored_posts()),
        "pulled_records": [
            {
                "record_id": record_id,
                "pulled_at": generator.time(),
                "payload": generator.payload(0.12),
            }
            for record_id in range(500)
        ],
        "sentiment_labels": [
            {
                "comment_id": LARGE_LONG + n,
                "sentiment": generator.random.choice(sentiments),
                "holdout": n < 150,
            }
            for n in range(0, 750, 2)
        ],
        "stop_words": [
            {"word": word, "word_list": "english"} for word in english_stop_words
        ]
        + [
            {"word": word, "word_list": "extra"}
            for word in ["just", "good", "https", "unused"]
        ],
        "sentiment_lexicon": [
            {"word": word, "polarity": polarity}
            for word, polarity in {
                "good": 2,
                "like": 1,
                "bad": -2,
                "awful": -3,
                "no": -1,
            }.items()
        ],
        "watch_terms": [
            {"term": term, "subject": subject}
            for subject, terms in {
                "taxes": ["tax", "rent"],
                "housing": ["rent", "good"],
                "transport": ["rail", "tram"],
                "silence": ["unheard"],
            }.items()
            for term in terms
        ],
    }
    messages = tables["post_messages"]
    return tables | {
        f"stored_{layer}": _generate_layer_export(generator.random, messages)
        for layer in LAYER_SCHEMAS
    }


def _generate_layer_export(rng: random.Random, messages: list[dict]) -> list[dict]:
    """Generate rows with duplicate and missing messages, wrong offsets, and early, on-time or late writes."""
    return [
        {
            **message,
            "row_id": row_id,
            "msg_offset": message["msg_offset"] - rng.choice([0] * 9 + [10**6]),
            "score": rng.choice([None, None, 1]),
            "written_at": message["msg_time"]
            + timedelta(hours=rng.choice([-1, 0, 0.01, 1, 30])),
        }
        for row_id, message in enumerate(rng.choices(messages, k=len(messages) // 2))
    ]


def write_rows(path: Path, table: str, rows: list[dict]) -> None:
    """Write rows to a Parquet file using the given archive table's schema."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(rows, to_arrow_schema(TABLE_SCHEMAS[table])), path
    )


def write_archive(
    data_dir: Path, tables: dict[str, list[dict]], growing: str | None = None
) -> str:
    """Write every archive table, defaulting to no rows. For ``growing``, only create an empty directory."""
    for table in TABLE_SCHEMAS:
        if table == growing:
            (data_dir / f"{table}.parquet").mkdir(parents=True)
        else:
            write_rows(data_dir / f"{table}.parquet", table, tables.get(table, []))
    return str(data_dir)
