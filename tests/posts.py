"""Factories for synthetic test posts and messages."""

import json
from datetime import UTC, datetime

from tests.support import create_df
from threadflow.schemas import MESSAGE_SCHEMA

NOTICE = "\nWelcome to r/Morocco! Read the rules."
SENT_AT = datetime(2025, 3, 3, tzinfo=UTC)


def make_comment(body="fine", **changes) -> dict:
    return {"body": body, "score": 1, "created_utc": 1704067270.0, **changes}


def post(*omitted_fields: str, **changes) -> dict:
    fields = {
        "category": "new",
        "title": "Rail plan",
        "score": 12,
        "url": "https://forum.example/1",
        "created_utc": 1704067263.0,
        "post_body": "People REALLY don't like the new tax, tax!",
        "comments": [],
        **changes,
    }
    return {name: value for name, value in fields.items() if name not in omitted_fields}


def messages(spark, *values, first_offset: int = 0):
    """Create a message log DataFrame with one row per value (a post dict or raw bytes)."""
    encoded = (
        json.dumps(value).encode() if isinstance(value, dict) else value
        for value in values
    )
    rows = [
        ("posts", 0, offset, SENT_AT, None, value)
        for offset, value in enumerate(encoded, first_offset)
    ]
    return create_df(spark, rows, MESSAGE_SCHEMA)
