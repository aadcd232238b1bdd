import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from threadflow.llm.arrays import mix64
from threadflow.llm.packets import build_records, route_to_shards, unpack
from threadflow.llm.words import ALPHANUMERIC, NON_SPACE, Words, iter_text_slices

TEXTS_STRATEGY = st.lists(
    st.none() | st.text("aB1 \t\n\x00\x1c.-é文 ", max_size=60), max_size=6
)


@settings(deadline=None)
@given(TEXTS_STRATEGY)
def test_split_matches_regex_tokenization(texts):
    for word_bytes, pattern in (
        (NON_SPACE, r"[^\x20\x09-\x0D]+"),
        (ALPHANUMERIC, r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"),
    ):
        words = Words.split(pa.array(["skipped", *texts])[1:], word_bytes, lower=True)
        expected = [
            re.findall(pattern, (text or "").replace("B", "b")) for text in texts
        ]
        assert words.counts.tolist() == [len(matches) for matches in expected]
        assert words.strings().to_pylist() == [
            word for matches in expected for word in matches
        ]


@settings(deadline=None)
@given(TEXTS_STRATEGY)
def test_join_keeps_words_selected_by_mask(texts):
    words = Words.split(pa.array(texts, pa.string()), NON_SPACE)
    expected = [
        b" ".join(w for w in (t or "").encode().split() if len(w) % 2) for t in texts
    ]
    assert words.join(words.lengths % 2 == 1).to_pylist() == [
        text.decode() for text in expected
    ]


def test_word_hash_depends_on_every_byte():
    variants = {
        "a" * prefix_len + char + "a" * suffix_len
        for prefix_len in range(30)
        for suffix_len in range(20)
        for char in "ab\0"
    }
    words = Words.split(pa.array([" ".join(variants), "\n".join(variants)]), NON_SPACE)
    first_hashes, second_hashes = np.split(words.hashes(), 2)
    assert (first_hashes == second_hashes).all()
    assert len(set(first_hashes)) == len(variants)


def test_slices_cover_all_texts_without_splitting_any():
    texts = pa.array(["a" * 5, None, "b" * 50, "c", "d"])
    assert list(iter_text_slices(texts, 10)) == [slice(0, 2), slice(2, 3), slice(3, 5)]


def test_records_round_trip_through_packets():
    dtype = np.dtype([("key", "u8"), ("flag", "?"), ("count", "i4")])
    keys = np.arange(1000, dtype=np.uint64) * np.uint64(2**50 + 1)
    records = build_records(dtype, keys, keys % 2 == 0, -3)
    packets = route_to_shards(records, keys, 7, block=4)
    unpacked, blocks = unpack(packets.take([3, 1, 0, 2, 6, 5, 4]), dtype)
    assert unpacked.tolist() == sorted(
        records.tolist(), key=lambda record: record[0] % 7
    )
    assert set(blocks) == {4}
    assert (
        len(unpack(route_to_shards(records[:0], keys[:0], 7, block=4), dtype)[0]) == 0
    )


def test_packet_count_is_bounded_with_a_million_shards():
    keys = mix64(np.arange(200_000, dtype=np.uint64))
    assert len(route_to_shards(keys, keys, 1_000_000, block=5)) <= 1000
