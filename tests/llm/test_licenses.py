import itertools
import re

import pytest

from tests.llm.corpora import make_edge_case_rows, documents
from tests.support import assert_rows_equal, get_physical_plan
from threadflow.llm.licenses import Automaton, scan_licenses

BSD_LICENSE_TEXT = """Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:
 * 1. Redistributions of source code must retain the above copyright notice, this list of
 *    conditions and the following disclaimer.
 * 2. Redistributions in binary form must reproduce the above copyright notice, this list of
 *    conditions and the following disclaimer in the documentation and/or other materials
 *    provided with the distribution.
 * THIS SOFTWARE IS PROVIDED BY THE WIDGET MAKERS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
 * INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A
 * PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE AUTHORS BE LIABLE FOR ANY DIRECT,
 * INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED
 * TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS
 * INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT
 * LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS
 * SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""
BSD_LABELS = {"bsd-2-clause", "bsd-2-clause-opening"}
MIT_LICENSE_TEXT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this
software and associated documentation files (the "Software"), to deal in the Software without
restriction, including without limitation the rights to use, copy, modify, merge, publish,
distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
Software is furnished to do so, subject to the following conditions: The above copyright notice and
this permission notice shall be included in all copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT
NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES
OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN
CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""


def detect_license_labels(spark, texts):
    results = (
        scan_licenses(documents(spark, enumerate(texts))).orderBy("doc_id").collect()
    )
    return [{match.label for match in row.matches} for row in results]


def test_only_optional_and_replaceable_regions_may_vary(spark):
    cases = {
        "Licensed under the Apache License, Version 2.0.": {"apache", "apache-2.0"},
        "APACHE licence 2.0": {"apache-2.0"},
        "Apache License, Version 1.1": {"apache"},
        "the GNU General\nPublic License, version 3.": {"gpl", "gpl-3.0"},
        "GNU Lesser General Public License version 2.1": {"lgpl-2.1"},
        "Licensed under CC BY-NC 4.0.": {"cc-by", "cc-by-nc-4.0"},
        "// SPDX-License-Identifier: BSD-3-Clause": {"bsd-3-clause"},
        BSD_LICENSE_TEXT: BSD_LABELS,
        BSD_LICENSE_TEXT.replace("1.", "")
        .replace("2.", "b)")
        .replace("WIDGET", "OTHER FINE"): BSD_LABELS,
        BSD_LICENSE_TEXT.replace("are permitted", "are not permitted"): set(),
        BSD_LICENSE_TEXT.replace("must retain", "may retain"): set(),
        BSD_LICENSE_TEXT.replace("THE WIDGET MAKERS", ""): set(),
        "submit license, cc byé": set(),
    }
    assert detect_license_labels(spark, cases) == list(cases.values())


def test_full_license_match_requires_complete_text(spark):
    # The modified licenses are synthetic test data.
    cases = {
        MIT_LICENSE_TEXT: {"mit-text", "mit-text-opening"},
        MIT_LICENSE_TEXT.replace('"AS IS"', "“AS IS”"): {
            "mit-text",
            "mit-text-opening",
        },
        MIT_LICENSE_TEXT.replace(
            "\n\n", " The Software shall not be used for profit. "
        ): {"mit-text-opening"},
        BSD_LICENSE_TEXT.replace("IN NO EVENT", "IN ANY EVENT"): {
            "bsd-2-clause-opening"
        },
        BSD_LICENSE_TEXT.partition(" OR IMPLIED")[0]: {"bsd-2-clause-opening"},
        "This is free and unencumbered software released into the public domain. Do not sell it.": {
            "unlicense-opening"
        },
    }
    assert detect_license_labels(spark, cases) == list(cases.values())
    full_matches = scan_licenses(
        documents(spark, enumerate([MIT_LICENSE_TEXT, BSD_LICENSE_TEXT]))
    )
    assert_rows_equal(full_matches.select("score"), [(1.0,), (1.0,)])


def test_matches_do_not_cross_document_boundaries(spark):
    docs = documents(spark, enumerate(["under the MIT", None, "", "License"])).coalesce(
        1
    )
    assert scan_licenses(docs).filter("size(matches) > 0").isEmpty()


def test_automaton_matches_equivalent_regex(spark):
    markup = (
        '<<beginOptional>>c<<endOptional>> a <<var;name="gap";match=".{0,2}">> <<beginOptional>>b '
        '<<beginOptional>>b<<endOptional>><<endOptional>> <<var;name="end";match="c|a c">>'
    )
    pattern = re.compile("c?a.{0,2}(bb?)?(c|ac)")
    texts = ["".join(letters) for letters in itertools.product("abc", repeat=7)]
    docs = documents(
        spark, [(doc_id, " ".join(text)) for doc_id, text in enumerate(texts)]
    )
    for row in scan_licenses(docs, [("toy", markup)]).collect():
        spans = itertools.combinations(range(8), 2)
        spans = [span for span in spans if pattern.fullmatch(texts[row.doc_id], *span)]
        earliest_starts = {end: start for start, end in reversed(spans)}
        longest_spans = {start: end for end, start in sorted(earliest_starts.items())}
        assert [(match.start, match.end) for match in row.matches] == sorted(
            longest_spans.items()
        )
        assert (
            row.score
            == len({pos for span in longest_spans.items() for pos in range(*span)}) / 7
        )


@pytest.mark.parametrize(
    "markup",
    [
        "<<beginOptional>>all<<endOptional>>",
        "a <<beginOptional>>b",
        "a <<endOptional>>",
        '<<var;name="x";match=".{1,3}">> a',
        'a <<var;name="x";match="[0-9]+">>',
    ],
)
def test_rejects_invalid_templates(markup):
    with pytest.raises(ValueError):
        Automaton(markup)


def test_handles_edge_case_rows_without_a_shuffle(spark):
    rows = [*make_edge_case_rows(), (1, "word " * 300_000 + "MIT License")]
    actual = scan_licenses(documents(spark, rows))
    expected = [
        (
            doc_id,
            len(re.findall(r"[0-9A-Za-z\x80-\U0010ffff]+", text or "")),
            int(doc_id == 1),
        )
        for doc_id, text in rows
    ]
    assert_rows_equal(actual.selectExpr("doc_id", "n_words", "size(matches)"), expected)
    assert "Exchange" not in get_physical_plan(actual)
    assert get_physical_plan(actual).count("ArrowEvalPython") == 1
    assert scan_licenses(documents(spark, [])).collect() == []
