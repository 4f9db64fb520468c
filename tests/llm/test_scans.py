"""Tests for secret and license scanning. All credentials in this file are fake."""

import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from skytally.llm import queries
from skytally.llm.license_scan import TEXT_END, Automaton, find_licenses
from skytally.llm.secret_scan import find_secrets, redact_secrets
from tests.llm.corpora import (
    make_docs_df,
    plain_words,
    generate_text,
    read_rows,
    sha256,
    windows,
    make_docs_with_edge_cases,
    write_corpus,
)
from tests.support import assert_rows, get_data_dir, collect_rows

SECRET_VALUE = "q7#Lm9!vXz2p"

# Maps each source or config snippet to the literals that should be flagged as secrets.
LEXER_CASES = {
    f'blob = "{SECRET_VALUE}"\nalias = blob\ndb.password = alias': [SECRET_VALUE],
    'a = "q7#L"; b = a + "m9!v"\nconnect(user="ada1815", apiKey=b + \'Xz2p\')': [
        "q7#L",
        "m9!v",
        "Xz2p",
    ],
    'part = "q7#Lm9"\nsecret = "!vX"\nsecret += part': ["q7#Lm9", "!vX"],
    f'X={SECRET_VALUE}\nexport DB_PASS="${{X}}"': [SECRET_VALUE],
    f'seed = "{SECRET_VALUE}"\nheaders["Authorization"] = f"{{seed}}"': [SECRET_VALUE],
    f'{{"client_secret": "{SECRET_VALUE}", "client_id": "{SECRET_VALUE}0"}}': [
        SECRET_VALUE
    ],
    f"env:\n  - name: DB_PASSWORD\n    value: {SECRET_VALUE}": [SECRET_VALUE],
    f'<add key="SigningKey" value="{SECRET_VALUE}"/> <pwd>{SECRET_VALUE}1</pwd>': [
        SECRET_VALUE,
        f"{SECRET_VALUE}1",
    ],
    f"Don't run it with --passphrase={SECRET_VALUE} again": [SECRET_VALUE],
    f'url = "Server=db;Pwd={SECRET_VALUE};Timeout=30"': [SECRET_VALUE],
    f"private_key: str = '''{SECRET_VALUE}\n{SECRET_VALUE}'''": [
        f"{SECRET_VALUE}\n{SECRET_VALUE}"
    ],
    f"'auth' => 'ä🙂\\'{SECRET_VALUE}'": [f"ä🙂\\'{SECRET_VALUE}"],
    f'blob = "{SECRET_VALUE}"\nblob = read()\npassword = blob': [],
    f'blob = "{SECRET_VALUE}"\ngreeting = blob\nif password == "{SECRET_VALUE}": pass': [],
    'password = os.environ["DB_PASSWORD_2"]\ntoken = "${UNSET_1}"\nsecret = other_variable': [],
    'password_file = "/run/secrets/db1"\ntokenizer = "bpe-50k-v2"\napi_key = "your-key-123"': [],
    'The secret: nobody knows. password = "Please enter it"': [],
}


def find_baseline_secrets(text):
    assignment_pattern = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    detectors = [
        ("assign", assignment_pattern, 2, 6),
        ("access", "AKIA[A-Z0-9]+", 0, 20),
        ("hex", "[0-9a-f]+", 0, 24),
    ]
    return sorted(
        (match.start(), rank, kind, match.end())
        for rank, (kind, pattern, group, min_length) in enumerate(detectors)
        for match in re.finditer(pattern, text or "", re.ASCII)
        if len(match[group]) >= min_length
    )


def test_secret_findings_match_regex_baseline(spark, tmp_path):
    rng = random.Random(12)
    fragments = ["Token", "API_key", "paſſwd", "secret", "=", ": ", '"', " ", "🙂"]
    fragments += ["abc123", "x", "AKIA", "B" * 8, "0f" * 6]
    texts = ["".join(rng.choices(fragments, k=60)) for _ in range(300)] + [
        f"{generate_text(rng, 20_000)} token = {'9a' * 12}"
    ]
    docs = make_docs_with_edge_cases(
        texts
        + [text for (text,) in read_rows(get_data_dir("sf0.01"), "documents", "text")]
    )
    actual = collect_rows(queries.secret_findings(spark, write_corpus(tmp_path, docs)))

    expected = []
    for doc_id, text in docs:
        spans = find_baseline_secrets(text)
        counts = (sum(span[1] == rank for span in spans) for rank in range(3))
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for start, _, kind, end in spans
        )
        expected.append((doc_id, *counts, sha256(serialized_spans), serialized_spans))
    assert all(any(row[column] for row in expected) for column in (1, 2, 3))
    assert_rows(
        [
            (*row, re.sub(r"literal:\d+:\d+,?", "", spans).rstrip(","))
            for *row, spans in actual
        ],
        expected,
    )


def test_literals_are_scored_by_transitive_assignment_targets(spark):
    findings_by_text = dict(
        collect_rows(
            find_secrets(make_docs_df(spark, list(enumerate(LEXER_CASES)))),
            "text",
            "findings",
        )
    )
    for text, secrets in LEXER_CASES.items():
        assert [
            text[finding.start : finding.end]
            for finding in findings_by_text[text]
            if finding.kind == "literal"
        ] == secrets
    assert findings_by_text[next(iter(LEXER_CASES))][0].target == "db.password"


def test_adversarial_inputs_are_scanned_in_linear_time(spark):
    exponential_concat = (
        f'a = "{SECRET_VALUE}"\n' + "a = a + a\n" * 20_000 + "password = a"
    )
    texts = [
        exponential_concat,
        *(
            f"token {fragment * 50_000}"
            for fragment in ("a=", 'a="', "<a>", "a:(", "a-", "a = b + ", "a=$")
        ),
    ]
    texts += [f'token = "{fragment * 200_000}"' for fragment in ("{", "${", "{{ ")]
    counts_df = find_secrets(make_docs_df(spark, list(enumerate(texts)))).selectExpr(
        "doc_id", "size(findings)"
    )
    assert_rows(counts_df, [(doc_id, int(doc_id == 0)) for doc_id in range(len(texts))])


def test_redaction_removes_all_secrets_and_preserves_other_text(spark):
    secret_text = f'🙂 token = "{"9a" * 20}" and AKIA{"B" * 16}.'
    docs = make_docs_with_edge_cases([secret_text, "plain", "a key"])
    redacted_df = redact_secrets(make_docs_df(spark, docs))
    redacted_row = ('🙂 token = "[REDACTED]" and [REDACTED].', 2)
    assert_rows(
        redacted_df.select("text", "n_masked"),
        [redacted_row if text == secret_text else (text, 0) for _, text in docs],
    )
    rescanned_df = find_secrets(
        redact_secrets(make_docs_df(spark, [*docs, *enumerate(LEXER_CASES)]))
    )
    assert collect_rows(rescanned_df.filter("size(findings) > 0"), "text") == []


def test_license_phrases_match_brute_force(spark, tmp_path):
    phrases = {
        "under the mit license": "mit",
        "apache license version 2": "apache-2",
        "cc by nc": "cc-by-nc",
    }
    rng = random.Random(13)
    fragments = [
        "UNDER the",
        "MIT\nLicense",
        "Apache-License",
        "version 2.0",
        "cc_by",
        "NC",
        "ncé",
        "cc",
    ]
    texts = [" ".join(rng.choices(fragments, k=20)) for _ in range(100)]
    texts += [f"{generate_text(rng, 20_000)} CC BY-NC", "cc by", "nc"]
    docs = make_docs_with_edge_cases(
        texts
        + [text for (text,) in read_rows(get_data_dir("sf0.01"), "documents", "text")]
    )
    actual = collect_rows(queries.license_labels(spark, write_corpus(tmp_path, docs)))

    expected = []
    for doc_id, text in docs:
        words = plain_words(text)
        ngrams = [
            (start, " ".join(ngram))
            for width in (3, 4)
            for start, ngram in enumerate(windows(words, width))
        ]
        starts = [start for start, ngram in ngrams if ngram in phrases]
        labels = ",".join(
            sorted({phrases[ngram] for _, ngram in ngrams if ngram in phrases})
        )
        expected.append(
            (
                doc_id,
                len(words),
                len(starts),
                min(starts, default=None),
                max(starts, default=None),
                labels,
            )
        )
    assert_rows([row[:6] for row in actual], expected)
    for *_, base_labels, labels, score in actual:
        assert set(base_labels.split(",")) <= {"", *labels.split(",")} and (
            0.5 < score <= 1 if labels else score == 0
        )


def test_notices_may_vary_only_where_their_templates_allow(spark):
    clause = "Neither the name of {} nor the names of its contributors may {} used to endorse or promote products"
    clause += " derived from this software without specific prior written permission."
    cases = {
        "This work is licensed under the GNU General Public License, version 3.": [
            "gpl-3"
        ],
        "under the terms of the GNU Lesser General Public Licence as published by the Free Software Foundation;"
        " either version 2.1": ["lgpl-2"],
        "under the GNU General Private License, version 3": [],
        "Distributed under an MIT-style licence": ["mit"],
        "Available under Creative Commons Attribution-ShareAlike 4.0": ["cc-by-sa"],
        "Copyright 2031 Made-Up Ltd. All rights reserved. Licensed under CC BY 4.0": [
            "all-rights-reserved",
            "cc-by",
        ],
        clause.format("the Made-Up Institute", "be"): ["bsd-3"],
        clause.format("the Made-Up Institute", "not be"): [],
        clause.format("", "be"): [],
        clause.format("word " * 25, "be"): [],
    }
    assert (
        dict(
            collect_rows(
                find_licenses(make_docs_df(spark, list(enumerate(cases)))),
                "text",
                "labels",
            )
        )
        == cases
    )


@settings(max_examples=300)
@given(st.text("abcd", max_size=14))
def test_automaton_matches_equivalent_regex(text):
    optional = "<<beginOptional>>b <<beginOptional>>c<<endOptional>><<endOptional>>"
    markup = f'{optional} a <<var;name="x";match="b|c d|">> <<var;name="y";match=".+">> d {optional}'
    vocabulary = {}
    automaton = Automaton.compile(markup, vocabulary, free_words=2)
    pattern = re.compile("(bc?)?a(b|cd|).{1,2}d(bc?)?")
    positions = range(len(text) + 1)
    min_start_by_end = {
        end: start
        for start in reversed(positions)
        for end in positions
        if pattern.fullmatch(text[start:end])
    }
    max_end_by_start = {start: end for end, start in sorted(min_start_by_end.items())}
    matches = automaton.find(np.array([*map(vocabulary.get, text), TEXT_END]))
    assert list(zip(*matches)) == sorted(max_end_by_start.items())


@pytest.mark.parametrize(
    "markup",
    [
        "",
        "a <<beginOptional>>b",
        "a <<endOptional>>",
        '<<var;match=".+">> a',
        "a <<b>>",
    ],
)
def test_rejects_invalid_templates(markup):
    with pytest.raises(ValueError):
        Automaton.compile(markup, {})
