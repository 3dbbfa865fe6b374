"""Tests for fixed secret patterns and for inferred formats on unseen keys. All credentials are fake."""

from __future__ import annotations

import math
import re
import string
from itertools import product
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from plumbline.llm.automata import Automaton
from plumbline.llm.credential_formats import (
    TOKEN_TEMPLATES,
    generate_example_credentials,
    generate_example_token,
)
from plumbline.llm.secret_scan import (
    PATTERNS,
    SecretScanner,
    find_pattern_spans,
    redact_secrets,
    scan_secrets,
)
from plumbline.runtime import create_local_df
from tests.llm.corpus import EDGE_CASE_ROWS, create_documents_df, generate_text
from tests.support import assert_same_rows, get_physical_plan, collect_sorted_rows


def generate_random_string(rng, alphabet, length):
    return "".join(rng.choices(alphabet, k=length))


def generate_service_key(rng):
    return "demo_" + generate_random_string(
        rng, string.ascii_letters + string.digits, 32
    )


def generate_non_secret_tokens(rng):
    uuid = "-".join(
        generate_random_string(rng, "0123456789abcdef", length)
        for length in (8, 4, 4, 4, 12)
    )
    identifier = "_".join(generate_text(rng, 5).lower().rstrip(".").split())
    return [
        generate_random_string(rng, string.digits, 16),
        generate_random_string(rng, string.ascii_lowercase, rng.randint(16, 45)),
        uuid,
        identifier,
    ]


@pytest.fixture(scope="module")
def scanner(spark):
    rng = Random(0)
    texts = [" ".join(generate_non_secret_tokens(rng)) for _ in range(150)]
    texts += [
        f"api_key = '{generate_service_key(rng)}' {generate_random_string(rng, '0123456789abcdef', 40)}"
        for _ in range(80)
    ]
    texts += [f"left lying around: {generate_service_key(rng)}" for _ in range(60)]
    return SecretScanner.fit(
        create_documents_df(spark, [*enumerate(texts), *EDGE_CASE_ROWS])
    )


@pytest.mark.parametrize(
    ("text", "spans"),
    [
        ("😀 \"PassWord\" : 'abc.12'", [("assign", 16, 22)]),
        ("token=short token\t=abcdefg ſecret=abcdefg", []),
        ("token:token: abcdefg", []),
        ("AKIA" + "Z" * 15 + " xAKIA" + "Z" * 16, [("access", 21, 41)]),
        ("a" * 23 + " g" + "a" * 24, [("hex", 25, 49)]),
        ("apikey=" + "0" * 24 + "Z", [("assign", 7, 32), ("hex", 7, 31)]),
    ],
)
def test_fixed_patterns_return_expected_spans(text, spans):
    assert find_pattern_spans(text) == spans


@settings(max_examples=500, deadline=None)
@given(
    st.lists(
        st.sampled_from(
            ["AKIA", "AKIAZZZZZZ99", "0f" * 6, "Token", "token=", *" :=_.'é😀\nx"]
        ),
        min_size=20,
    )
)
def test_run_length_prefilter_matches_full_regex_scan(fragments):
    text = "".join(fragments)
    regex_spans = [
        (kind, *m.span(m.lastindex))
        for kind in PATTERNS
        for m in re.finditer(PATTERNS[kind][0], text)
    ]
    assert sorted(find_pattern_spans(text)) == sorted(
        span for span in regex_spans if span[2] - span[1] >= PATTERNS[span[0]][1]
    )


def test_state_merging_recovers_known_grammar():
    rng = Random(0)
    automaton = Automaton.infer(
        ["x" + "ab" * int(rng.expovariate(math.log(2))) for _ in range(3000)], 3, 0.001
    )
    assert len(automaton.moves) == 3
    assert automaton.log_likelihood("x" + "ab" * 20) == pytest.approx(
        21 * math.log(0.5), rel=0.05
    )
    assert automaton.log_likelihood("xba") < -15
    total_probability = sum(
        math.exp(automaton.log_likelihood(word))
        for length in range(10)
        for word in product("xab", repeat=length)
    )
    assert 0.95 < total_probability <= 1


def test_detects_unseen_keys_without_keyword_and_ignores_non_secrets(scanner):
    rng = Random(1)
    keys = [
        key
        for _ in range(100)
        for key in (
            generate_service_key(rng),
            generate_random_string(rng, "0123456789ABCDEF", 40),
        )
    ]
    assert sum(
        scanner.find(f"é {key}.") == [("inferred", 2, 2 + len(key))] for key in keys
    ) >= 0.95 * len(keys)
    assert not scanner.find(
        " ".join(token for _ in range(200) for token in generate_non_secret_tokens(rng))
    )


def test_learns_format_unlabelled_in_corpus_from_supplied_credentials(spark):
    rng = Random(2)
    examples = [
        ("service", token)
        for token in (None, "", *(generate_service_key(rng) for _ in range(100)))
    ]
    credentials_df = create_local_df(
        spark, [*examples, (None, "x")], "kind string, token string"
    )
    docs_df = create_documents_df(
        spark,
        [
            (1, f"{generate_text(rng, 200_000)} {generate_service_key(rng)}"),
            *EDGE_CASE_ROWS,
        ],
    )
    seeded_scanner = SecretScanner.fit(docs_df, credentials_df)
    baseline_scanner = SecretScanner.fit(docs_df)
    assert collect_sorted_rows(
        scan_secrets(docs_df, seeded_scanner).filter("size(spans) > 0"),
        "doc_id",
        "spans.kind",
    ) == [(1, ["inferred"])]
    assert collect_sorted_rows(scan_secrets(docs_df, baseline_scanner), "spans") == [
        ([],)
    ] * (1 + len(EDGE_CASE_ROWS))


def test_detects_common_token_formats_without_labelled_secrets_in_corpus(spark):
    rng = Random(4)
    docs_df = create_documents_df(
        spark, [(doc_id, generate_text(rng, 50)) for doc_id in range(20)]
    )
    scanner = SecretScanner.fit(docs_df, generate_example_credentials(spark))
    for template in (*TOKEN_TEMPLATES.values(), "npm_{base62:36}"):
        keys = [generate_example_token(template, rng) for _ in range(100)]
        assert (
            sum(
                scanner.find(f"use {key} here") == [("inferred", 4, 4 + len(key))]
                for key in keys
            )
            >= 98
        )
    identifiers = [
        "AbstractWidgetFactoryProvider",
        "MAX_CONNECTIONS_PER_HOST",
        "src/main/java/org/example/Main",
    ]
    assert not scanner.find(
        " ".join(
            [
                *identifiers,
                *(
                    token
                    for _ in range(200)
                    for token in generate_non_secret_tokens(rng)
                ),
            ]
        )
    )


def test_redaction_merges_overlapping_spans_and_preserves_other_text(spark, scanner):
    text = f"😀 token=xy{'ab12' * 8}z, then {generate_service_key(Random(3))}!"
    docs_df = create_documents_df(
        spark,
        [(doc_id, text, -1) for doc_id, text in [(1, text), *EDGE_CASE_ROWS]],
        "n_chars long",
    )
    redacted_df = redact_secrets(docs_df, scanner)
    expected = [
        (1, "😀 token=<SECRET>, then <SECRET>!", 32),
        *((*row, -1) for row in EDGE_CASE_ROWS),
    ]
    assert (
        redacted_df.columns == docs_df.columns
        and get_physical_plan(redacted_df).count("redact_all(") == 1
    )
    assert_same_rows(
        collect_sorted_rows(redacted_df, "doc_id", "text", "n_chars"), expected
    )


def test_empty_input_returns_no_rows(spark):
    assert scan_secrets(
        create_documents_df(spark, []),
        SecretScanner.fit(create_documents_df(spark, [])),
    ).isEmpty()
