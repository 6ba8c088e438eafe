"""Tests for secret scanning and redaction. All credentials are synthetic."""

import random
import re
from hashlib import sha256

import pytest

from ringvault.llm.assignments import find_secret_literals
from ringvault.llm.queries import secret_findings
from ringvault.llm.secret_scan import THRESHOLD, redact_secrets, scan_secrets
from tests.compare import collect_rows
from tests.llm.corpus import (
    documents,
    get_physical_plan,
    with_clashing_columns,
    write_corpus,
)

FRAGMENTS = [
    *"token SECRET Api_Key apikey passwd toKen = : ' \" abc AKIA A1B2C3 𝄞 / deadbeef".split(),
    *["0123456789abcdef", " ", " ", "\n", "ſecret=", "password = ", "AKIA0000MADE00UP"],
]
REFERENCE_RULES = {
    "assign": (
        r"""(?ia)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)""",
        8,
    ),
    "access": ("(AKIA[A-Z0-9]+)", 16),
    "hex": ("([0-9a-f]+)", 32),
}


def test_pattern_spans_match_reference_rules_and_are_all_reported(spark, tmp_path):
    rng = random.Random(0)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randint(0, 30))) for _ in range(3000)]
    report_df = secret_findings(
        spark, write_corpus(tmp_path, documents=enumerate(texts))
    )
    for (_, *counts, digest, spans), text in zip(
        collect_rows(report_df), texts, strict=True
    ):
        expected = sorted(
            (m.start(), rank, f"{kind}:{m.start()}:{m.end()}")
            for rank, (kind, (pattern, min_length)) in enumerate(
                REFERENCE_RULES.items()
            )
            for m in re.finditer(pattern, text)
            if len(m[m.lastindex]) >= min_length
        )
        expected_spans = [span for *_, span in expected]
        assert counts == [
            sum(rank == n for _, rank, _ in expected) for n in range(3)
        ], text
        assert digest == sha256(",".join(expected_spans).encode()).hexdigest()
        assert [
            span for span in spans.split(",") if span in expected_spans
        ] == expected_spans


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ('dbPass = "k9#vQ2 zL8w"', {"k9#vQ2 zL8w": "dbPass"}),
        (
            '{"client_secret": "k9#vQ2zL8w", "user": "k9#vQ2zL8x"}',
            {"k9#vQ2zL8w": "client_secret"},
        ),
        ("db:\n  host: h1.example.org\n  pwd: k9vQ2zL8w\n", {"k9vQ2zL8w": "pwd"}),
        ("export SIGNING_KEY=k9vQ2zL8w", {"k9vQ2zL8w": "SIGNING_KEY"}),
        ("run --auth-token=k9vQ2zL8w -v", {"k9vQ2zL8w": "auth-token"}),
        ("<passphrase>k9vQ2zL8w</passphrase>", {"k9vQ2zL8w": "passphrase"}),
        ('#define API_KEY "k9vQ2zL8w"', {"k9vQ2zL8w": "API_KEY"}),
        ("conf['password'] = 'k9v\\'Q2zL8w'", {"k9v\\'Q2zL8w": "password"}),
        ('secret: str = "k9vQ2zL8w"', {"k9vQ2zL8w": "secret"}),
        ('a := "k9vQ2zL8w"\nb := a\nlogin(password=b)', {"k9vQ2zL8w": "password"}),
        ('a = "k9vQ"; b = "2zL8w7"; pwd = a + b', {"k9vQ": "pwd", "2zL8w7": "pwd"}),
        ('T=k9vQ2zL8w\nTOKEN="${T}"\nSECRET=$T', {"k9vQ2zL8w": "SECRET"}),
        ('a = "k9vQ2zL8w"\na = "m3Xc7Rb1t"\ntoken = a', {"m3Xc7Rb1t": "token"}),
        ('a = "k9vQ2zL8w"\na = read()\ntoken = a', {}),
        ('password = os.environ["DB_PASS1"]\npassword = user_input', {}),
        ('password = "changeme123"\ntoken = "xxxxxxxxxxxx"\nsecret = ""', {}),
        ('password_file = "/etc/app/k9vQ2"\nmonkey = "k9vQ2zL8w"\nkey = "name"', {}),
        ('if token == "k9vQ2zL8w": the secret: nobody knows', {}),
    ],
)
def test_literals_are_scored_by_assignment_target_name(text, expected):
    findings = find_secret_literals(text, THRESHOLD)
    assert {text[start:end]: target for start, end, target, _ in findings} == expected


def test_handles_edge_case_rows(spark):
    assignment_chain = 's = "k9vQ2zL8w"\n' + "s = s + s\n" * 30_000 + "pwd = s"
    rows = [
        (1, None),
        (2, ""),
        (3, "pwd=k9vQ2zL8w"),
        (3, "pwd=k9vQ2zL8w"),
        (None, "AKIA0000MADE00UP " * 20_000),
        (4, assignment_chain),
        (5, "key " + "x" * 300_000 + " a=" * 50_000 + ' b="' + '\\"' * 100_000),
        (6, "f" * 1_000_000),
    ]
    docs = with_clashing_columns(documents(spark, rows))
    scanned_df = scan_secrets(docs)
    span_counts = collect_rows(scanned_df.selectExpr("doc_id", "size(spans)"))
    assert span_counts == [
        (None, 20_000),
        (1, 0),
        (2, 0),
        (3, 1),
        (3, 1),
        (4, 1),
        (5, 0),
        (6, 1),
    ]
    assert collect_rows(scanned_df.drop("spans", "literals")) == collect_rows(
        docs.drop("spans", "literals")
    )
    assert "Exchange" not in get_physical_plan(scanned_df)


def test_redaction_replaces_only_secret_spans(spark):
    rows = [
        (1, '𝄞 a = "k9vQ2zL8w"; pwd = a'),
        (2, f"x token={'ab12' * 10} y"),
        (3, None),
    ]
    docs = with_clashing_columns(documents(spark, rows))
    redacted_df = redact_secrets(docs)
    assert redacted_df.columns == docs.columns
    expected = [(1, '𝄞 a = "[LITERAL]"; pwd = a'), (2, "x [ASSIGN] y"), (3, None)]
    assert collect_rows(redacted_df, "doc_id", "text") == expected


def test_handles_empty_input(spark):
    assert scan_secrets(documents(spark, [])).collect() == []
