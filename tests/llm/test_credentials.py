"""All keys, passwords and hosts in these tests are fake."""

import re
from hashlib import sha256
from random import Random

from ledgerflow.llm.credentials import find_secrets, redact_secrets
from ledgerflow.llm.queries import secret_findings
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    expected_by_id,
    make_documents,
    write_parts,
)
from tests.support.results import as_tuples, as_multiset, final_plan

LINK_DISTANCE = 300
FAKE_ACCESS_KEY = "AKIA" + "MADEUP00" * 2
FAKE_SECRET_KEY = "Made0Up1For2The3Test4/Only5+NotARealKey6"
ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""


def strong_findings(text: str) -> tuple:
    matches = {
        "assign": [
            match
            for match in re.finditer(ASSIGNMENT_PATTERN, text)
            if len(match[2]) >= 6
        ],
        "access": [
            match for match in re.finditer("AKIA[A-Z0-9]+", text) if len(match[0]) >= 20
        ],
        "hex": [
            match for match in re.finditer("[0-9a-f]+", text) if len(match[0]) >= 24
        ],
    }
    spans = sorted(
        ((kind, *match.span()) for kind in matches for match in matches[kind]),
        key=lambda span: span[1],
    )
    return (
        *map(len, matches.values()),
        sha256(",".join("%s:%d:%d" % span for span in spans).encode()).hexdigest(),
    )


def test_high_confidence_secrets_match_reference_regexes(spark, tmp_path):
    rng = Random(0)
    fragments = [
        "Token",
        "api_key",
        "ſecret",
        "=",
        " : ",
        '"',
        "'",
        "abc",
        "0f" * 6,
        "AKIA",
        "Q1" * 4,
        " ",
        "🎲",
        "\n\n",
    ]
    rows = [(n, "".join(rng.choices(fragments, k=60))) for n in range(400)]
    rows += [
        *EDGE_CASE_ROWS,
        (-1, f"{LONG_TEXT} {FAKE_ACCESS_KEY}"),
        (-2, f"é user=bo token={'ab' * 12} " * 5000),
    ]
    write_parts(tmp_path / "documents.parquet", make_documents(rows))
    findings_df = secret_findings(spark, str(tmp_path))
    assert as_multiset(findings_df.drop("spans")) == expected_by_id(
        rows, strong_findings
    )
    assert not re.search(
        "Python|Arrow|CartesianProduct|NestedLoop", final_plan(findings_df)
    )


def test_low_confidence_matches_require_nearby_complementary_match(corpus):
    cases = {
        FAKE_SECRET_KEY: [],
        "user=bob host=db.example.org": [],
        f"pwd=hunter2 {FAKE_SECRET_KEY}": [],
        f"{FAKE_ACCESS_KEY}\n{FAKE_SECRET_KEY}": ["access", "opaque"],
        f"{FAKE_ACCESS_KEY}\n \n{FAKE_SECRET_KEY}": ["access"],
        "[a]\nuser=bob\n[b]\npwd=hunter2": [],
        "[a]\nuser=bob\npwd=hunter2\n[b]\nuser=eve": ["account", "passphrase"],
        "see https://example.org/docs": [],
        "postgres://bob:hunter2@db.example.org/x": ["url", "url_login"],
        "host: db.example.org password=hunter2": ["host", "assign"],
    }
    findings = find_secrets(
        corpus([(None, text) for text in cases]), ["text", "spans"]
    ).collect()
    assert {row.text: [span.kind for span in row.spans] for row in findings} == cases

    pairs = [
        ("user=bob", FAKE_SECRET_KEY, ["account", "opaque"]),
        (FAKE_SECRET_KEY, "uid=77", ["opaque", "account"]),
    ]
    for offset in (0, 1, 150, 293, 299):
        for first, second, kinds in pairs:
            cases[" " * offset + first + " " * LINK_DISTANCE + second] = kinds
            cases[" " * offset + first + " " * (LINK_DISTANCE + 1) + second] = []
    findings = find_secrets(
        corpus([(None, text) for text in cases]), ["text", "spans"], LINK_DISTANCE
    ).collect()
    assert {row.text: [span.kind for span in row.spans] for row in findings} == cases


def test_credential_parts_link_within_but_not_across_scopes(corpus):
    filler_lines = "retries = 3\n" * 500
    cases = {
        f"[a]\nuser=bob\n{filler_lines}pwd=hunter2": ["account", "passphrase"],
        f"[a]\npwd=hunter2\n{filler_lines}host=db.example.org": ["passphrase", "host"],
        f"[a]\nuser=bob\n{filler_lines}host=db.example.org": [],
        f"[a]\nuser=bob\n{filler_lines}[b]\npwd=hunter2": [],
    }
    findings = find_secrets(
        corpus([(None, text) for text in cases]), ["text"]
    ).collect()
    assert {row.text: [span.kind for span in row.spans] for row in findings} == cases


def test_redaction_masks_overlapping_spans_once_and_preserves_other_data(corpus):
    docs_df = corpus(
        [
            (1, f"🎲 token = '{'ab' * 20}' and\n\n{FAKE_ACCESS_KEY}."),
            (2, None),
            (3, "plain"),
        ]
    )
    redacted = redact_secrets(docs_df).toArrow()
    assert as_multiset(redacted.drop_columns("text")) == as_multiset(
        docs_df.drop("text")
    )
    assert dict(as_tuples(redacted.select(["doc_id", "text"]))) == {
        1: "🎲 [ASSIGN]' and\n\n[ACCESS].",
        2: None,
        3: "plain",
    }


def test_handles_empty_corpus(corpus):
    assert find_secrets(corpus([])).collect() == []
