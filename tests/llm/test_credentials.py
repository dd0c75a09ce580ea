"""Tests for credential scanning and redaction. All credentials and hosts are fake."""

import hashlib
import random
import re
from collections import Counter

from leadline.llm import queries
from leadline.llm.credentials import redact_credentials, scan_credentials
from tests.llm.corpora import collect_multiset, documents, edge_case_rows, stored

ACCESS = "AKIA" + "MADEUP" * 3
KEY = "Made0Up/" * 5
HEX = "0123456789abcdef"
STRONG_PATTERNS = {
    "assign": (
        r"""(?ai)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        12,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 18),
    "hex": (r"([0-9a-f]+)", 16),
}


def find_strong_spans(text, group=1):
    spans = (
        (kind, *match.span(group))
        for kind, (pattern, min_length) in STRONG_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if len(match[1]) >= min_length
    )
    return sorted(spans, key=lambda span: span[1])


def test_weak_matches_require_a_nearby_complementary_match(spark):
    cases = {
        f"a checksum {KEY} alone": [],
        "user: ana, host = db.example.org, see https://example.org/": [],
        "password: hunter2 and pwd=other": [],
        f"😀 {ACCESS}\n{KEY}": [("access", ACCESS, ["key"]), ("key", KEY, ["access"])],
        f"{ACCESS}\n \r\n{KEY}": [("access", ACCESS, [])],
        f"{KEY}{' ' * 200}{ACCESS}": [
            ("key", KEY, ["access"]),
            ("access", ACCESS, ["key"]),
        ],
        f"{KEY}{' ' * 201}{ACCESS}": [("access", ACCESS, [])],
        "login=ana pwd=hunter2": [
            ("user", "ana", ["password"]),
            ("password", "hunter2", ["user"]),
        ],
        "Server=db.example.org:5432; Password=longer-than-twelve": [
            ("host", "db.example.org:5432", ["assign", "password"]),
            ("assign", "longer-than-twelve", ["host"]),
        ],
        "sql://ana:h2@db.example.org/x": [
            ("url_user", "ana", ["url_password"]),
            ("url_password", "h2", ["url_host", "url_user"]),
            ("url_host", "db.example.org", ["url_password"]),
        ],
    }
    scanned = scan_credentials(documents(spark, enumerate(cases))).collect()
    assert cases == {
        row.text: [
            (f.kind, row.text[f.start : f.end], f.linked_with) for f in row.findings
        ]
        for row in scanned
    }


def test_finds_strong_matches_in_edge_case_and_match_dense_texts(uncoalesced):
    rng = random.Random(0)
    fragments = [
        *"token TOKEN toKen api_key = : ' \" AKIA abc 😀 é".split(),
        " ",
        "\n\n",
    ]
    fragments += [ACCESS, HEX, HEX[:15], "token=token: ", "user=ana "]
    rows = [(n % 90, "".join(rng.choices(fragments, k=25))) for n in range(300)]
    rows += [*edge_case_rows(), *[(None, f"é user=ana token={HEX} " * 10_000)] * 2]
    scanned = scan_credentials(documents(uncoalesced, rows)).collect()
    assert Counter((row.doc_id, row.text) for row in scanned) == Counter(rows)
    for row in scanned:
        assert [
            f[:3] for f in row.findings if f.kind in STRONG_PATTERNS
        ] == find_strong_spans(row.text)
    assert scan_credentials(documents(uncoalesced, [])).isEmpty()


def test_redaction_merges_overlaps_and_removes_all_findings(spark):
    cases = {
        f'\ufeff😀 token = "x{HEX}y" {ACCESS}{HEX}': '\ufeff😀 token = "[REDACTED]" [REDACTED]',
        f"{HEX}\ufeff!": "[REDACTED]\ufeff!",
        "sql://ana:h2@db.example.org/x": "sql://[REDACTED]:[REDACTED]@[REDACTED]/x",
        "login=ana password: hunter2": "login=[REDACTED] password: [REDACTED]",
        "password=abcdefghijkl!secretTail99 ok": "password=[REDACTED] ok",
        'user=ana password="correct horse battery" ok': 'user=[REDACTED] password="[REDACTED]" ok',
        r"user=ana pwd='a b\'c d', ok": "user=[REDACTED] pwd='[REDACTED]', ok",
        f"token=x!{HEX};&y&page=2": "token=[REDACTED]&page=2",
        '{"secret": "abcdefghijkl$, never closed': '{"secret": "[REDACTED], never closed',
        "pwd=1234567890123456": "pwd=[REDACTED]",
        "pwd: alone": "pwd: alone",
        "": "",
        None: None,
    }
    docs = documents(spark, enumerate(cases)).selectExpr("*", "-1L AS n_chars")
    redacted = redact_credentials(docs, length_column="n_chars")
    assert redacted.dtypes == docs.dtypes
    assert collect_multiset(redacted, "text", "n_chars", "findings.mine") == Counter(
        (after, -1 if after == before else len(after), 1)
        for before, after in cases.items()
    )
    assert scan_credentials(redacted).filter("size(findings) > 0").isEmpty()


def test_long_numbers_are_reported_but_not_redacted_unless_linked(spark):
    numbers = ["pi = 3.14159265358979323846", "6.0221407600000000000e23 per mole"]
    docs = documents(spark, enumerate([*numbers, "user=ana 1234567890123456"]))
    assert (
        scan_credentials(docs).filter("array_contains(findings.kind, 'hex')").count()
        == 3
    )
    redacted = redact_credentials(docs).sort("doc_id").collect()
    assert [row.text for row in redacted] == [*numbers, "user=[REDACTED] [REDACTED]"]


def test_sample_findings_match_regex_reference(spark, sample):
    texts = dict(stored(sample, "documents", "doc_id", "text"))
    results = queries.credential_findings(spark, sample).collect()
    assert len(results) == len(texts) and any(row.spans for row in results)
    for row in results:
        spans = find_strong_spans(texts[row.doc_id], group=0)
        formatted_spans = [f"{kind}:{start}:{end}" for kind, start, end in spans]
        assert row[1:4] == tuple(
            sum(span[0] == kind for span in spans) for kind in STRONG_PATTERNS
        )
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(formatted_spans).encode()).hexdigest()
        )
        assert set(formatted_spans) <= set(row.spans.split(","))


def test_reported_assignment_span_starts_at_keyword(spark, output):
    cases = {
        f"😀 Token = '{HEX}'": "assign:2:27,hex:11:27",
        f"{HEX}api_key:{ACCESS}": "hex:0:17,assign:16:46,access:24:46",
        "secret=too-short": "",
        None: "",
    }
    docs = documents(spark, enumerate(cases)).select("doc_id", "text")
    docs.write.parquet(f"{output}/documents.parquet")
    results = queries.credential_findings(spark, output).sort("doc_id").collect()
    assert [(row.spans, row.base_sha256) for row in results] == [
        (spans, hashlib.sha256(spans.encode()).hexdigest()) for spans in cases.values()
    ]
