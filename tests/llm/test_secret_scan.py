"""Tests that spans match a reference regex search and the ledger makes scans incremental.

All credentials in this file are fake test data.
"""

import hashlib
import re
from collections import Counter
from random import Random

from rxfield.llm.queries import secret_findings
from rxfield.llm.secret_scan import BASE_RULES, RULES, Rule, read_ledger, scan_versions
from tests.llm.corpus import make_edge_case_rows
from tests.support import create_df

VERSION_SCHEMA = "path STRING, revision INT, text STRING"
SECRET_ASSIGNMENT_PATTERN = (
    r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)"""
)


def searched(text: str) -> list[tuple]:
    """Return expected base-rule spans using permissive regexes and a minimum-length filter."""
    rules = (
        (SECRET_ASSIGNMENT_PATTERN, 2, 6),
        ("AKIA[A-Z0-9]+", 0, 20),
        ("[0-9a-f]+", 0, 24),
    )
    spans = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in zip(
            ("assign", "access", "hex"), rules
        )
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def test_spans_match_reference_regex_search(spark, tmp_path):
    rng = Random(0)
    parts = [
        "Token",
        "api_key",
        "=",
        ": ",
        "'",
        " ",
        "😀",
        "\n",
        "AKIA",
        "EXAMPLE0",
        "0123abcdef01",
    ]
    texts = ["".join(rng.choices(parts, k=size)) for size in [80] * 300 + [50_000]]
    versions_df = create_df(
        spark, [("f", n, text) for n, text in enumerate(texts)], VERSION_SCHEMA
    )

    findings = scan_versions(
        versions_df, f"{tmp_path}/ledger", ["revision"], BASE_RULES
    ).collect()

    assert {span.kind for row in findings for span in row.spans} == {
        "assign",
        "access",
        "hex",
    }
    assert [list(map(tuple, row.spans)) for row in sorted(findings)] == list(
        map(searched, texts)
    )


def test_assignment_span_includes_name_but_min_length_applies_to_value(spark, tmp_path):
    text = f'😀 password=short token = "{"0a" * 12}" AKIA{"X" * 16}'
    docs_df = create_df(spark, [(1, text)], "doc_id BIGINT, text STRING")
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")

    (actual,) = secret_findings(spark, str(tmp_path)).collect()

    spans = "assign:17:50,hex:26:50,access:52:72"
    assert actual == (1, 1, 1, 1, hashlib.sha256(spans.encode()).hexdigest(), spans)


def test_scans_only_new_blob_rule_pairs(spark, tmp_path):
    ledger_path = f"{tmp_path}/ledger"
    leaked_url = "db://app:made-up@host"
    history = [("a", 1, leaked_url), ("copy of a", 1, leaked_url), ("a", 2, "pin 1234")]

    def scan(rules) -> tuple[dict, int]:
        findings_df = scan_versions(
            create_df(spark, history, VERSION_SCHEMA),
            ledger_path,
            ["path", "revision"],
            rules,
        )
        pair_count = sum(
            len(row.rule_versions) for row in read_ledger(spark, ledger_path).collect()
        )
        return {
            row[:2]: tuple(row.spans[0]) for row in findings_df.collect() if row.spans
        }, pair_count

    url_findings = dict.fromkeys([("a", 1), ("copy of a", 1)], ("url_password", 9, 16))
    assert scan(RULES) == (url_findings, 2 * len(RULES))

    history += [("a", 3, "pin 1234"), ("b", 3, "new")]
    updated_rules = [*BASE_RULES, Rule("pin", r"pin (\d+)", group=1)]
    pin_findings = dict.fromkeys([("a", 2), ("a", 3)], ("pin", 4, 8))
    assert (
        scan(updated_rules)
        == scan(updated_rules)
        == (pin_findings, 2 * len(RULES) + 2 + len(updated_rules))
    )


def test_edge_case_rows_are_returned_without_findings(odd_docs, no_docs, tmp_path):
    rows = scan_versions(odd_docs, f"{tmp_path}/ledger", ["doc_id"]).collect()
    assert Counter(row.doc_id for row in rows) == Counter(
        row[0] for row in make_edge_case_rows()
    )
    assert all(row.spans == [] for row in rows)
    assert scan_versions(no_docs, f"{tmp_path}/unused", ["doc_id"]).isEmpty()
