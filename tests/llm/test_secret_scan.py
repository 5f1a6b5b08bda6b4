"""Test secret scanning against Python's `re`, and the scan ledger. All credentials are fake."""

import hashlib
import re
from collections import Counter

import pytest

from cardlake.llm import queries
from cardlake.llm.secret_scan import BlobLedger, Rule
from tests.llm.support import make_document, count_by, write_corpus
from tests.support import collect_rows, read_table_rows, values

ASSIGNMENT_PATTERN = (
    r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
)
REFERENCE_RULES = {
    "assign": (re.compile(ASSIGNMENT_PATTERN, re.IGNORECASE | re.ASCII), 2, 8),
    "access": (re.compile("AKIA[A-Z0-9]+"), 0, 16),
    "hex": (re.compile("[0-9a-f]+"), 0, 32),
}
SECRET_SAMPLES = [
    '\U0001f600 é PassWord\' : "made-up-1" and api_key=short',
    "token=secret: swallowed-by-a-failing-match",
    "toKen = kelvin-sign-is-no-k",
    f"AKIA{'X' * 11} AKIA{'X' * 12} AKIAAKIA{'0' * 40}",
    f"{'a' * 31} {'b' * 32}\ntoken={'c' * 40}",
    f"{'d' * 32} " * 3000,
    "e" * 300_000,
]


@pytest.fixture(scope="module")
def leaky_corpus(tmp_path_factory):
    rows = [make_document(doc_id, text) for doc_id, text in enumerate(SECRET_SAMPLES)]
    rows += [
        rows[0],
        make_document(None, SECRET_SAMPLES[0]),
        make_document(0, SECRET_SAMPLES[4]),
    ]
    return write_corpus(tmp_path_factory.mktemp("leaky"), rows)


def assert_base_findings(spark, data_dir):
    def get_expected_findings(row):
        spans = sorted(
            (match.start(), rule_index, rule_name, match.end())
            for rule_index, (rule_name, (pattern, group, min_length)) in enumerate(
                REFERENCE_RULES.items()
            )
            for match in pattern.finditer(row["text"] or "")
            if len(match[group]) >= min_length
        )
        spans_text = ",".join(
            f"{rule_name}:{start}:{end}" for start, _, rule_name, end in spans
        )
        counts = (
            sum(span[2] == rule_name for span in spans) for rule_name in REFERENCE_RULES
        )
        return (
            row["doc_id"],
            *counts,
            hashlib.sha256(spans_text.encode()).hexdigest(),
            spans_text,
        )

    actual = collect_rows(queries.secret_scan(spark, data_dir))
    columns = ("doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans")
    assert count_by(actual, *columns) == Counter(
        map(get_expected_findings, read_table_rows(data_dir, "documents"))
    )


def test_query_matches_reference_regexes(spark, corpus_dir):
    assert_base_findings(spark, corpus_dir)


def test_borderline_overlapping_and_repeated_secrets(spark, leaky_corpus):
    assert_base_findings(spark, leaky_corpus)


def test_extra_rules_add_spans_without_changing_base_digest(spark, tmp_path):
    text = "db://ann:made-up@host -----BEGIN EC PRIVATE KEY----- eyJhXXXXXXXX.YYYYYYYY.ZZZZZZZZ"
    (row,) = collect_rows(
        queries.secret_scan(spark, write_corpus(tmp_path, [make_document(1, text)]))
    )
    assert row["spans"] == "url_password:2:17,private_key:22:52,web_token:53:83"
    assert row["base_sha256"] == hashlib.sha256().hexdigest()


def test_scans_only_new_blob_and_rule_version_pairs(spark, tmp_path):
    ledger = BlobLedger(spark, str(tmp_path / "ledger"))
    pin_rule = Rule("pin", r"\d{4}")
    key_rule = Rule("key", "KEY")
    updated_pin_rule = Rule("pin", r"\d{5}")

    def scan(history, rules):
        versions_df = spark.createDataFrame(
            history, "path string, revision int, text string"
        )
        result_df = ledger.scan(versions_df, rules, ["path", "revision"])
        scan_counts = Counter(
            version
            for versions in values(ledger.read(), "scanned")
            for version in versions
        )
        return values(result_df, "path", "revision", "spans.end"), scan_counts

    history = [("a", 1, "KEY 1234"), ("a", 2, "removed"), ("copy", 1, "KEY 1234")]
    first_scan = scan(history, [pin_rule, key_rule])
    assert first_scan[0] == [("a", 1, [3, 8]), ("a", 2, []), ("copy", 1, [3, 8])]
    assert first_scan[1] == {pin_rule.version: 2, key_rule.version: 2}
    assert scan(history, [pin_rule, key_rule]) == first_scan

    findings, scan_counts = scan(
        [*history, ("b", 1, "12345")], [updated_pin_rule, key_rule]
    )
    assert findings == [("a", 1, [3]), ("a", 2, []), ("b", 1, [5]), ("copy", 1, [3])]
    assert scan_counts == {
        pin_rule.version: 2,
        key_rule.version: 3,
        updated_pin_rule.version: 3,
    }
