"""Tests for secret detection rules and for learned formats on held-out keys. All credentials are fake."""

import hashlib
import math
import random
import re
import string
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from matchlake.llm import queries, secrets
from matchlake.llm.automata import CHAR_TO_CLASS, Automaton
from tests.llm.corpus import row_multiset, documents, edge_case_rows, generate_text
from tests.support.checks import query

HEX = "0123456789abcdef01234567"
ACCESS = "AKIA" + "MADEUP00" * 2


def make_fake_key(seed):
    return "zzt_" + "".join(
        random.Random(seed).choices(string.ascii_letters + string.digits, k=30)
    )


def make_fake_word(seed):
    return generate_text(seed, 12, "ka lo mi ne su ra").replace(" ", "")


def build_automaton(values):
    patterns = [
        (value.translate(str.maketrans(CHAR_TO_CLASS)), value) for value in values
    ]
    edge_counts = Counter(
        (p[:i], v[i : i + 1]) for p, v in patterns for i in range(len(v) + 1)
    )
    return Automaton((*edge, count) for edge, count in edge_counts.items())


def collect_findings(scanner, spark, texts):
    scanned_rows = (
        scanner.scan(documents(spark, list(enumerate(texts))))
        .orderBy("doc_id")
        .collect()
    )
    return [[tuple(finding)[:3] for finding in row.secrets] for row in scanned_rows]


@pytest.fixture(scope="module")
def rules_only(spark):
    examples_df = spark.createDataFrame(
        [(None, "x"), ("x", None)], "label string, value string"
    )
    return secrets.learn_formats(examples_df)


def test_rules_match_expected_spans(spark, rules_only):
    cases = {
        f"😀 Token\" = '{HEX}'": [("assign", 12, 36), ("hex", 12, 36)],
        f"APIKEY:{ACCESS}": [("assign", 7, 27), ("access", 7, 27)],
        "passwd=12345 secret=123456": [("assign", 20, 26)],
        "token:token:123456": [],
        "to\u212aen=123456 token\t=123456": [],
        f"{HEX[:-1]} {ACCESS[:-1]} {HEX.upper()} {ACCESS.lower()}": [],
    }
    assert collect_findings(rules_only, spark, cases) == list(cases.values())


def test_learned_format_detects_standalone_keys_and_ignores_other_strings(spark):
    rows = [
        (i, f"api_key = {make_fake_key(i)} and {make_fake_word(i)}") for i in range(300)
    ]
    scanner = secrets.learn_formats(secrets.label_by_rules(documents(spark, rows)))
    positive_texts = [f"see {make_fake_key(seed)}." for seed in range(1000, 1100)]
    assert (
        collect_findings(scanner, spark, positive_texts) == [[("format", 4, 38)]] * 100
    )
    negative_texts = [
        make_fake_word(1000),
        f"zzt_{make_fake_word(1001)}",
        make_fake_key(1)[4:],
        "a/b_" * 9,
    ]
    assert collect_findings(scanner, spark, negative_texts) == [[]] * 4
    assert collect_findings(scanner, spark, [f"token={make_fake_key(7)}"]) == [
        [("assign", 6, 40)]
    ]


def test_training_on_assigned_words_causes_no_false_positives(spark):
    def make_slug(seed):
        return generate_text(seed, 8, "ka lo mi ne su ra").replace(" ", "-")

    rows = [(i, f"token: {make_slug(i)}") for i in range(50)]
    scanner = secrets.learn_formats(secrets.label_by_rules(documents(spark, rows)))
    assert collect_findings(scanner, spark, [make_slug(99)]) == [[]]


def test_state_merging_learns_a_loop_and_probabilities_sum_to_one():
    rng = random.Random(0)
    automaton = build_automaton(
        ["<" + "-" * int(rng.expovariate(0.3)) + ">" for _ in range(2000)]
    )
    assert len(automaton.states) == 3
    assert sum(
        2 ** automaton.log_likelihood(f"<{'-' * n}>") for n in range(200)
    ) == pytest.approx(1)
    assert automaton.log_likelihood("<->-") == -math.inf


def test_redact_masks_secrets_and_preserves_edge_case_rows(spark, rules_only):
    rows = [(1, f"é token={HEX}zz, {ACCESS}!"), (2, HEX), *edge_case_rows()]
    redacted_df = rules_only.redact(documents(spark, rows), "#")
    assert row_multiset(redacted_df, "doc_id", "text") == Counter(
        [(1, "é token=#, #!"), (2, "#"), *edge_case_rows()]
    )


def test_redact_masks_every_key_in_a_large_document(spark, rules_only):
    docs_df = documents(spark, [(1, f"é {HEX}\n" * 100_000)])
    assert rules_only.redact(docs_df, "#").first().text == "é #\n" * 100_000


def test_handles_empty_input(spark):
    docs_df = documents(spark, [])
    assert (
        secrets.learn_formats(secrets.label_by_rules(docs_df)).scan(docs_df).isEmpty()
    )


def test_secret_report_lists_full_matches_ordered_by_start_offset(spark, tmp_path):
    # Fake credentials, for testing only.
    cases = {
        f"😀 Token\" = '{HEX}'": "assign:2:36,hex:12:36",
        f"APIKEY:{ACCESS}": "assign:0:27,access:7:27",
        f"{HEX}api_key={ACCESS}": "hex:0:25,assign:24:52,access:32:52",
        "passwd=12345 secret=123456": "assign:13:26",
        "token:token:123456": "",
        "to\u212aen=123456 \u017fecret=123456 token=12345\u212a": "",
        "": "",
        None: "",
    }
    docs_table = pa.table({"doc_id": range(len(cases)), "text": list(cases)})
    pq.write_table(docs_table, tmp_path / "documents.parquet")
    expected = [
        (
            doc_id,
            *map(spans.count, secrets.SECRET_RULES),
            hashlib.sha256(spans.encode()).hexdigest(),
        )
        for doc_id, spans in enumerate(cases.values())
    ]
    report = queries.secret_report(spark, str(tmp_path)).orderBy("doc_id").collect()
    assert [tuple(row)[:5] for row in report] == expected
    assert [re.sub(r",format:\d+:\d+", "", row.spans) for row in report] == list(
        cases.values()
    )
    counts = query(str(tmp_path), queries.SECRET_COUNTS_SQL).fetchall()
    assert sorted(counts) == [row[:4] for row in expected]


def test_secret_report_on_sample_data(spark, samples):
    report = queries.secret_report(spark, f"{samples}/sf0.01").collect()
    expected = query(f"{samples}/sf0.01", queries.SECRET_COUNTS_SQL).fetchall()
    assert Counter(tuple(row)[:4] for row in report) == Counter(expected)
    assert all(
        row.base_sha256 == hashlib.sha256(row.spans.encode()).hexdigest()
        for row in report
    )
