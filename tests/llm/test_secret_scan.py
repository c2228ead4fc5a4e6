"""Tests for secret scanning. All credentials here are fake and grant no access."""

import hashlib
import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import col

from bitsieve.llm.queries import scan_documents_for_secrets
from bitsieve.llm.secret_scan import (
    DEFAULT_CHARACTER_CLASSES,
    peak_entropy,
    scan_secrets,
)
from tests.llm.samples import LONG_TEXT, edge_case_rows, get_physical_plan, make_text_df

ASSIGNMENT_PATTERN = (
    r"""(?ai)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)"""
)
SECRET_RULES = [
    ("assign", ASSIGNMENT_PATTERN, 6),
    ("access", "(AKIA[A-Z0-9]+)", 20),
    ("hex", "([0-9a-f]+)", 24),
]
RANDOM_KEY = "q7Zp2Lx9Vt4Rb8Nc1Km6Hd3Ws5Yg0JfE"


def reference_spans(text):
    matches = sorted(
        (match.start(), rule_index, kind, match.end())
        for rule_index, (kind, pattern, min_length) in enumerate(SECRET_RULES)
        for match in re.finditer(pattern, text or "")
        if len(match[1]) >= min_length
    )
    return [(kind, start, end) for start, _, kind, end in matches]


def test_document_scan_matches_reference(spark, corpus_dir, documents):
    result = scan_documents_for_secrets(spark, corpus_dir)
    rows = result.collect()
    assert len(rows) == len(documents) and any(row.spans for row in rows)
    for row in rows:
        spans = reference_spans(documents[row.doc_id]["text"])
        formatted_spans = [f"{kind}:{start}:{end}" for kind, start, end in spans]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(formatted_spans).encode()).hexdigest()
        )
        assert row[1:4] == tuple(
            sum(x[0] == kind for x in spans) for kind, _, _ in SECRET_RULES
        )
        assert set(formatted_spans) <= set(row.spans.split(","))
    assert not re.search("Exchange|Python|Arrow", get_physical_plan(result))


def test_handles_overlapping_partial_and_high_volume_matches(spark):
    fragments = ["token", "API_KEY", "ſecret", "=", ": '", " ", "😀", "é\n"]
    fragments += ["AKIA", "Z9" * 7, "0fa" * 5]
    rng = random.Random(0)
    rows = [
        (n, "".join(rng.choices(fragments, k=40))) for n in range(300)
    ] + edge_case_rows()
    rows += [
        (1, "secret=token: abcdefgh"),
        (2, f"{LONG_TEXT} " + "😀 passwd=hunter2 " * 20_000),
    ]
    result = scan_secrets(make_text_df(spark, rows)).collect()
    assert len(result) == len(rows)
    for row in result:
        assert [x for x in row.secrets if x.kind != "entropy"] == reference_spans(
            row.text
        )


def test_assignment_span_includes_key_but_min_length_applies_to_value(spark):
    rows = [(0, f'😀 Token = "{"0fa" * 8}"'), (1, "password=short passwd:hunter")]
    secrets_by_id = {
        row.doc_id: row.secrets
        for row in scan_secrets(make_text_df(spark, rows)).collect()
    }
    assert secrets_by_id == {
        0: [("assign", 2, 35), ("hex", 11, 35)],
        1: [("assign", 15, 28)],
    }


@pytest.mark.parametrize("characters", DEFAULT_CHARACTER_CLASSES)
def test_incremental_entropy_matches_brute_force(spark, characters):
    def entropy(window):
        probabilities = [count / len(window) for count in Counter(window).values()]
        return -sum(p * math.log2(p) for p in probabilities)

    rng = random.Random(1)
    window_size = characters.window
    runs = [
        "".join(rng.choices(characters.alphabet[: n + 1], k=window_size + n))
        for n in range(70)
    ]
    df = spark.createDataFrame([(run,) for run in runs], "run string")
    for run, peak in df.select("run", peak_entropy(col("run"), characters)).collect():
        windows = (run[i : i + window_size] for i in range(len(run) - window_size + 1))
        assert peak == pytest.approx(max(map(entropy, windows)), abs=1e-9)


def test_entropy_scan_flags_unknown_keys_and_ignores_benign_strings(spark):
    secrets = [
        RANDOM_KEY,
        "x" * 500 + RANDOM_KEY + "x" * 500,
        "9F86D081884C7D659A2FEAA0C55AD015",
    ]
    benign = [
        "3f2b8c1e-7d4a-4e69-b05c-a91d6f08e273",
        f"{RANDOM_KEY}EXAMPLE",
        "QuickBrownFoxJumpsOverLazyDog",
        "usr/lib/python/packages/quiz_view",
        "ab12" * 20,
    ]
    rows = [(n, f"é {word}.") for n, word in enumerate(secrets + benign)]
    result = scan_secrets(make_text_df(spark, rows)).collect()
    flagged = [
        row.text[span.start : span.end]
        for row in result
        for span in row.secrets
        if span.kind == "entropy"
    ]
    assert flagged == secrets


def test_empty_input_returns_no_rows(spark, empty_dir):
    assert scan_documents_for_secrets(spark, empty_dir).collect() == []
