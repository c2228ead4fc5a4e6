import math
import re
import zlib
from collections import Counter
from unittest.mock import Mock

import numpy as np
import pytest

from bitsieve.llm.language import fit_languages, grams, identify_languages, kneser_ney
from bitsieve.llm.language.gram_table import NgramTable
from bitsieve.llm.queries import identify_document_languages
from tests.llm.samples import (
    edge_case_rows,
    get_physical_plan,
    random_text,
    make_text_df,
    with_conflicting_columns,
)

LETTERS = {"soft": "aeinorst", "hard": "uoykzgbt"}


def reference_ngrams(text):
    padded = (f"   {word} " for word in re.findall("[a-z]+", text.lower()))
    return [word[i : i + 4] for word in padded for i in range(len(word) - 3)]


def reference_probability(ngram, counts):
    """Compute the interpolated Kneser-Ney probability directly from its definition."""
    if not ngram:
        return 2**-16
    lower_order_prob = reference_probability(
        ngram[1:], Counter(observed[1:] for observed in counts)
    )
    context_counts = [
        count for observed, count in counts.items() if observed[:-1] == ngram[:-1]
    ]
    if not context_counts:
        return lower_order_prob
    return (
        max(counts[ngram] - 0.75, 0) + 0.75 * len(context_counts) * lower_order_prob
    ) / sum(context_counts)


@pytest.fixture(scope="module")
def counts(spark):
    rows = [("soft", random_text(40, seed).title() + ",  1") for seed in range(5)]
    return kneser_ney.count_ngrams(
        spark.createDataFrame(rows, "label string, text string")
    )


def test_cross_entropy_matches_reference_across_windows(counts, monkeypatch):
    model = kneser_ney.estimate(counts, 10**6)["soft"]
    train_counts = Counter(
        ngram for seed in range(5) for ngram in reference_ngrams(random_text(40, seed))
    )
    texts = [random_text(20, 0), "...Zany  quiz!", "", random_text(20, 77)]
    monkeypatch.setattr(grams, "_WINDOW", 7)
    entropies, symbol_counts = kneser_ney.compute_cross_entropies(texts, [model])
    assert list(symbol_counts) == [len(reference_ngrams(text)) for text in texts]
    assert list(entropies[:, 0] * symbol_counts) == pytest.approx(
        [
            sum(
                -math.log2(reference_probability(x, train_counts))
                for x in reference_ngrams(text)
            )
            for text in texts
        ]
    )


def test_ngram_lookups_are_cached_across_windows(counts, monkeypatch):
    model = kneser_ney.estimate(counts, 10**6)["soft"]
    original_lookup = kneser_ney._looked_up
    monkeypatch.setattr(grams, "_WINDOW", 1000)

    def count_lookups(num_copies):
        monkeypatch.setattr(
            kneser_ney, "_looked_up", lookup_spy := Mock(wraps=original_lookup)
        )
        kneser_ney.compute_cross_entropies([random_text(40, 0)] * num_copies, [model])
        return sum(len(call.args[0]) for call in lookup_spy.call_args_list)

    assert count_lookups(100) == count_lookups(1) > 0


def test_cost_cache_resets_when_full_without_changing_scores(counts, monkeypatch):
    models = [
        kneser_ney.estimate(counts, max_ngrams)["soft"] for max_ngrams in (10**6, 150)
    ]
    texts = [random_text(60, seed, "aeinorst\ud7a3") for seed in range(20)]
    expected, _ = kneser_ney.compute_cross_entropies(texts, models)
    monkeypatch.setattr(kneser_ney, "_MOST_HELD_COSTS", 256)
    cost_cache = NgramTable(len(models))
    for text, entropies in zip(texts, expected):
        assert kneser_ney.compute_cross_entropies([text], models, cost_cache)[0][
            0
        ] == pytest.approx(entropies)
        assert cost_cache.values.size <= 256


@pytest.mark.parametrize("most_held", [300, 10**6])
def test_ngram_counts_are_exact_regardless_of_task_buffer_size(
    spark, monkeypatch, most_held
):
    monkeypatch.setattr(grams, "_WINDOW", 100)
    monkeypatch.setattr(kneser_ney, "_MOST_HELD_GRAMS", most_held)
    rows = [
        (lang, random_text(40, n, alphabet))
        for lang, alphabet in LETTERS.items()
        for n in range(20)
    ]
    rows += [("digits", "123"), ("soft", "")]
    ngram_counts = kneser_ney.count_ngrams(
        spark.createDataFrame(rows, "label string, text string")
    )
    assert {
        (label, ngram.to_bytes(8, "big").decode("utf-16-be")): count
        for label, ngram, count in ngram_counts.collect()
    } == Counter(
        (label, ngram) for label, text in rows for ngram in reference_ngrams(text)
    )


def test_pruned_model_respects_size_limit_and_sums_to_one(counts):
    model = kneser_ney.estimate(counts, 150)["soft"]
    assert 50 < len(model[0]) <= 150
    context = int.from_bytes("  a".encode("utf-16-be"), "big") << 16
    assert kneser_ney.ngram_probabilities(
        context + np.arange(2**16), model
    ).sum() == pytest.approx(1)


def test_identifies_language_of_held_out_documents(spark, corpus_dir, documents):
    rows = identify_document_languages(spark, corpus_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(documents)
    for row in rows:
        assert row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2)
        has_letters = any(map(str.isalpha, documents[row.doc_id]["text"] or ""))
        assert (row.lang_pred != "und") == has_letters and 0 <= row.score <= 1
    held_out_rows = [
        row for row in rows if row.held_out and documents[row.doc_id]["lang"]
    ]
    assert (
        np.mean(
            [row.lang_pred == documents[row.doc_id]["lang"] for row in held_out_rows]
        )
        > 0.97
    )
    assert np.mean([row.rejected for row in held_out_rows]) < 0.02


def test_rejects_unknown_languages_and_non_alphabetic_texts(spark):
    rows = [
        (random_text(80, n, alphabet), lang)
        for lang, alphabet in LETTERS.items()
        for n in range(90)
    ]
    rows += [(None, "soft"), ("123", "digits"), ("unlabelled", None), rows[0]]
    train_df = with_conflicting_columns(
        spark.createDataFrame(rows, "text string, lang string")
    )
    identifier = fit_languages(train_df)
    assert list(identifier.models) == ["hard", "soft"]

    eval_rows = [
        (100, random_text(50, 999, LETTERS["hard"])),
        (101, random_text(50, 0, "абвгде")),
    ]
    eval_rows += edge_case_rows()
    result = identify_languages(make_text_df(spark, eval_rows), identifier)
    predictions = {row.doc_id: row for row in result.collect()}
    assert [
        (predictions[n].lang_pred, predictions[n].rejected) for n in (100, 12, 0, 1, 10)
    ] == [
        ("hard", False),
        ("soft", False),
        *[("und", True)] * 3,
    ]
    assert (
        predictions[101].rejected
        and predictions[101].score < 0.01 < 0.9 < predictions[100].score
    )
    assert result.count() == len(eval_rows)
    assert get_physical_plan(result.where("NOT rejected")).count("ArrowEvalPython") == 1


def test_empty_training_set_predicts_undetermined_without_rejecting(spark, empty_dir):
    identifier = fit_languages(spark.read.parquet(f"{empty_dir}/documents.parquet"))
    prediction = identify_languages(
        make_text_df(spark, [(1, "text")]), identifier
    ).first()
    assert (prediction.lang_pred, prediction.score, prediction.rejected) == (
        "und",
        0,
        False,
    )
    assert identify_document_languages(spark, empty_dir).collect() == []
