import math
import random

import pandas as pd
import pytest

from bitsieve.analyses.learned import (
    LearnedFilter,
    label_titles,
    fit_learned_filter,
    find_min_threshold,
    build_score_band_filters,
)
from bitsieve.queries.designs import learned_filter, learned_score_band_filters
from bitsieve.queries.inputs import read_valid_ratings
from bitsieve.sources.filter_table import load_filters
from bitsieve.sources.tables import SCHEMAS, read_table
from tests.awkward import EDGE_CASE_IDS
from tests.bruteforce import reference_hash_chain, build_sized_filter
from tests.frames import make_df, collect_tuples


def area_under_roc(scores: pd.Series, is_member: pd.Series) -> float:
    n_pos, n_neg = is_member.sum(), (~is_member).sum()
    return (scores.rank()[is_member].sum() - n_pos * (n_pos + 1) / 2) / (n_pos * n_neg)


@pytest.fixture(scope="module")
def answers(spark, data_root) -> pd.DataFrame:
    data_dir = data_root / "sf0.01"
    catalog = pd.read_parquet(data_dir / "title_catalog.parquet").fillna({"kind": "?"})
    return (
        learned_filter(spark, str(data_dir))
        .toArrow()
        .to_pandas()
        .merge(catalog, on="title_id")
    )


def test_model_auc_exceeds_kind_baseline_on_holdout_set(answers):
    training = answers[~answers.held_out]
    held_out = answers[answers.held_out]
    baseline_scores = held_out.kind.map(
        training.groupby("kind").is_member.mean()
    ).fillna(0.5)
    baseline_auc = area_under_roc(baseline_scores, held_out.is_member)
    assert area_under_roc(held_out.score, held_out.is_member) > baseline_auc


def test_predictions_match_score_threshold_and_backup_filter(answers):
    held_out = [
        reference_hash_chain(key, "murmur2", 1)[0] % 5 == 0 for key in answers.title_id
    ]
    assert list(answers.held_out) == held_out
    negative_scores = sorted(
        answers.score[~answers.held_out & ~answers.is_member], reverse=True
    )
    assert answers.by_model.equals(
        answers.score > negative_scores[len(negative_scores) // 5]
    )
    backup = build_sized_filter(
        answers.title_id[answers.is_member & ~answers.by_model], 0.25
    )
    assert answers.accepted.equals(
        answers.by_model | answers.title_id.map(backup.__contains__)
    )
    assert answers.accepted[answers.is_member].all()


def test_learned_filter_round_trip_with_single_class_and_no_features(spark, tmp_path):
    catalog = make_df(
        spark, [(key,) for key in EDGE_CASE_IDS], SCHEMAS["title_catalog"]
    )
    titles = label_titles(catalog, make_df(spark, [(key, 9) for key in EDGE_CASE_IDS]))
    fitted = fit_learned_filter(titles, str(tmp_path))
    loaded = LearnedFilter.load(spark, str(tmp_path)).answer(titles)
    assert collect_tuples(loaded, *fitted.columns) == collect_tuples(fitted)
    assert all(0 <= row.score <= 1 and row.accepted for row in fitted.collect())


@pytest.mark.parametrize(
    "scores",
    [
        [0.5 + random.Random(seed).random() * 1e-9 for seed in range(500)] + [0.0, 1.0],
        [0.25] * 7 + [0.75] * 2,
        [0.25] * 8 + [0.75] * 2,
        [1.0],
        [],
    ],
)
def test_find_min_threshold_is_exact(spark, scores):
    expected = sorted(scores, reverse=True)[len(scores) // 5] if scores else -math.inf
    assert (
        find_min_threshold(make_df(spark, zip(scores), "score double"), 0.2) == expected
    )


def test_score_bands_have_fewer_false_positives_than_same_size_filter(spark, data_root):
    bands = (
        learned_score_band_filters(spark, str(data_root / "sf0.01"))
        .toArrow()
        .to_pandas()
    )
    assert bands.m.sum() <= 4 * bands.n.sum()
    assert bands.false_negatives.sum() == 0
    assert bands.false_positives.sum() < bands.plain_false_positives.sum()


def test_oversized_bands_are_split_into_slices(spark, data_root, tmp_path):
    data_dir = str(data_root / "sf0.01")
    catalog, lookups = (
        read_table(spark, data_dir, name) for name in ("title_catalog", "title_lookups")
    )
    ratings = read_valid_ratings(spark, data_dir)
    report = build_score_band_filters(
        catalog, ratings, lookups, str(tmp_path), slice_bits=256
    )
    bands = report.toArrow().to_pandas()
    assert bands.false_negatives.sum() == 0 and bands.m.max() > 3 * 256
    assert bands.false_positives.sum() < 0.25 * bands.negatives.sum()
    assert load_filters(spark, f"{tmp_path}/filters").where("m > 256").isEmpty()
