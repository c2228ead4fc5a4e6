import itertools

import numpy as np
import pytest

from bitsieve.llm.cover_tree import CoverTree, DualTreeSearch
from bitsieve.llm.queries import find_nearest_embeddings
from bitsieve.llm.statements import NEAREST_EMBEDDINGS_SQL
from bitsieve.llm.top_k import top_k_inner_products
from tests.comparing import assert_same_rows, run_sql
from tests.llm.samples import with_conflicting_columns


def reference_top_k(queries, data, k):
    def rank_neighbours(query_id, query):
        scores = (
            (-sum(a * b for a, b in zip(query, x)), n) for n, x in data if n != query_id
        )
        return [(query_id, i + 1, n, -x) for i, (x, n) in enumerate(sorted(scores)[:k])]

    return sorted(row for query in queries for row in rank_neighbours(*query))


def table(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "vec_id long, vector array<long>")
    )


def make_clustered_vectors(count):
    rng = np.random.default_rng(0)
    centres = rng.integers(-500, 500, (40, 16))
    return centres[rng.integers(40, size=count)] + rng.integers(-9, 9, (count, 16))


def test_nearest_embeddings_match_reference_sql(spark, corpus_dir):
    expected = run_sql(NEAREST_EMBEDDINGS_SQL, corpus_dir)
    assert_same_rows(find_nearest_embeddings(spark, corpus_dir), expected)


@pytest.mark.parametrize("reach", [2, 1000, 2**30])
def test_handles_ties_duplicates_and_large_values_across_blocks(spark, reach):
    vectors = np.random.default_rng(reach).integers(-reach, reach, (900, 3))
    vectors[::3] = vectors[0]
    data = list(enumerate(vectors.tolist(), -450))
    result = top_k_inner_products(
        table(spark, data[::4]), table(spark, data), 5, block_rows=150
    )
    assert sorted(result.collect()) == reference_top_k(data[::4], data, 5)


def test_handles_short_vectors_duplicates_and_nulls(spark):
    valid_rows = [(1, [1, 2, 3]), (2, [-5]), (3, []), (2, [-5])]
    df = table(spark, [*valid_rows, (None, [9, 9, 9]), (4, None), (5, [1, None])])
    result = top_k_inner_products(df, df, 5).collect()
    assert sorted(result) == reference_top_k(valid_rows[:3], valid_rows, 5)


def test_cover_tree_satisfies_nesting_separation_and_covering_invariants():
    tree = CoverTree(np.arange(3000), make_clustered_vectors(3000))
    for node in np.flatnonzero(~tree.is_leaf):
        children = tree.children(np.array([node]))
        assert list(tree.members(children)) == list(
            range(tree.start[node], tree.end[node])
        )
        assert tree.radius[children].max() < tree.radius[node]
        for a, b in itertools.combinations(tree.points[tree.start[children]], 2):
            assert np.linalg.norm(a - b) > tree.radius[children].max()


def test_most_pairs_of_clustered_vectors_are_pruned():
    ids = np.arange(20_000)
    vectors = make_clustered_vectors(20_000)
    search = DualTreeSearch(
        CoverTree(ids[::50], vectors[::50]), CoverTree(ids, vectors), 5
    )
    scores = vectors[::50] @ vectors.T
    scores[np.arange(400), ids[::50]] = scores.min()
    assert sorted(search.matches()["score"]) == sorted(np.sort(scores)[:, -5:].ravel())
    assert search.scored < 0.2 * scores.size


def test_empty_input_returns_no_neighbours(spark, empty_dir):
    assert find_nearest_embeddings(spark, empty_dir).collect() == []


@pytest.mark.parametrize("size", [2**10, 2**11, 2**12, 2**24, 2**26, 2**29])
def test_scores_keep_integer_precision_across_magnitudes(size):
    ids = np.arange(600)
    vectors = np.column_stack(
        [np.full((600, 3), size), np.random.default_rng(0).permutation(600)]
    )
    queries = np.array([[size, size, size, 1]])
    trees = CoverTree(np.array([-1]), queries), CoverTree(ids, vectors, 8)
    scores = (vectors @ queries[0]).tolist()
    assert (
        DualTreeSearch(*trees, 5).matches()["score"].tolist() == sorted(scores)[:-6:-1]
    )
