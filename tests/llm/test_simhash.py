import itertools
import random
import re
from collections import Counter

import pytest
import xxhash

from bitsieve.llm.components import connected_components
from bitsieve.llm.queries import group_near_duplicates
from bitsieve.llm.simhash import find_near_duplicate_edges, cluster_by_simhash
from tests.llm.samples import edge_case_rows, make_text_df


def reference_fingerprint(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [
        " ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [f"{xxhash.xxh64_intdigest(x.encode(), 42):064b}" for x in shingles]
    return int(
        "0" + "".join("01"[2 * x.count("1") > len(hashes)] for x in zip(*hashes)), 2
    )


def reference_components(edges):
    groups = {}
    for a, b in edges:
        small, large = sorted(
            (groups.setdefault(a, {a}), groups.setdefault(b, {b})), key=len
        )
        if small is not large:
            large |= small
            groups.update(dict.fromkeys(small, large))
    return {node: min(group) for node, group in groups.items()}


def hamming_distance(a, b):
    return ((a ^ b) % 2**64).bit_count()


def flip_bits(fingerprint, bits):
    return (fingerprint + 2**63 ^ sum(1 << bit for bit in bits)) - 2**63


def test_near_duplicate_groups_match_brute_force(spark, corpus_dir, documents):
    hashes = {
        doc_id: reference_fingerprint(row["text"]) for doc_id, row in documents.items()
    }
    pairs = itertools.combinations_with_replacement(hashes, 2)
    roots = reference_components(
        (a, b) for a, b in pairs if hamming_distance(hashes[a], hashes[b]) <= 4
    )
    assert any(hashes[doc_id] != hashes[root] for doc_id, root in roots.items())
    assert sorted(group_near_duplicates(spark, corpus_dir).collect()) == sorted(
        (doc_id, f"{fingerprint:016x}", roots[doc_id])
        for doc_id, fingerprint in hashes.items()
    )


@pytest.mark.parametrize(
    ("max_distance", "cell_homes"), [(0, 2048), (3, 2048), (4, 2), (5, 64)]
)
def test_edges_preserve_components_with_skewed_fingerprints(
    spark, max_distance, cell_homes
):
    rng = random.Random(max_distance)
    hashes = {rng.randrange(-(2**63), 2**63) for _ in range(300)}
    hashes |= {flip_bits(x, rng.sample(range(64), rng.randint(3, 6))) for x in hashes}
    for bit_range in (range(34), range(30, 64)):
        hashes |= {
            flip_bits(-1, rng.sample(bit_range, rng.randint(3, 7))) for _ in range(250)
        }
    df = spark.createDataFrame(
        [(fingerprint,) for fingerprint in hashes], "fingerprint long"
    )
    near_pairs = [
        pair
        for pair in itertools.combinations(hashes, 2)
        if hamming_distance(*pair) <= max_distance
    ]
    edges = find_near_duplicate_edges(df, max_distance, cell_homes).collect()
    assert reference_components(edges) == reference_components(near_pairs)


def test_dense_cluster_is_connected_without_emitting_all_pairs(spark):
    cluster = [
        (flip_bits(12345, bits),) for bits in itertools.combinations(range(64), 2)
    ]
    edges = find_near_duplicate_edges(
        spark.createDataFrame(cluster, "fingerprint long"), 4
    ).collect()
    assert (
        len(edges) < 10 * len(cluster)
        and len(set(reference_components(edges).values())) == 1
    )


def test_connected_components_with_long_chains_and_a_hub(spark):
    shuffled = random.Random(0).sample(range(-1000, 1000), 2000)
    edges = [*itertools.pairwise(shuffled), *itertools.pairwise(range(2000, 3000))]
    edges += [(9999, n) for n in range(5000, 7000)] + [
        (8, 8),
        (4000, 4000),
        (5000, 9999),
    ]
    result = connected_components(
        spark.createDataFrame(edges, "a long, b long")
    ).collect()
    assert sorted(result) == sorted(
        x for x in reference_components(edges).items() if x[0] != x[1]
    )


def test_edge_case_inputs_produce_one_row_each(spark):
    result = cluster_by_simhash(make_text_df(spark, edge_case_rows())).collect()
    assert Counter((row.doc_id, row.fingerprint % 2**64) for row in result) == Counter(
        (doc_id, reference_fingerprint(text)) for doc_id, text in edge_case_rows()
    )
    assert {row.component_id for row in result if row.fingerprint == 0} == {0}
    assert {row.component_id for row in result if row.doc_id is None} == {4, None}


def test_empty_input_returns_no_groups(spark, empty_dir):
    assert group_near_duplicates(spark, empty_dir).collect() == []
