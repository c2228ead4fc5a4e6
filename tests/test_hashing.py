from itertools import islice

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from bitsieve.functions.hashing import bit_position, hash_chain
from bitsieve.functions.long_keys import murmur3_chain
from bitsieve.functions.murmur import SCHEMES, iter_chained_hashes, positions
from tests import bruteforce
from tests.awkward import EDGE_CASE_IDS
from tests.frames import make_df, collect_tuples

KNOWN_CHAINS = {
    "murmur3": {
        "": [0, 0, 0],
        "tt000001": [-956248719, -453660220, -1336966925],
        "tt0000001": [-574690686, -2107971309, -1321082628],
        "tt10000001": [580351599, -302718154, -2133705422],
        "tt100000012": [-1512330868, 422033672, 1619736959],
        "café": [605818632, 531582215, -1858219644],
    },
    "murmur2": {
        "": [0, 0, 0],
        "tt000001": [494305055, -354753808, -824234141],
        "tt0000001": [-471537376, -471955235, 1975765892],
        "tt10000001": [-262909612, -2008619050, 1465974079],
        "tt100000012": [1294364735, -763412863, 1460178829],
        "café": [-1650953116, -1951435555, -53006841],
    },
}


def compute_hash_chains(keys: pa.Array, scheme: str, k: int = 3) -> list[list[int]]:
    return np.stack(list(islice(iter_chained_hashes(keys, scheme), k)), axis=1).tolist()


@pytest.mark.parametrize("scheme", SCHEMES)
def test_hash_chains_match_known_values(spark, scheme):
    df = make_df(spark, [(key,) for key in [*KNOWN_CHAINS[scheme], None]], "key string")
    result = dict(
        collect_tuples(df.select("key", hash_chain("key", scheme, 3).alias("hashes")))
    )
    assert result == KNOWN_CHAINS[scheme] | {None: None}


@pytest.mark.parametrize("scheme", SCHEMES)
@settings(deadline=None, max_examples=60, database=None)
@given(keys=st.lists(st.text(max_size=40), max_size=80), skipped=st.integers(0, 3))
def test_vectorized_hashing_matches_scalar_reference(scheme, keys, skipped):
    batch = pa.array(keys, pa.string())[skipped:]
    assert compute_hash_chains(batch, scheme) == [
        bruteforce.reference_hash_chain(key, scheme, 3) for key in keys[skipped:]
    ]


@pytest.mark.parametrize("scheme", SCHEMES)
def test_variable_length_keys_are_hashed_without_truncation(scheme):
    keys = ["é" * (length % 3) + "x" * length for length in range(300)] + [
        "ab" * 20_000
    ]
    assert compute_hash_chains(pa.array(keys), scheme) == [
        bruteforce.reference_hash_chain(key, scheme, 3) for key in keys
    ]


def test_murmur3_chain_matches_reference_without_python_udf(spark, capsys):
    keys = {
        "x" * length + "é😀\x00"[:tail] for length in range(70) for tail in range(4)
    }
    keys |= {*EDGE_CASE_IDS, "ab" * 20_000 + "é!"}
    df = make_df(spark, [(key,) for key in [*keys, None]], "key string").repartition(2)
    hashed_df = df.select("key", murmur3_chain("key", 7).alias("hashes"))
    expected = {key: bruteforce.reference_hash_chain(key, "murmur3", 7) for key in keys}
    assert dict(collect_tuples(hashed_df)) == expected | {None: None}
    hashed_df.explain()
    assert "Python" not in capsys.readouterr().out


def test_hashes_match_java_libraries(spark):
    hadoop = spark._jvm.org.apache.hadoop.util.hash.MurmurHash.getInstance()
    codec = spark._jvm.org.apache.commons.codec.digest.MurmurHash3
    java_hashers = {
        "murmur2": hadoop.hash,
        "murmur3": lambda data, seed: codec.hash32x86(data, 0, len(data), seed),
    }
    for scheme, java_hash in java_hashers.items():
        for key, (first, second) in zip(
            EDGE_CASE_IDS, compute_hash_chains(pa.array(EDGE_CASE_IDS), scheme, 2)
        ):
            assert (first, second) == (
                java_hash(key.encode(), 0),
                java_hash(key.encode(), first),
            )


@pytest.mark.parametrize(
    ("scheme", "expected"), [("murmur2", [2, 2, 3, 0]), ("murmur3", [3, 2, 2, 0])]
)
def test_bit_positions_of_negative_and_extreme_hashes(spark, scheme, expected):
    hashes = [-7, 7, -(2**31), -5]
    assert positions(np.int32(hashes), np.int32([5] * 4), scheme).tolist() == expected
    columns = [bit_position(lit(value), 5, scheme) for value in hashes]
    assert list(spark.range(1).select(columns).first()) == expected


def test_numeric_keys_are_hashed_as_strings_with_per_row_chain_length(spark):
    hashed_df = spark.range(4).select(
        "id", hash_chain("id", "murmur3", col("id")).alias("hashes")
    )
    assert collect_tuples(hashed_df) == [
        (n, bruteforce.reference_hash_chain(str(n), "murmur3", n)) for n in range(4)
    ]


def test_rejects_unknown_hash_scheme():
    with pytest.raises(ValueError, match="scheme"):
        hash_chain("key", "Murmur3", 1)
