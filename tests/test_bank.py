"""Property-based tests comparing the per-task FilterBank with a pure Python reference."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from bitsieve.functions.murmur import SCHEMES
from bitsieve.plans.bank import FilterBank
from tests.bruteforce import ReferenceFilter

KINDS = st.sampled_from(["", "film", "Film"])
ROWS = st.lists(
    st.tuples(st.none() | st.text(max_size=9), st.none() | KINDS), max_size=40
)
SHAPES = st.lists(
    st.tuples(
        KINDS,
        st.sampled_from(SCHEMES),
        st.sampled_from([0, 1, 7, 63, 64, 65, 32_768, 40_000]),
        st.integers(1, 5),
    ),
    max_size=6,
)


def make_record_batch(rows: list[tuple], **types: pa.DataType) -> pa.RecordBatch:
    """Build a record batch and round-trip it through Arrow IPC to mimic task input."""
    schema = pa.schema(types)
    batch = pa.RecordBatch.from_pylist([dict(zip(types, row)) for row in rows], schema)
    return pa.ipc.read_record_batch(batch.serialize(), schema)


def make_shapes_table(shapes: list[tuple]) -> pa.Table:
    rows = [(filter_id, *shape) for filter_id, shape in enumerate(shapes)]
    string, int64 = pa.string(), pa.int64()
    return pa.table(
        make_record_batch(rows, no=int64, kind=string, scheme=string, m=int64, k=int64)
    )


@pytest.mark.parametrize("on", [[], ["kind"]])
@settings(deadline=None, max_examples=150, database=None)
@given(shapes=SHAPES, held=ROWS, others=ROWS)
def test_filter_bank_matches_reference_filters(on, shapes, held, others):
    def get_filter_ids(key: str | None, kind: str | None) -> list[int]:
        matching_ids = [
            i for i, shape in enumerate(shapes) if not on or shape[0] == kind
        ]
        return [] if key is None else matching_ids

    references = [
        ReferenceFilter(
            (row[0] for row in held if i in get_filter_ids(*row)), m, k, scheme
        )
        for i, (_, scheme, m, k) in enumerate(shapes)
    ]
    bank = FilterBank(make_shapes_table(shapes), None, "key", on)
    bank.add(make_record_batch(held, key=pa.string(), kind=pa.string()))

    set_bits = {
        (page["no"], 32_768 * page["page"] + 8 * start + bit)
        for page in bank.pages().to_pylist()
        for start in range(0, len(page["bits"]), 8)
        if (word := int.from_bytes(page["bits"][start : start + 8], "big"))
        for bit in range(64)
        if word >> bit & 1
    }
    assert set_bits == {
        (i, pos) for i, ref in enumerate(references) for pos in ref.bits
    }

    rows = held + others
    probe_batch = make_record_batch(rows, key=pa.string(), kind=pa.string())
    hits = [
        [i for i in get_filter_ids(*row) if row[0] in references[i]] for row in rows
    ]
    result = bank.accepting(probe_batch, ["no"]).to_pylist()
    assert [sorted(hit["no"] for hit in row) for row in result] == hits
    expected = [
        bool(hit_ids) if get_filter_ids(*row) else None
        for row, hit_ids in zip(rows, hits)
    ]
    assert bank.accepts(probe_batch).to_pylist() == expected

    counts = {
        row["no"]: row
        for row in bank.tally([probe_batch], other_than="kind").to_pylist()
    }
    for i, (kind, *_) in enumerate(shapes):
        tested_keys = [
            row[0] for row in rows if i in get_filter_ids(*row) and row[1] != kind
        ]
        filter_counts = counts.get(i, {"tested": 0, "accepted": 0})
        assert filter_counts["tested"] == len(tested_keys)
        assert filter_counts["accepted"] == sum(
            key in references[i] for key in tested_keys
        )


def test_probe_does_not_hang_with_extreme_hash_count():
    shapes = make_shapes_table(
        [(kind, "murmur2", 3, 2**31 - 1) for kind in ("full", "partly")]
    )
    words = np.array([0b111, 0b110], ">i8")
    bank = FilterBank(shapes, words.view(np.uint8), "key", ["kind"])
    probe_batch = make_record_batch(
        [("a", "full"), ("a", "partly")], key=pa.string(), kind=pa.string()
    )
    assert bank.accepts(probe_batch).to_pylist() == [True, False]


@pytest.mark.parametrize("scheme", SCHEMES)
def test_cyclic_hash_chain_terminates_early(scheme):
    bank = FilterBank(
        make_shapes_table([("", scheme, 1000, 2**31 - 1)]), None, "key", []
    )
    bank.add(make_record_batch([("",)], key=pa.string()))
    assert bank.accepts(
        make_record_batch([("",), ("a",)], key=pa.string())
    ).to_pylist() == [True, False]


def test_rejects_filter_larger_than_hash_range():
    with pytest.raises(ValueError, match="more than"):
        FilterBank(make_shapes_table([("", "murmur3", 2**31, 1)]), None, "key", [])
