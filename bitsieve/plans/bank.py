"""In-memory Bloom filters that a single task inserts into or probes.

Keys must be sent to Python for hashing. Setting or testing their bits in the same pass means that
only pages or results are returned to the JVM, instead of one row per key, filter and hash.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from bitsieve.functions.bits import PAGE_BYTES, WORD_BITS, WORD_BYTES
from bitsieve.functions.formulas import MAX_BITS
from bitsieve.functions.murmur import validate_scheme, iter_chained_hashes, positions

# Above this many hashes, two early exits are checked: a saturated filter accepts every key, and a
# hash chain that has completed a cycle yields no new positions.
_CYCLE_CHECK_THRESHOLD = 64
_HashSteps = Iterator[tuple[np.ndarray, np.ndarray | None]]


def byte_sizes(shapes: pa.Table) -> np.ndarray:
    """Return each filter's size in bytes, rounded up to whole words."""
    return -(-shapes["m"].to_numpy().astype(np.int64) // WORD_BITS) * WORD_BYTES


def page_counts(shapes: pa.Table) -> np.ndarray:
    """Return the number of pages (filter table rows) for each filter."""
    return np.maximum(-(-byte_sizes(shapes) // PAGE_BYTES), 1)


def concat_pages(pages: pa.Table) -> tuple[pa.Table, np.ndarray]:
    """Concatenate filter pages, returning one shape row per filter and one contiguous buffer."""
    shape_cols = [name for name in pages.column_names if name not in ("page", "bits")]
    order = pc.sort_indices(
        pages, [(name, "ascending") for name in (*shape_cols, "page")]
    ).to_numpy()
    page_numbers = pages["page"].to_numpy()[order]
    shapes = pages.select(shape_cols).take(order[page_numbers == 0]).combine_chunks()
    bits = np.frombuffer(b"".join(pages["bits"].to_numpy()[order]), np.uint8)
    _, expected_page_numbers = _enumerate_pages(page_counts(shapes))
    if len(bits) != byte_sizes(shapes).sum() or not np.array_equal(
        page_numbers, expected_page_numbers
    ):
        raise ValueError("the filter table has missing, repeated or cut pages")
    return shapes, bits


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int = 2**20
) -> Iterator[pa.RecordBatch]:
    """Concatenate batches until they reach ``target_bytes``, to amortize NumPy call overhead."""
    pending, pending_bytes = [], 0
    for batch in batches:
        pending.append(batch)
        pending_bytes += batch.nbytes
        if pending_bytes >= target_bytes:
            yield pa.concat_batches(pending)
            pending, pending_bytes = [], 0
    if pending:
        yield pa.concat_batches(pending)


class _Probes(NamedTuple):
    """Pairs of batch row index and filter slot. ``slot`` is a scalar if all rows share it."""

    row: np.ndarray
    slot: np.ndarray

    def where(self, mask: np.ndarray) -> _Probes:
        (indices,) = (mask if mask.ndim else np.full(len(self.row), mask)).nonzero()
        return _Probes(
            _take_unchecked(self.row, indices),
            _take_unchecked(self.slot, indices) if self.slot.ndim else self.slot,
        )

    def slots(self) -> np.ndarray:
        return np.full(len(self.row), self.slot)


class FilterBank:
    """Filters stored in one contiguous byte array; a filter's *slot* is its index in ``shapes``.

    A row's *family* is the set of filters that match it on the join columns ``on``: one filter when
    ``on`` names all group columns, and every filter when it is empty.
    """

    def __init__(
        self, shapes: pa.Table, bits: np.ndarray | None, key: str, on: Sequence[str]
    ):
        if shapes["m"].to_numpy().max(initial=0) > MAX_BITS:
            raise ValueError(f"a filter cannot have more than {MAX_BITS} bits")
        self.shapes = shapes
        self._key = key
        self._sizes = byte_sizes(shapes)
        self._start = self._sizes.cumsum() - self._sizes
        self._bits = np.zeros(self._sizes.sum(), np.uint8) if bits is None else bits
        self._m = shapes["m"].to_numpy().astype(np.float64)
        self._k = np.where(self._m > 0, shapes["k"].to_numpy(), 0)
        for slot in np.flatnonzero(self._k > _CYCLE_CHECK_THRESHOLD):
            filter_bits = self._bits[self._start[slot] :][: self._sizes[slot]]
            if np.bitwise_count(filter_bits).sum() == self._m[slot]:
                self._k[slot] = 1
        self._last_steps = set(np.unique(self._k).tolist())

        self._values = {name: shapes[name].unique().drop_null() for name in on}
        family_ids = self._family_of(shapes)
        self._by_scheme = {}
        for scheme in shapes["scheme"].unique().to_pylist():
            slots = np.flatnonzero(
                (family_ids >= 0) & pc.equal(shapes["scheme"], scheme).to_numpy()
            )
            slots = slots[np.argsort(family_ids[slots])]
            self._by_scheme[validate_scheme(scheme)] = slots, family_ids[slots]

    def add(self, batch: pa.RecordBatch) -> None:
        """Insert each row's key into every matching filter."""
        for probes, scheme, hash_steps in self._meetings(batch):
            for step in itertools.count():
                if step in self._last_steps:
                    probes = probes.where(_take_unchecked(self._k, probes.slot) > step)
                if not len(probes.row):
                    break
                hashes, has_cycled = next(hash_steps)
                self._set(*self._locate(probes, scheme, hashes))
                if has_cycled is not None:
                    probes = probes.where(~_take_unchecked(has_cycled, probes.row))

    def pages(self) -> pa.Table:
        """Return the pages with at least one set bit, as filter table rows."""
        slots, page_numbers = _enumerate_pages(
            page_counts(self.shapes) * (self._sizes > 0)
        )
        starts = self._start[slots] + page_numbers * PAGE_BYTES
        offsets = pa.array(np.append(starts, len(self._bits)), pa.int32()).buffers()[1]
        buffers = [None, offsets, pa.py_buffer(self._bits)]
        table = self.shapes.take(slots).append_column(
            "page", pa.array(page_numbers, pa.int32())
        )
        table = table.append_column(
            "bits", pa.Array.from_buffers(pa.binary(), len(slots), buffers)
        )
        words = self._bits.view(np.uint64)
        return table.filter(np.bitwise_or.reduceat(words, starts // WORD_BYTES) != 0)

    def accepts(self, batch: pa.RecordBatch) -> pa.Array:
        """Return whether any matching filter accepts each row's key, or null if none matches."""
        unmatched = np.ones(batch.num_rows, bool)
        accepted = np.zeros(batch.num_rows, bool)
        for probes, scheme, hash_steps in self._meetings(batch):
            unmatched[probes.row] = False
            for hits in self._sift(probes, scheme, hash_steps):
                accepted[hits.row] = True
        return pa.array(accepted, mask=unmatched)

    def accepting(self, batch: pa.RecordBatch, names: Sequence[str]) -> pa.Array:
        """Return a list per row with the ``names`` columns of every filter that accepts its key."""
        hit_chunks = [_Probes(np.empty(0, int), np.empty(0, int))]
        for probe_args in self._meetings(batch):
            hit_chunks += self._sift(*probe_args)
        row_indices = np.concatenate([hits.row for hits in hit_chunks])
        slots = np.concatenate([hits.slots() for hits in hit_chunks])[
            np.argsort(row_indices, kind="stable")
        ]
        offsets = np.append(
            0, np.bincount(row_indices, minlength=batch.num_rows).cumsum()
        )
        fields = [self.shapes[name].take(slots).combine_chunks() for name in names]
        hit_structs = pa.StructArray.from_arrays(fields, names)
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), hit_structs)

    def tally(
        self, batches: Iterable[pa.RecordBatch], other_than: str | None
    ) -> pa.Table:
        """Return each probed filter's shape with its ``tested`` and ``accepted`` row counts.

        Each row skips the filters that match it on the ``other_than`` column.
        """
        tested, accepted = np.zeros((2, self.shapes.num_rows), np.int64)
        if other_than:
            dictionary = self.shapes[other_than].unique()
            filter_codes = _dictionary_encode(self.shapes[other_than], dictionary)
        for batch in coalesce_batches(batches):
            row_codes = (
                _dictionary_encode(batch[other_than], dictionary)
                if other_than
                else None
            )
            for probes, scheme, hash_steps in self._meetings(batch):
                if other_than:
                    probes = probes.where(
                        _take_unchecked(row_codes, probes.row)
                        != _take_unchecked(filter_codes, probes.slot)
                    )
                np.add.at(
                    tested, probes.slot, 1 if probes.slot.ndim else len(probes.row)
                )
                for hits in self._sift(probes, scheme, hash_steps):
                    np.add.at(accepted, hits.slots(), 1)
        table = self.shapes.append_column("tested", pa.array(tested))
        return table.append_column("accepted", pa.array(accepted)).filter(tested > 0)

    def _meetings(
        self, batch: pa.RecordBatch
    ) -> Iterator[tuple[_Probes, str, _HashSteps]]:
        """Yield probes per scheme for each row's first matching filter, then its second, etc."""
        keys = batch[self._key]
        row_family_ids = np.where(keys.is_valid(), self._family_of(batch), -1)
        for scheme, (slots, filter_family_ids) in self._by_scheme.items():
            first_match = filter_family_ids.searchsorted(row_family_ids)
            match_counts = (
                filter_family_ids.searchsorted(row_family_ids, "right") - first_match
            )
            shared_steps = itertools.tee(
                _detect_cycles(_iter_hash_steps(keys, scheme)),
                match_counts.max(initial=0),
            )
            for i, hash_steps in enumerate(shared_steps):
                row_indices = np.flatnonzero(match_counts > i)
                yield _Probes(
                    row_indices,
                    slots[first_match[row_indices] + i if self._values else i],
                ), scheme, hash_steps

    def _family_of(self, table: pa.Table | pa.RecordBatch) -> np.ndarray:
        """Encode each row's ``on`` values as one integer id, or -1 if any is null or unknown."""
        if not self._values:
            return np.zeros(table.num_rows, np.int64)
        codes = [
            _dictionary_encode(table[name], dictionary)
            for name, dictionary in self._values.items()
        ]
        dims = [len(dictionary) + 1 for dictionary in self._values.values()]
        is_known = np.min(codes, axis=0) >= 0
        return np.where(is_known, np.ravel_multi_index(codes, dims, mode="clip"), -1)

    def _sift(
        self, probes: _Probes, scheme: str, hash_steps: _HashSteps
    ) -> Iterator[_Probes]:
        """Yield the probes whose bits are all set, dropping the others at their first unset bit."""
        if 0 in self._last_steps:
            probes = probes.where(_take_unchecked(self._k, probes.slot) > 0)
        for step in itertools.count(1):
            if not len(probes.row):
                return
            hashes, has_cycled = next(hash_steps)
            byte_offsets, bitmasks = self._locate(probes, scheme, hashes)
            probes = probes.where(
                _take_unchecked(self._bits, byte_offsets) & bitmasks != 0
            )
            if step in self._last_steps or has_cycled is not None:
                finished = _take_unchecked(self._k, probes.slot) == step
                if has_cycled is not None:
                    finished = finished | _take_unchecked(has_cycled, probes.row)
                yield probes.where(finished)
                probes = probes.where(~finished)

    def _locate(
        self, probes: _Probes, scheme: str, hashes: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the byte offset and bitmask for each probe. ``^ 7`` makes the words big-endian."""
        pos = positions(
            _take_unchecked(hashes, probes.row),
            _take_unchecked(self._m, probes.slot),
            scheme,
        )
        return _take_unchecked(self._start, probes.slot) + ((pos >> 3) ^ 7), (
            1 << (pos & 7)
        ).astype(np.uint8)

    def _set(self, byte_offsets: np.ndarray, bitmasks: np.ndarray) -> None:
        """Set bits, retrying lost writes because NumPy keeps only one write per duplicate index."""
        while len(byte_offsets):
            self._bits[byte_offsets] = (
                _take_unchecked(self._bits, byte_offsets) | bitmasks
            )
            lost_writes = np.flatnonzero(
                _take_unchecked(self._bits, byte_offsets) & bitmasks == 0
            )
            byte_offsets = byte_offsets[lost_writes]
            bitmasks = bitmasks[lost_writes]


def _iter_hash_steps(keys: pa.Array, scheme: str) -> Iterator[np.ndarray]:
    """Iterate over the keys' hashes one step at a time. A list column holds precomputed hashes."""
    if not pa.types.is_list(keys.type):
        return iter_chained_hashes(keys, scheme)
    return (
        pc.list_element(keys, step).fill_null(0).to_numpy()
        for step in itertools.count()
    )


def _detect_cycles(hash_steps: Iterator[np.ndarray]) -> _HashSteps:
    """Yield each step's hashes and, past the threshold, a mask of keys whose chain has cycled.

    As in Brent's algorithm, hashes are compared with those from the latest power-of-two step.
    """
    saved_hashes = None
    for step, hashes in enumerate(hash_steps, 1):
        yield hashes, None if saved_hashes is None else hashes == saved_hashes
        if step >= _CYCLE_CHECK_THRESHOLD and step.bit_count() == 1:
            saved_hashes = hashes


def _take_unchecked(values: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Return ``values[indices]`` in a third of the time. The indices must be in bounds."""
    return values.take(indices, mode="wrap")


def _dictionary_encode(
    column: pa.Array | pa.ChunkedArray, dictionary: pa.Array
) -> np.ndarray:
    """Return each element's index in ``dictionary``, or -1 if it is absent."""
    return pc.index_in(column, value_set=dictionary).fill_null(-1).to_numpy()


def _enumerate_pages(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the slot and page number of every page, given each filter's page count."""
    slots = np.repeat(np.arange(len(counts)), counts)
    return slots, np.arange(len(slots)) - (counts.cumsum() - counts)[slots]
