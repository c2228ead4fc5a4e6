"""Character 4-grams packed into 64-bit integers: 16 bits per symbol, last symbol in the low bits.

A text's symbols are its lowercased letters and marks, with each run of other characters collapsed
to one space. An n-gram's context stops at the previous space, so words are modelled independently.
No symbol is zero, so n-grams of different lengths have distinct encodings. Shifting an n-gram right
gives its context, and masking it gives its suffixes.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator

import numpy as np

ORDER = 4
SYMBOL_BITS = 16
_SPACE_SYMBOL = ord(" ")
# Letters that need more than 16 bits are hashed into the surrogate range, which valid text omits.
_SURROGATES = range(0xD800, 0xE000)
# Symbols per window, small enough for a window's arrays to fit in the CPU cache.
_WINDOW = 2**17


def iter_ngram_windows(
    texts: list[str], max_size: int = _WINDOW
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the n-gram ending at each symbol of each text, in windows of at most ``max_size``.

    Each window is ``(ngrams, offsets)``, with ``ngrams[offsets[i] : offsets[i + 1]]`` belonging to
    text ``i``. Texts are padded with spaces on both sides, so adjacent texts are independent.
    """
    context_len = ORDER - 1
    window_size = min(max_size, _WINDOW)
    joined = (" " * context_len).join(["", *texts, ""])
    text_offsets = np.cumsum([0, *(len(text) + context_len for text in texts)])
    for start in range(0, len(joined) - context_len, window_size):
        symbols = _text_to_symbols(joined[start : start + window_size + context_len])
        is_space = symbols == _SPACE_SYMBOL
        positions = np.flatnonzero(
            ~(is_space[context_len:] & is_space[context_len - 1 : -1])
        )
        # Context stops at a space, so runs of spaces do not need to be collapsed first.
        ngrams = np.empty((len(symbols) - context_len, ORDER), "<u2")
        ngrams[:, 0], ngrams[:, 1], truncated = (
            symbols[context_len:],
            symbols[context_len - 1 : -1],
            is_space[context_len - 1 : -1],
        )
        for lag in range(2, ORDER):
            ngrams[:, lag] = (
                symbols[context_len - lag : -lag] * ~truncated
                + np.uint16(_SPACE_SYMBOL) * truncated
            )
            truncated = truncated | is_space[context_len - lag : -lag]
        yield ngrams.view("<i8").ravel().take(positions), np.searchsorted(
            positions, text_offsets - start
        )


def _text_to_symbols(text: str) -> np.ndarray:
    code_points = np.frombuffer(text.encode("utf-32-le"), "<u4").astype(np.intp)
    symbol_lookup = np.bincount(code_points).astype(bool).astype(np.uint16)
    for code_point in np.flatnonzero(symbol_lookup):
        symbol_lookup[code_point] = _char_to_symbol(chr(code_point))
    return symbol_lookup.take(code_points)


def _char_to_symbol(character: str) -> int:
    if unicodedata.category(character)[0] not in "LM":
        return _SPACE_SYMBOL
    code_point = ord(character.lower()[0])
    return (
        code_point
        if code_point < 2**SYMBOL_BITS
        else _SURROGATES[code_point % len(_SURROGATES)]
    )
