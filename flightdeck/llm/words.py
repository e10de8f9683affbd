"""Words of a column of texts, an Arrow batch at a time. Words end at ASCII white space."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Bytes of text that one step works on, unless a single text is longer.
SLICE_BYTES = 8 << 20


def slices(batches, column: str, size: int = SLICE_BYTES) -> Iterator[pa.Table]:
    """Group record batches into tables of about ``size`` bytes in a text column."""
    held, held_bytes = [], 0
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        start = 0
        for row, length in enumerate(lengths.tolist()):
            if held_bytes and held_bytes + length > size:
                yield pa.Table.from_batches([*held, batch.slice(start, row - start)]).combine_chunks()
                held, held_bytes, start = [], 0, row
            held_bytes += length
        held.append(batch.slice(start))
    if held:
        yield pa.Table.from_batches(held).combine_chunks()


def one_array(column: pa.ChunkedArray) -> pa.Array:
    """A column as a single array."""
    return column.chunk(0) if column.num_chunks == 1 else pa.concat_arrays(column.chunks or [pa.array([], column.type)])


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words in order, and where those of each text begin and end (one more entry than texts)."""
    parts = pc.ascii_split_whitespace(pc.fill_null(texts.cast(pa.large_string()), ""))
    words, offsets = parts.flatten(), parts.offsets.to_numpy()
    filled = pc.binary_length(words).to_numpy(zero_copy_only=False) > 0
    before = np.concatenate([[0], np.cumsum(filled)])
    return words.filter(pa.array(filled)), before[offsets - offsets[0]]


def word_hashes(words: pa.Array) -> np.ndarray:
    """A 64-bit hash of each word."""
    coded = words.dictionary_encode()
    own = [xxhash.xxh3_64_intdigest(word) for word in coded.dictionary.cast(pa.large_binary()).to_pylist()]
    return np.array(own, np.uint64)[coded.indices.to_numpy()] if own else np.empty(0, np.uint64)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly; different values stay different."""
    values = (values ^ values >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> np.uint64(31)


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers of all ranges [start, start + length), one range after another."""
    before = np.cumsum(lengths) - lengths
    return np.arange(int(lengths.sum())) + np.repeat(starts - before, lengths)
