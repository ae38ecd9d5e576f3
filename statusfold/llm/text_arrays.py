"""Words of Arrow text columns as NumPy arrays.

Tasks that look at every word of a corpus work on the UTF-8 bytes of many documents at once.
A word's 64-bit hash comes from running sums over the bytes, so no word ever becomes a
Python object. Texts are cut into slices of a few megabytes that fit the processor's cache; a longer
document is a slice of its own.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2_000_000
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)


def _powers(base: int) -> np.ndarray:
    steps = np.full(1 << 16, base, np.uint64)
    steps[0] = 1
    return np.cumprod(steps)


#: Powers of the base and its inverse: all up to 65,535, and each 65,536th; any other is a product of two.
_UP, _UP_FAR = _powers(_BASE), _powers(pow(_BASE, 1 << 16, 2**64))
_DOWN, _DOWN_FAR = _powers(_INVERSE), _powers(pow(_INVERSE, 1 << 16, 2**64))

_bytes = np.arange(256)
IS_SPACE = (_bytes == 0x20) | ((_bytes >= 0x09) & (_bytes <= 0x0D))
#: ASCII letters and digits, and all bytes of other letters.
IS_WORD = (
    ((_bytes >= 48) & (_bytes <= 57)) | ((_bytes >= 65) & (_bytes <= 90)) | ((_bytes >= 97) & (_bytes <= 122)) | (_bytes >= 128)
)
LOWER = np.where((_bytes >= 65) & (_bytes <= 90), _bytes + 32, _bytes).astype(np.uint8)


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that all bits depend on each other."""
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    values ^= values >> np.uint64(29)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> np.uint64(32))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))


def _first_powers(size: int) -> np.ndarray:
    return _UP[:size] if size <= len(_UP) else (_UP_FAR[: -(-size // len(_UP)), None] * _UP).ravel()[:size]


@dataclass
class Texts:
    """Consecutive documents: their bytes and where each begins."""

    first: int  # row number of the first document in its batch
    data: np.ndarray
    offsets: np.ndarray  # one more than there are documents

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def running_hash(self) -> np.ndarray:
        """Running sums from which ``hash_between`` gets the hash of any byte range."""
        sums = np.zeros(len(self.data) + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[self.data] * _first_powers(len(self.data)), out=sums[1:])
        return sums

    def spans(self, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Starts, ends and documents' first places of the runs of bytes marked in ``inside``."""
        edge = np.zeros(len(inside) + 1, bool)
        edge[self.offsets] = True
        padded = np.concatenate(([False], inside, [False]))
        starts = np.flatnonzero(inside & (~padded[:-2] | edge[:-1]))
        ends = np.flatnonzero(inside & (~padded[2:] | edge[1:])) + 1
        return starts, ends, np.searchsorted(starts, self.offsets)


def hash_between(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    return mix((sums[ends] - sums[starts]) * _DOWN[starts & 0xFFFF] * _DOWN_FAR[starts >> 16])


def expand(firsts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """``firsts[i]``, ``firsts[i] + 1``, ... for ``counts[i]`` numbers each."""
    return np.arange(counts.sum()) + np.repeat(firsts - (np.cumsum(counts) - counts), counts)


def binary_parts(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Stretches of ``data`` as an Arrow column of binary values."""
    ends = np.concatenate(([0], np.cumsum(sizes))).astype(np.int32)
    return pa.BinaryArray.from_buffers(pa.binary(), len(sizes), [None, pa.py_buffer(ends), pa.py_buffer(data[expand(starts, sizes)])])


def texts_of(column: pa.Array) -> Texts:
    """All values of a binary column as consecutive documents."""
    offsets = np.frombuffer(column.buffers()[1], np.int32)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    buffer = column.buffers()[2]
    data = np.frombuffer(buffer, np.uint8)[offsets[0] : offsets[-1]] if buffer and buffer.size else np.empty(0, np.uint8)
    return Texts(0, data, offsets - offsets[0])


def whole_keys(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """Rows sorted by key in batches of about ``size`` bytes that never part a key."""
    held, held_bytes = [], 0
    for batch in batches:
        held.append(batch)
        held_bytes += batch.nbytes
        if held_bytes >= size:
            table = pa.Table.from_batches(held).combine_chunks()
            keys = table.column("key").to_numpy()
            cut = int(np.argmax(keys == keys[-1]))
            if cut:
                yield from table.slice(0, cut).combine_chunks().to_batches()
            held = table.slice(cut).to_batches()
            held_bytes = sum(one.nbytes for one in held) if cut else 0
    table = pa.Table.from_batches(held).combine_chunks() if held else None
    if table is not None and table.num_rows:
        yield from table.to_batches()


@dataclass
class Words:
    """Word hashes of consecutive documents; ``bounds`` holds each document's first word."""

    hashes: np.ndarray
    bounds: np.ndarray


def slices(column: pa.Array, size: int = SLICE_BYTES, lower: bool = True) -> Iterator[Texts]:
    """The texts of an Arrow column in order, a few megabytes at a time, A-Z in lower case; NULL counts as empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(column):
        return
    _, offset_buffer, data_buffer = column.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data_buffer, np.uint8) if data_buffer and data_buffer.size else np.empty(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1)
        part = offsets[first : last + 1]
        own = data[part[0] : part[-1]]
        yield Texts(first, LOWER[own] if lower else own, part - part[0])
        first = last


def lower_accents(texts: Texts) -> Texts:
    """Lower-case the accented capitals of Latin-1, which UTF-8 writes as 0xC3 and a second byte."""
    data = texts.data
    capital = np.zeros(len(data), bool)
    capital[1:] = (data[:-1] == 0xC3) & (data[1:] >= 0x80) & (data[1:] <= 0x9E) & (data[1:] != 0x97)
    return Texts(texts.first, np.where(capital, data + np.uint8(32), data), texts.offsets)


def words_of(texts: Texts, inside: np.ndarray = ~IS_SPACE) -> Words:
    """Hashes of the words: runs of bytes that ``inside`` marks, by default all between white space."""
    starts, ends, bounds = texts.spans(inside[texts.data])
    return Words(hash_between(texts.running_hash(), starts, ends), bounds)


def shingles_of(words: Words, width: int) -> Words:
    """Hashes of ``width`` neighbouring words; a shorter document has all its words as one."""
    count = len(words.hashes)
    sizes = np.diff(words.bounds)
    last = np.repeat(words.bounds[1:], sizes)
    place = np.arange(count)
    padded = np.concatenate((words.hashes, np.zeros(width, np.uint64)))
    total = np.zeros(count, np.uint64)
    for step in range(width):
        factor = np.uint64(pow(_BASE, 2 * step + 1, 2**64))
        total += np.where(place + step < last, padded[step : step + count], np.uint64(0)) * factor
    whole = (place + width <= last) | ((place == np.repeat(words.bounds[:-1], sizes)) & (last - place < width))
    kept = np.concatenate(([0], np.cumsum(whole)))
    return Words(mix(total[whole]), kept[words.bounds])


def distinct(words: Words) -> Words:
    """Each document's hashes sorted and without repeats."""
    hashes = words.hashes.copy()
    for first, last in itertools.pairwise(words.bounds.tolist()):
        hashes[first:last].sort()
    new = np.ones(len(hashes), bool)
    new[1:] = hashes[1:] != hashes[:-1]
    new[words.bounds[:-1][np.diff(words.bounds) > 0]] = True
    return Words(hashes[new], np.concatenate(([0], np.cumsum(new)))[words.bounds])
