"""Words of whole text columns as numpy arrays.

A word is a run of bytes other than blank, tab, line feed, vertical tab, form
feed and carriage return, which is what ``[^\\x20\\x09-\\x0D]+`` matches.  The
functions work on the buffers of an Arrow column, so a batch of documents
costs a few array operations and no Python object per word.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: The words of a text, for Spark's and Java's regular expressions.
WORD = "[^\\x20\\x09-\\x0D]+"
#: What separates them.
GAP = "[\\x20\\x09-\\x0D]+"

IS_GAP = np.zeros(256, dtype=bool)
IS_GAP[[9, 10, 11, 12, 13, 32]] = True
_LOW_BYTES = np.array([(1 << (8 * k)) - 1 for k in range(8)] + [2**64 - 1], dtype=np.uint64)
_ODD = np.uint64(0x9E3779B97F4A7C15)


@dataclass
class Words:
    """data: the texts' bytes, one after another; offsets: where each text
    begins; start, length, doc: of every word, in order."""

    data: np.ndarray
    offsets: np.ndarray
    start: np.ndarray
    length: np.ndarray
    doc: np.ndarray

    def per_doc(self, values: np.ndarray | None = None) -> np.ndarray:
        """Words of each text, or the sum of a value over them."""
        n = len(self.offsets) - 1
        if values is None:
            return np.bincount(self.doc, minlength=n).astype(np.int64)
        return np.bincount(self.doc, weights=values, minlength=n).astype(np.int64)


def one_array(column) -> pa.Array:
    """A column as one array of strings without nulls."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks() if column.num_chunks != 1 else column.chunk(0)
    if isinstance(column, pa.ChunkedArray):
        column = pa.concat_arrays(column.chunks) if column.num_chunks else pa.array([], pa.string())
    return pc.fill_null(column.cast(pa.large_string()), "")


def bytes_of(column) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and the offsets of its texts in them."""
    arr = one_array(column)
    if not len(arr):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    buffers = arr.buffers()
    offsets = np.frombuffer(buffers[1], np.int64)[arr.offset : arr.offset + len(arr) + 1]
    data = np.frombuffer(buffers[2], np.uint8)[offsets[0] : offsets[-1]] if buffers[2] else np.zeros(0, np.uint8)
    return data, offsets - offsets[0]


def in_pieces(batches, text_at: int, mb: float = 4.0):
    """Arrow batches cut so that none holds much more text than mb; a longer
    text stays whole, in a batch of its own."""
    for batch in batches:
        sizes = np.cumsum(pc.fill_null(pc.binary_length(batch.column(text_at)), 0).to_numpy(zero_copy_only=False).astype(np.int64))
        begin = 0
        while begin < batch.num_rows:
            before = sizes[begin - 1] if begin else 0
            end = max(begin + 1, int(np.searchsorted(sizes, before + mb * 1e6, side="right")))
            yield batch.slice(begin, end - begin)
            begin = end


def words_of(column) -> Words:
    """All words of a string column; a null text has none."""
    return words_in(*bytes_of(column))


def words_in(data: np.ndarray, offsets: np.ndarray) -> Words:
    """All words of texts given by their bytes."""
    word = ~IS_GAP[data]
    cut = np.zeros(len(data) + 1, dtype=bool)  # where a text begins or ends
    cut[offsets] = True
    start = np.flatnonzero(word & (cut[:-1] | np.append(True, ~word[:-1])[: len(word)]))
    end = np.flatnonzero(word & (cut[1:] | np.append(~word[1:], True)[: len(word)])) + 1
    doc = np.searchsorted(offsets, start, side="right") - 1
    return Words(data, offsets, start, end - start, doc)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers over all bits, one to one."""
    h = h ^ (h >> np.uint64(30))
    h = h * np.uint64(0xBF58476D1CE4E5B9)
    h = h ^ (h >> np.uint64(27))
    h = h * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def hash_spans(data: np.ndarray, start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span of bytes, eight bytes of all spans at a time."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    eight = np.ndarray((len(data) + 1,), dtype="<u8", buffer=padded, strides=(1,))
    h = mix(length.astype(np.uint64) * _ODD + np.uint64(1))
    rows, at, left = np.arange(len(start)), start, length
    while len(rows):
        part = eight[at] & _LOW_BYTES[np.minimum(left, 8)]
        h[rows] = mix((h[rows] ^ part) * _ODD + np.uint64(7))
        more = left > 8
        rows, at, left = rows[more], at[more] + 8, left[more] - 8
    return h


def window_hashes(h: np.ndarray, k: int, base: int = 0x9E3779B97F4A7C15) -> np.ndarray:
    """A hash of every k consecutive word hashes, also across texts; empty if
    there are fewer than k words."""
    n = len(h) - k + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    powers = np.full(len(h), base, np.uint64)
    powers[0] = 1
    inverse = np.full(len(h), pow(base, -1, 1 << 64), np.uint64)
    inverse[0] = 1
    sums = np.zeros(len(h) + 1, np.uint64)
    np.cumsum(h * np.cumprod(powers), out=sums[1:])
    return mix((sums[k:] - sums[:-k]) * np.cumprod(inverse)[:n])


def sliding_min(x: np.ndarray, k: int) -> np.ndarray:
    """The least of every k consecutive values, by doubling the span."""
    n, have, out = len(x) - k + 1, 1, x
    if n <= 0:
        return x[:0]
    while have * 2 <= k:
        out, have = np.minimum(out[:-have], out[have:]), have * 2
    return np.minimum(out[:n], out[k - have : k - have + n])


def member(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Which values occur in a sorted array."""
    if not len(known):
        return np.zeros(len(values), dtype=bool)
    return known[np.minimum(np.searchsorted(known, values), len(known) - 1)] == values


def keep_words(w: Words, keep: np.ndarray) -> pa.Array:
    """The texts without the words that aren't kept.

    A dropped word goes with the white space after it, so a text that keeps
    all its words stays as it is; one that keeps none becomes empty.
    """
    n_docs = len(w.offsets) - 1
    stay = np.ones(len(w.data), dtype=bool)
    if len(w.start):
        new_doc = np.append(w.doc[1:] != w.doc[:-1], True)
        until = np.where(new_doc, w.offsets[w.doc + 1], np.append(w.start[1:], 0))
        edges = np.zeros(len(w.data) + 1, np.int64)
        np.add.at(edges, w.start[~keep], 1)
        np.add.at(edges, until[~keep], -1)
        stay = np.cumsum(edges[:-1]) == 0
        emptied = np.flatnonzero((w.per_doc() > 0) & (w.per_doc(keep) == 0))
        for d in emptied:
            stay[w.offsets[d] : w.offsets[d + 1]] = False
    sums = np.concatenate([[0], np.cumsum(stay)])
    offsets = sums[w.offsets].astype(np.int64)
    arr = pa.Array.from_buffers(pa.large_string(), n_docs, [None, pa.py_buffer(offsets.tobytes()), pa.py_buffer(w.data[stay].tobytes())])
    return arr.cast(pa.string())


def drawn(rows: DataFrame, n: int, *by: str) -> DataFrame:
    """About n rows, those with the least hashes of the given columns.

    Only hashes are sorted, so no task ever gathers texts of many others.  Rows
    that are equal in these columns are drawn together.
    """
    key = F.xxhash64(*by)
    last = rows.select(key.alias("h")).distinct().orderBy("h").limit(n).agg(F.max("h")).first()[0]
    return rows.filter(key <= F.lit(last)) if last is not None else rows.limit(0)
