"""Words of whole texts, read from Arrow columns with numpy.

A word is a run of bytes of one class.  Both classes hold every byte of a non-ASCII character, so
splitting UTF-8 bytes gives the same words as splitting characters.  Words are compared by a 64-bit
hash; two different words share one with a chance of about 1 in 10^19.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

#: Letters, digits and everything outside ASCII; capital A-Z are read as small letters.
ALNUM = np.array([chr(b).isalnum() or b > 127 for b in range(256)])
#: Everything but ASCII white space.
VISIBLE = np.array([b not in (9, 10, 11, 12, 13, 32) for b in range(256)])
_SMALL = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)

_VALUES = np.random.default_rng(20240229).integers(0, 2**63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
_SMALL_VALUES = _VALUES[_SMALL]
_BASE, _BASE_INVERSE = 0x9E3779B97F4A7C15, pow(0x9E3779B97F4A7C15, -1, 2**64)
_STEP = 1 << 18
_powers: list[np.ndarray] = []


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(29))


def _power_tables(n: int) -> list[np.ndarray]:
    if not _powers or len(_powers[0]) < n:
        tables = []
        for base in (_BASE, _BASE_INVERSE):
            steps = np.full(n, base, np.uint64)
            steps[0] = 1
            tables.append(np.multiply.accumulate(steps))
        _powers[:] = tables
    return _powers


def hash_ranges(data: np.ndarray, starts: np.ndarray, stops: np.ndarray, values: np.ndarray = _VALUES) -> np.ndarray:
    """Hashes of ranges of bytes, given in order and without overlaps; ``values`` holds a number for each byte."""
    hashes = np.empty(len(starts), np.uint64)
    low = 0
    while low < len(starts):  # blocks of about _STEP bytes, never cutting a range
        high = max(low + 1, int(np.searchsorted(stops, starts[low] + _STEP, "right")))
        at, until = starts[low], stops[high - 1]
        power, inverse = _power_tables(max(_STEP, int(until - at)) + 1)
        total = np.zeros(until - at + 1, np.uint64)
        np.cumsum(values[data[at:until]] * power[:until - at], out=total[1:])
        hashes[low:high] = (total[stops[low:high] - at] - total[starts[low:high] - at]) * inverse[starts[low:high] - at]
        low = high
    return mix(hashes)


def within(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All places inside some ranges, range by range."""
    ends = np.cumsum(sizes)
    return np.repeat(starts - (ends - sizes), sizes) + np.arange(ends[-1] if len(ends) else 0)


@dataclass
class Words:
    """Words of several texts in a row: text ``i`` has words ``first[i]`` to ``first[i + 1]``.

    ``starts`` and ``stops`` are their places among the bytes of all texts.
    """

    first: np.ndarray
    hashes: np.ndarray
    starts: np.ndarray
    stops: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.first)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string column and where each text starts and ends; null is empty."""
    if not len(column):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    column = pc.fill_null(column.cast(pa.large_string()), "")
    ends = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    return data[ends[0]:ends[-1]], ends - ends[0]


def read_words(column: pa.Array, kind: np.ndarray = ALNUM) -> Words:
    """The words of every text; A-Z count as a-z."""
    data, ends = text_bytes(column)
    inside = kind[data]
    breaks = ends[1:-1]
    breaks = breaks[(breaks > 0) & (breaks < len(data))]
    before = np.empty_like(inside)
    before[:1], before[1:] = False, inside[:-1]
    before[breaks] = False
    starts = np.flatnonzero(inside & ~before)
    after = before
    after[-1:], after[:-1] = False, inside[1:]
    after[breaks - 1] = False
    stops = np.flatnonzero(inside & ~after) + 1
    return Words(np.searchsorted(starts, ends), hash_ranges(data, starts, stops, _SMALL_VALUES), starts, stops)


def hash_words(text: str) -> np.ndarray:
    """Hashes of the words of one short text."""
    return read_words(pa.array([text])).hashes


def slices(batch: pa.RecordBatch, text: str, most: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Consecutive parts of a batch with about ``most`` bytes of text each; a longer text stands alone."""
    if not batch.num_rows:
        return
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False))
    low = 0
    while low < batch.num_rows:
        spent = ends[low - 1] if low else 0
        high = max(low + 1, int(np.searchsorted(ends, spent + most, "right")))
        yield batch.slice(low, high - low)
        low = high


def with_text_columns(docs: DataFrame, compute: Callable[[pa.Array], list], schema: str, keep: list[str],
                      text: str = "text", where: str | None = None, most: int = 4 << 20) -> DataFrame:
    """The columns ``keep`` and those that ``compute`` derives from the text, without a shuffle.

    ``compute`` gets about ``most`` bytes of text at a time and returns one sequence for each
    column of ``schema``.  A kept column of the same name gives way to the derived one.  With
    ``where``, only rows whose derived boolean column of that name is true stay.
    """
    from pyspark.sql import types as T

    derived = T._parse_datatype_string(schema)
    names = [f.name for f in derived]
    keep = [c for c in keep if c not in names]
    out = T.StructType([docs.schema[c] for c in keep] + list(derived))
    if text in keep:
        source, given = docs.select(*keep), text
    else:
        source, given = docs.select(*keep, docs[text].alias("__text")), "__text"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, given, most):
                added = [x if isinstance(x, pa.Array) else pa.array(x) for x in compute(part.column(given))]
                rows = pa.RecordBatch.from_arrays([*(part.column(c) for c in keep), *added], names=[*keep, *names])
                yield rows.filter(rows.column(where)) if where else rows

    return source.mapInArrow(run, out)
