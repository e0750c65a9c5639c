"""Content-defined chunks of texts, and fingerprints that survive shifts.

A gear hash rolls over the bytes and a text is cut where the hash ends in
zeros, so an insertion moves the cuts only near itself. Cutting is normalised:
up to the usual length a cut asks for more zeros, beyond it for fewer, which
keeps chunks near that length. A fingerprint lists a text's distinct chunks,
each as ten hex digits of its hash and two of its length in bytes less one.
How much of one text lies in another is the share of its chunks' bytes that
the other has too.

Null and empty texts have an empty fingerprint.
"""

from __future__ import annotations

from bisect import bisect_left

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Bytes of a chunk: at least, usually, at most.
SHORTEST, USUAL, LONGEST = 8, 32, 128
#: Bits of the hash that are zero at a cut, before and after the usual length.
_STRICT, _LOOSE = np.uint32(0x7F << 25), np.uint32(0x7 << 29)
_GEAR = np.array([xxhash.xxh32_intdigest(bytes([b])) for b in range(256)], np.uint32)
#: Bytes hashed at a time.
_BLOCK = 1 << 20


def _cut_places(data: bytes) -> tuple[list[int], list[int]]:
    """Ends of possible chunks: those good before the usual length, and those good after it."""
    strict, loose = [], []
    for start in range(0, len(data), _BLOCK):
        lead = min(start, 31)  # a hash depends on 32 bytes
        rolled = _GEAR[np.frombuffer(data, np.uint8)[start - lead : start + _BLOCK]]
        for step in (1, 2, 4, 8, 16):
            shifted = rolled.copy()
            shifted[step:] += rolled[:-step] << np.uint32(step)
            rolled = shifted
        places = np.flatnonzero(rolled[lead:] & _LOOSE == 0)
        loose += (places + start + 1).tolist()
        strict += (places[rolled[lead:][places] & _STRICT == 0] + start + 1).tolist()
    return strict, loose


def chunk_ends(data: bytes) -> list[int]:
    """Where each chunk of the data ends."""
    strict, loose = _cut_places(data)
    ends, at, size = [], 0, len(data)
    strict.append(size + LONGEST)
    loose.append(size + LONGEST)
    i = j = 0
    while at < size:
        i = bisect_left(strict, at + SHORTEST, i)
        if (end := strict[i]) > at + USUAL:
            j = bisect_left(loose, at + USUAL, j)
            end = min(loose[j], at + LONGEST, size)
        ends.append(end)
        at = end
    return ends


def fingerprint(text: str | None) -> str:
    """The distinct chunks of a text, in order of appearance."""
    data, start, found = (text or "").encode("utf-8", "surrogatepass"), 0, {}
    for end in chunk_ends(data):
        found[f"{xxhash.xxh3_64_intdigest(data[start:end]) >> 24:010x}{end - start - 1:02x}"] = None
        start = end
    return "".join(found)


def containment(of: str, within: str) -> float:
    """The share, 0 to 1, of one fingerprint's bytes whose chunks the other has; empty ones are only in each other."""
    if not of or not within or of == within:
        return float(of == within)
    chunks = {of[i : i + 12] for i in range(0, len(of), 12)}
    shared = chunks.intersection(within[i : i + 12] for i in range(0, len(within), 12))
    return sum(int(c[10:], 16) + 1 for c in shared) / sum(int(c[10:], 16) + 1 for c in chunks)


def text_fingerprint(text: Column) -> Column:
    """:func:`fingerprint` of a text column."""

    @F.arrow_udf("string")
    def of(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint(t.as_py()) for t in texts], pa.string())

    return of(text)


def fingerprint_containment(of: Column, within: Column) -> Column:
    """:func:`containment` of two fingerprint columns; a null counts as empty."""

    @F.arrow_udf("double")
    def share(first: pa.Array, second: pa.Array) -> pa.Array:
        pairs = zip(first.to_pylist(), second.to_pylist(), strict=True)
        return pa.array([containment(a or "", b or "") for a, b in pairs], pa.float64())

    return share(of, within)
