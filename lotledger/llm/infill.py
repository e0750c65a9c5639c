"""Fill-in-the-middle training texts, and the originals rebuilt from them.

A text is cut twice, between tokens, into a prefix, a middle and a suffix, and
written in another order with a sentinel before each part, so that a model
learns to fill a gap. A token is a word with the white space before it, or the
white space at the end of a text.

All texts of a batch lie in one run of bytes. The cuts are found in it at once.
Every byte of a part moves by the same distance, so a difference array holds
the change of distance at each cut, its running sum gives each byte's place in
the output, and one scatter fills it. Going back, the sentinels are found in
the outputs, and a gather over the same kind of running sum restores the texts.

A text that is empty or holds a sentinel of its own stays as it is, and so does
the share that is not chosen. Null text is treated as empty. A document's cuts
and form follow from a seed and its id alone, so equal ids get equal draws and a
null id draws like an empty one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
PLAIN, PREFIX_FIRST, SUFFIX_FIRST = "plain", "psm", "spm"
#: Bytes that are moved at once; a longer text goes by itself.
RUN_BYTES = 1 << 20
_MARK = len(PREFIX)


@dataclass(frozen=True)
class Infill:
    """The seed, the percentage of texts that are reordered, and of those the percentage that start with the suffix."""

    seed: int = 42
    percent: int = 50
    suffix_first: int = 80


def draws(doc_id: Column, seed: int) -> Column:
    """Four numbers from 0 to 2^32 - 1 for each id."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    return F.array(*[F.conv(F.substring(digest, 1 + 8 * i, 8), 16, 10).cast("bigint") for i in range(4)])


def _runs(texts: pa.Array) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Neighbouring texts of about ``RUN_BYTES``: which they are, all their bytes, and where each text starts and the last ends."""
    texts = texts.fill_null("").cast(pa.large_binary())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    content = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + RUN_BYTES, "right")) - 1)
        yield slice(first, last), content[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def _strings(content: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """The texts that lie in ``content`` between the bounds."""
    buffers = [None, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(np.ascontiguousarray(content))]
    return pa.Array.from_buffers(pa.large_string(), len(bounds) - 1, buffers).cast(pa.string())


def _token_ends(content: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Where tokens end, over all texts of a run."""
    space = (content == 0x20) | ((content >= 0x09) & (content <= 0x0D))
    ends = np.empty(len(content), bool)
    ends[:-1] = ~space[:-1] & space[1:]
    ends[bounds[1:][bounds[1:] > bounds[:-1]] - 1] = True
    return np.flatnonzero(ends) + 1


def _found(content: np.ndarray, mark: bytes) -> np.ndarray:
    """Where a three-byte mark starts."""
    a, b, c = mark
    return np.flatnonzero((content[:-2] == a) & (content[1:-1] == b) & (content[2:] == c))


def _holding(content: np.ndarray, bounds: np.ndarray, mark: bytes) -> np.ndarray:
    """Which texts hold the mark; one that two texts would only form together does not count."""
    places = _found(content, mark)
    return np.searchsorted(places, bounds[1:] - _MARK, "right") > np.searchsorted(places, bounds[:-1], "left")


def _moved_by(starts: np.ndarray, shifts: np.ndarray, size: int) -> np.ndarray:
    """Each byte's place after a move, where parts begin at ascending ``starts`` and move by ``shifts``."""
    change = np.zeros(size + 1, np.int64)
    np.add.at(change, starts, np.diff(shifts, prepend=0))
    return np.cumsum(change[:-1]) + np.arange(size)


def _interleaved(*columns: np.ndarray) -> np.ndarray:
    return np.stack(columns, axis=1).ravel()


def _reordered(content: np.ndarray, bounds: np.ndarray, drawn: np.ndarray, how: Infill) -> tuple:
    """Per text of a run: tokens, form (0 plain, 1 prefix first, 2 suffix first), characters of prefix and middle; and the outputs."""
    start, end = bounds[:-1], bounds[1:]
    ends = _token_ends(content, bounds)
    before = np.searchsorted(ends, start, "right")
    tokens = np.searchsorted(ends, end, "right") - before
    marked = (_holding(content, bounds, m) for m in (PREFIX, SUFFIX, MIDDLE))
    plain = (start == end) | np.logical_or.reduce(list(marked)) | (drawn[:, 2] % 100 >= how.percent)
    form = np.where(plain, 0, np.where(drawn[:, 3] % 100 < how.suffix_first, 2, 1))

    cuts = np.sort(drawn[:, :2] % (tokens + 1)[:, None], axis=1)
    edges = np.concatenate([[0], ends])
    first, second = (np.where(cuts[:, i] > 0, edges[before + cuts[:, i]], start) for i in (0, 1))
    first, second = np.where(plain, end, first), np.where(plain, end, second)
    prefix, middle, suffix = first - start, second - first, end - second

    sizes = end - start + 3 * _MARK * ~plain
    out = np.concatenate([[0], np.cumsum(sizes)])
    at = out[:-1]
    prefix_at = np.where(plain, at, at + _MARK + (form == 2) * (_MARK + suffix))
    suffix_at = at + _MARK + (form == 1) * (_MARK + prefix)
    middle_at = at + 3 * _MARK + prefix + suffix
    places = _moved_by(
        _interleaved(start, first, second), _interleaved(prefix_at - start, middle_at - first, suffix_at - second), len(content)
    )
    output = np.empty(out[-1], np.uint8)
    output[places] = content
    for mark, part_at in ((PREFIX, prefix_at), (SUFFIX, suffix_at), (MIDDLE, middle_at)):
        output[part_at[~plain, None] + np.arange(-_MARK, 0)] = np.frombuffer(mark, np.uint8)
    characters = np.concatenate([[0], np.cumsum((content & 0xC0) != 0x80)])
    counts = characters[first] - characters[start], characters[second] - characters[first]
    return tokens, form, *counts, _strings(output, out)


FORMS = (PLAIN, PREFIX_FIRST, SUFFIX_FIRST)


def infilled(text: Column, doc_id: Column, how: Infill | None = None) -> Column:
    """Per text: ``n`` tokens, ``form``, ``prefix_chars`` and ``middle_chars`` (null if plain), and ``output``."""
    how = how or Infill()

    @F.arrow_udf("struct<n:bigint,form:string,prefix_chars:bigint,middle_chars:bigint,output:string>")
    def reorder(texts: pa.Array, drawn: pa.Array) -> pa.Array:
        numbers = drawn.flatten().to_numpy().reshape(-1, 4)
        names = pa.array(FORMS)
        parts = []
        for rows, content, bounds in _runs(texts):
            tokens, form, prefix, middle, output = _reordered(content, bounds, numbers[rows], how)
            counts = (pa.array(c.astype(np.int64), mask=form == 0) for c in (prefix, middle))
            columns = [pa.array(tokens.astype(np.int64)), names.take(pa.array(form)), *counts, output]
            parts.append(pa.StructArray.from_arrays(columns, ["n", "form", "prefix_chars", "middle_chars", "output"]))
        return pa.concat_arrays(parts)

    # Spark would run a deterministic function again for each field that is used.
    return reorder.asNondeterministic()(text, draws(doc_id, how.seed))


def _rebuilt(content: np.ndarray, bounds: np.ndarray, form: np.ndarray) -> pa.Array:
    """The original texts of a run of outputs."""
    start, end = bounds[:-1], bounds[1:]
    changed = form != PLAIN
    marks = []
    for mark in (PREFIX, SUFFIX, MIDDLE):
        places = np.concatenate([_found(content, mark), [len(content)]])
        marks.append(places[np.searchsorted(places, start)])
    prefix_mark, suffix_mark, middle_mark = marks
    prefix_first = form == PREFIX_FIRST
    prefix_from = np.where(changed, prefix_mark + _MARK, start)
    prefix = np.where(changed, np.where(prefix_first, suffix_mark, middle_mark), end) - prefix_from
    middle_from = np.where(changed, middle_mark + _MARK, end)
    suffix_from = np.where(changed, suffix_mark + _MARK, end)
    middle = end - middle_from

    out = np.concatenate([[0], np.cumsum(end - start - 3 * _MARK * changed)])
    first = out[:-1] + prefix
    second = first + middle
    places = _moved_by(
        _interleaved(out[:-1], first, second),
        _interleaved(prefix_from - out[:-1], middle_from - first, suffix_from - second),
        int(out[-1]),
    )
    return _strings(content[places], out)


def restored(output: Column, form: Column) -> Column:
    """The texts that :func:`infilled` was given, rebuilt from its outputs and their forms."""

    @F.arrow_udf("string")
    def restore(outputs: pa.Array, forms: pa.Array) -> pa.Array:
        names = forms.to_numpy(zero_copy_only=False)
        parts = [_rebuilt(content, bounds, names[rows]) for rows, content, bounds in _runs(outputs)]
        return pa.concat_arrays(parts) if parts else pa.array([], pa.string())

    return restore(output, form)
