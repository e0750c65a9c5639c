"""Secrets in texts, also where they are encoded, with the place of each in the text.

A text is searched for keys: values assigned to a name such as ``password``,
cloud access keys, and long hexadecimal strings. Then a worklist unwraps what
the text encodes: percent escapes, Unicode escapes, base64, and compressed data
in base64. Each unwrapped layer is searched and unwrapped in turn, until no
layer yields a new one. A layer that came up before at the same place is not
taken again, so data that decodes to itself ends.

A layer knows for each of its characters which part of the text it came from,
so a secret found five layers down is still reported where it can be cut out
of the text. Compressed data has no such parts: what is found in it is reported
as the whole piece that held it.

Null and empty texts have no secrets. A secret that is found both in the text and
in a layer, at the same place, counts once, as found in the text.
"""

from __future__ import annotations

import base64
import binascii
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Kinds of secrets in the order in which those at one place are listed.
KINDS = ("assign", "access", "hex")
#: The fewest characters of an assigned value.
ASSIGNED_VALUE = 12

_ASSIGNED = re.compile(
    r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
_HEX = re.compile(r"[0-9a-f]{16,}")

_PERCENT = re.compile(r"(?:%[0-9A-Fa-f]{2})+")
_UNICODE = re.compile(r"(?:\\u[0-9A-Fa-f]{4})+")
_BASE64 = re.compile(r"[A-Za-z0-9+/_-]{16,}")
_ENCODED = re.compile(r"%[0-9A-Fa-f]{2}|\\u[0-9A-Fa-f]{4}|[A-Za-z0-9+/_-]{16}")

#: Unpacked data is searched in pieces of this many bytes, each with the end of the one before.
PIECE_BYTES = 1 << 24
OVERLAP_BYTES = 1 << 16


@dataclass(frozen=True)
class Layer:
    """Decoded text; ``starts`` and ``ends`` give each character's place in the original (None: its own)."""

    text: str
    starts: np.ndarray | None = None
    ends: np.ndarray | None = None
    depth: int = 0

    def origin(self, start: int, end: int) -> tuple[int, int]:
        return (start, end) if self.starts is None else (int(self.starts[start]), int(self.ends[end - 1]))

    def below(self, text: str, first: np.ndarray, last: np.ndarray) -> Layer:
        """A layer whose characters each come from those of this one from ``first`` up to ``last``."""
        if self.starts is not None:
            first, last = self.starts[first], self.ends[last - 1]
        return Layer(text, first, last, self.depth + 1)


def base_spans(text: str) -> Iterator[tuple[int, int, int]]:
    """(start, kind, end) of the secrets that a text shows openly, kinds numbered as in ``KINDS``."""
    for match in _ASSIGNED.finditer(text):
        if match.end(1) - match.start(1) >= ASSIGNED_VALUE:
            yield match.start(), 0, match.end()
    for kind, pattern in ((1, _ACCESS), (2, _HEX)):
        for match in pattern.finditer(text):
            yield match.start(), kind, match.end()


def _percent_text(run: str) -> tuple[str, list[int]]:
    """The characters that a run of percent escapes stands for, and how many characters of the run each took."""
    data = bytes.fromhex(run.replace("%", ""))
    try:
        text = data.decode()
        return text, [3 * len(c.encode()) for c in text]
    except UnicodeDecodeError:
        return data.decode("latin-1"), [3] * len(data)


def _unicode_text(run: str) -> tuple[str, list[int]]:
    """As :func:`_percent_text`, for UTF-16 escapes; two halves make one character."""
    text = bytes.fromhex(run.replace("\\u", "")).decode("utf-16-be", "replace")
    widths = [12 if ord(c) > 0xFFFF else 6 for c in text]
    return (text, widths) if sum(widths) == len(run) else ("�" * (len(run) // 6), [6] * (len(run) // 6))


def _unescaped(layer: Layer, pattern: re.Pattern, decode) -> Iterator[Layer]:
    """The layer with every run of escapes replaced."""
    parts, widths, done = [], [], 0
    for match in pattern.finditer(layer.text):
        text, taken = decode(match.group())
        parts += [layer.text[done : match.start()], text]
        widths += [np.ones(match.start() - done, np.int64), np.array(taken, np.int64)]
        done = match.end()
    if done:
        parts.append(layer.text[done:])
        last = np.cumsum(np.concatenate([*widths, np.ones(len(layer.text) - done, np.int64)]))
        yield layer.below("".join(parts), np.concatenate([[0], last[:-1]]), last)


def _unpacked(data: bytes) -> Iterator[bytes]:
    """The content of gzip or zlib data, piece by piece; nothing if it is neither. Damaged data yields what comes before the damage."""
    if data[:2] != b"\x1f\x8b" and not (data[0] & 0x0F == 8 and int.from_bytes(data[:2], "big") % 31 == 0):
        return
    stream, kept = zlib.decompressobj(wbits=47), b""
    while data and not stream.eof:
        try:
            piece = stream.decompress(data, PIECE_BYTES)
        except zlib.error:
            return
        if piece:
            yield kept + piece
        elif not stream.unconsumed_tail:
            return
        kept, data = (kept + piece)[-OVERLAP_BYTES:], stream.unconsumed_tail


def _decoded(layer: Layer) -> Iterator[Layer]:
    """What the layer's base64 runs hold: text, or compressed text."""
    for match in _BASE64.finditer(layer.text):
        run = match.group().translate({ord("-"): "+", ord("_"): "/"})
        run = run[: len(run) - (len(run) % 4 == 1)]
        try:
            data = base64.b64decode(run + "=" * (-len(run) % 4))
        except binascii.Error:
            continue
        for piece in _unpacked(data):
            text = piece.decode("utf-8", "replace")
            yield layer.below(text, np.full(len(text), match.start()), np.full(len(text), match.end()))
        try:
            text = data.decode()
        except UnicodeDecodeError:
            continue
        last = np.cumsum([len(c.encode()) for c in text])
        first = np.concatenate([[0], last[:-1]])
        # Four characters of base64 hold three bytes.
        ends = np.minimum(match.start() + -(-last * 4 // 3), match.end())
        yield layer.below(text, match.start() + first * 4 // 3, ends)


def secret_spans(text: str | None) -> list[tuple[int, int, int, int]]:
    """(start, kind, end, depth) of all secrets of a text, sorted; depth 0 is the text itself."""
    if not text:
        return []
    found = {span: 0 for span in base_spans(text)}
    worklist, seen = [Layer(text)], set()
    while worklist:
        layer = worklist.pop()
        if not _ENCODED.search(layer.text):
            continue
        unwrapped = (_unescaped(layer, _PERCENT, _percent_text), _unescaped(layer, _UNICODE, _unicode_text), _decoded(layer))
        for below in (b for layers in unwrapped for b in layers if b.text):
            key = (below.text, *below.origin(0, len(below.text)))
            if key in seen:
                continue
            seen.add(key)
            worklist.append(below)
            for start, kind, end in base_spans(below.text):
                first, last = below.origin(start, end)
                found[first, kind, last] = min(below.depth, found.get((first, kind, last), below.depth))
    return sorted((*span, depth) for span, depth in found.items())


def secrets(text: Column) -> Column:
    """The secrets of a text: ``kind``, ``start`` and ``end`` in characters, end exclusive, and ``depth``, the layers around it.

    They come by start, then by kind in the order of ``KINDS``, then by end.
    """

    @F.arrow_udf("array<struct<kind:string,start:int,end:int,depth:int>>")
    def search(texts: pa.Array) -> pa.Array:
        kind = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("depth", pa.int32())])
        found = ([(KINDS[k], start, end, depth) for start, k, end, depth in secret_spans(t.as_py())] for t in texts)
        return pa.array(found, pa.list_(kind))

    # Spark would run a deterministic function again for each use of its result.
    return search.asNondeterministic()(text)
