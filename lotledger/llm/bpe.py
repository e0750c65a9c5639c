"""Byte-pair encoding of text columns, and decoding back to text.

A word starts as one symbol per byte. A priority queue holds the merge rank
of every adjacent pair; the lowest rank is merged first, symbols form a
doubly linked list so a merge touches only its neighbours, and queue entries
whose symbols changed meanwhile are skipped. A word of n bytes takes
O(n log n), so a text without any space costs no more than prose.

The vocabulary file is the JSON form that the ``tokenizers`` library reads,
for vocabularies that drop white space, mark word ends and join decoded
pieces with a space. Ids equal that library's with
``add_special_tokens=False``; a special token's string in a text becomes its
id, as there.

Null text encodes to no tokens, like empty text.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import unicodedata
from array import array
from collections.abc import Iterable
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Words and chunks remembered per Python process, and the longest one remembered.
REMEMBERED_STRINGS = 600_000
REMEMBERED_LENGTH = 64

#: Characters that Python's split() takes for white space and Unicode does not.
_CONTROL_SEPARATORS = "\x1c\x1d\x1e\x1f"
#: Marks that often follow a word and are words of their own there.
_MARKS = ".,;:!?"
_WHITE_SPACE = regex.compile(r"[^\S\x1c-\x1f]+")


def _byte_symbols() -> list[str]:
    """The printable character that stands for each byte in the vocabulary."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b if b in printable else next(spare)) for b in range(256)]


class _Remembered(dict):
    """Packed token ids of strings, worked out on first use; emptied when full."""

    def __init__(self, encode):
        super().__init__()
        self._encode = encode

    def __missing__(self, text: str) -> bytes:
        word, mark = text[:-1], text[-1]
        if mark in _MARKS and word.isalpha():
            return self[word] + self[mark]  # words are worth remembering, not each word with each mark
        ids = self._encode(text)
        if len(text) <= REMEMBERED_LENGTH:
            if len(self) >= REMEMBERED_STRINGS:
                self.clear()
            self[text] = ids
        return ids


class BpeTokenizer:
    """Encoder and decoder for one vocabulary file's content."""

    def __init__(self, vocabulary_json: str):
        spec = json.loads(vocabulary_json)
        model = spec["model"]
        vocab = model["vocab"]
        end = model.get("end_of_word_suffix") or ""
        self._special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self._special_pattern = regex.compile("(" + "|".join(map(regex.escape, self._special)) + ")")
        split = next(p for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self._words = regex.compile(split["pattern"]["Regex"])
        symbols = _byte_symbols()
        self._inner = [vocab[s] for s in symbols]
        self._end_of = {vocab[s]: vocab[s + end] for s in symbols}
        pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        self.pieces = [""] * (1 + max([*vocab.values(), *self._special.values()]))
        # A pair is known by one number, and its rank stands above the 32 bits that hold a place in the word.
        self._width = len(self.pieces)
        self._ranks = {vocab[left] * self._width + vocab[right]: rank << 32 for rank, (left, right) in enumerate(pairs)}
        self._merged = {rank << 32: vocab[left + right] for rank, (left, right) in enumerate(pairs)}
        for piece, i in [*vocab.items(), *self._special.items()]:
            self.pieces[i] = piece
        self._known = _Remembered(self._encode_chunk)

    def encode_packed(self, text: str | None) -> bytes:
        """Token ids of a whole text as little-endian unsigned 32-bit integers."""
        if not text:
            return b""
        if "<|" not in text:
            return self._encode_plain(text)
        return b"".join(
            self._special[part].to_bytes(4, "little") if part in self._special else self._encode_plain(part)
            for part in self._special_pattern.split(text)
        )

    def encode(self, text: str | None) -> list[int]:
        return np.frombuffer(self.encode_packed(text), "<u4").tolist()

    def decode(self, ids: Iterable[int]) -> str:
        """The vocabulary strings of the ids, one space between them."""
        return " ".join(map(self.pieces.__getitem__, ids))

    def _encode_plain(self, text: str) -> bytes:
        if not text.isascii():
            # A capital sigma is lower-cased alike everywhere in a word.
            text = unicodedata.normalize("NFC", text).replace("Σ", "σ")
        text = text.lower()
        if any(c in text for c in _CONTROL_SEPARATORS):
            chunks = [c for c in _WHITE_SPACE.split(text) if c]
        else:
            chunks = text.split()
        return b"".join(map(self._known.__getitem__, chunks))

    def _encode_chunk(self, chunk: str) -> bytes:
        """Token ids of a chunk without white space: of its one word, or of its words in turn."""
        words = [chunk] if chunk.isalpha() else self._words.findall(chunk)
        return self._merge(chunk) if words == [chunk] else b"".join(map(self._known.__getitem__, words))

    def _merge(self, word: str) -> bytes:
        """Merge one word's bytes, lowest rank first, leftmost first among equals."""
        width, rank_of, merged = self._width, self._ranks.get, self._merged
        symbols = [self._inner[b] for b in word.encode("utf-8")]
        symbols[-1] = self._end_of[symbols[-1]]
        n = len(symbols)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        # An entry of the queue is a pair's rank and the place of its left symbol.
        queue = []
        for i in range(n - 1):
            if (rank := rank_of(symbols[i] * width + symbols[i + 1])) is not None:
                queue.append(rank + i)
        heapq.heapify(queue)
        while queue:
            entry = heapq.heappop(queue)
            i = entry & 0xFFFFFFFF
            j, rank = after[i], entry - i
            if j >= n or rank_of(symbols[i] * width + symbols[j]) != rank:
                continue  # stale: one of the two was merged since
            symbol = symbols[i] = merged[rank]
            symbols[j] = -1
            after[i] = k = after[j]
            if k < n:
                before[k] = i
                if (rank := rank_of(symbol * width + symbols[k])) is not None:
                    heapq.heappush(queue, rank + i)
            if (h := before[i]) >= 0 and (rank := rank_of(symbols[h] * width + symbol)) is not None:
                heapq.heappush(queue, rank + h)
        return array("I", [s for s in symbols if s >= 0]).tobytes()


@lru_cache(maxsize=4)
def tokenizer(vocabulary_json: str) -> BpeTokenizer:
    """One tokenizer per vocabulary and Python process."""
    return BpeTokenizer(vocabulary_json)


def read_vocabulary(path: str) -> str:
    """The content of a vocabulary file, to hand to the functions below."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def packed_token_ids(text: Column, vocabulary_json: str) -> Column:
    """Token ids of a text column as binary: little-endian unsigned 32-bit integers."""

    @F.arrow_udf("binary")
    def encode(texts: pa.Array) -> pa.Array:
        bpe = tokenizer(vocabulary_json)
        return pa.array((bpe.encode_packed(t.as_py()) for t in texts), pa.binary())

    return encode(text)


def token_ids(text: Column, vocabulary_json: str) -> Column:
    """Token ids of a text column as ``array<int>``."""

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        bpe = tokenizer(vocabulary_json)
        packed = [bpe.encode_packed(t.as_py()) for t in texts]
        ends = np.cumsum([0, *(len(p) // 4 for p in packed)], dtype=np.int32)
        return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(packed), "<i4")))

    # Spark would run a deterministic function again for each use of its result.
    return encode.asNondeterministic()(text)


def decoded_text(ids: Column, vocabulary_json: str) -> Column:
    """The text that an ``array<int>`` column of token ids decodes to; null ids are skipped, a null array gives empty text."""

    @F.arrow_udf("string")
    def decode(arrays: pa.Array) -> pa.Array:
        bpe = tokenizer(vocabulary_json)
        ids = (a.values.drop_null().to_numpy().tolist() if a.is_valid else () for a in arrays)
        return pa.array(map(bpe.decode, ids), pa.string())

    return decode(ids)


def round_trip(text: Column, vocabulary_json: str) -> Column:
    """Per text: ``n_tokens``, ``ids_sha256`` of the decimal ids joined by spaces, and ``decoded_sha256`` of what they decode to.

    Encodes, decodes and digests in one step, so that no token array leaves the Python process.
    """

    @F.arrow_udf("struct<n_tokens:bigint,ids_sha256:string,decoded_sha256:string>")
    def digested(texts: pa.Array) -> pa.Array:
        bpe = tokenizer(vocabulary_json)
        rows = []
        for text in texts:
            ids = bpe.encode(text.as_py())
            decimal = " ".join(map(str, ids)).encode()
            rows.append((len(ids), hashlib.sha256(decimal).hexdigest(), hashlib.sha256(bpe.decode(ids).encode()).hexdigest()))
        n, ids_sha256, decoded_sha256 = zip(*rows) if rows else ((), (), ())
        return pa.StructArray.from_arrays(
            [pa.array(n, pa.int64()), pa.array(ids_sha256, pa.string()), pa.array(decoded_sha256, pa.string())],
            ["n_tokens", "ids_sha256", "decoded_sha256"],
        )

    # Spark would run a deterministic function again for each field that is used.
    return digested.asNondeterministic()(text)
