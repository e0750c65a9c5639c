"""The languages of a text and their shares, from character trigrams.

Training counts, for each language, the letter trigrams of all texts said to
be in it, hashed to a fixed table. A text is then taken for a mixture: each of
its trigrams came from one of the languages, and expectation-maximisation
finds the shares that make the text most likely. A set of several languages
must beat the best single one by a penalty that grows with the logarithm of
the text's length for each further language, so a few borrowed words do not
make a text bilingual.

A text without letters has no language. Case and everything but letters are
left out of the trigrams, other than as the ends of words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKETS = 1 << 15
UNDETERMINED = "und"
#: Steps of expectation-maximisation, and the penalty of a language per logarithm of the text's trigrams.
STEPS = 12
PENALTY = 3.0
_FACTORS = (np.uint32(0x9E3779B1), np.uint32(0x85EBCA6B), np.uint32(0xC2B2AE35))


@cache
def _letters() -> np.ndarray:
    """Whether each code point is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def trigrams(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """The distinct trigram buckets of a text and their counts; none for a text without letters."""
    codes = np.frombuffer(f" {text or ''} ".lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    letter = _letters()[codes]
    codes = np.where(letter, codes, np.uint32(32))
    mixed = codes[:-2] * _FACTORS[0] + codes[1:-1] * _FACTORS[1] + codes[2:] * _FACTORS[2]
    counts = np.bincount((mixed[letter[1:-1]] >> np.uint32(17)).astype(np.int64), minlength=BUCKETS)
    found = np.flatnonzero(counts)
    return found, counts[found]


@dataclass(frozen=True)
class LanguageModel:
    """Trigram probabilities, a column for each language."""

    languages: tuple[str, ...]
    probabilities: np.ndarray

    def shares(self, text: str | None) -> dict[str, float]:
        """The languages that the text is in, with shares that sum to one, largest first."""
        found, counts = trigrams(text)
        if not len(found) or not self.languages:
            return {}
        likely = self.probabilities[found]
        single = counts @ np.log(likely)
        price = PENALTY * np.log(1 + counts.sum())
        shares, value = self._mixture(likely, counts)
        best, chosen = float(single.max()), {int(single.argmax()): 1.0}
        if value - price > best:
            order = np.argsort(-shares, kind="stable")
            for size in range(2, len(order) + 1):
                some, value = self._mixture(likely[:, order[:size]], counts)
                if value - price * (size - 1) > best:
                    best = value - price * (size - 1)
                    chosen = dict(zip(order[:size].tolist(), some.tolist(), strict=True))
        return {self.languages[i]: s for i, s in sorted(chosen.items(), key=lambda x: (-x[1], x[0]))}

    @staticmethod
    def _mixture(likely: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, float]:
        """The most likely shares, and the logarithm of the text's probability."""
        shares, total = np.full(likely.shape[1], 1 / likely.shape[1]), counts.sum()
        for _ in range(STEPS):
            shares = shares * ((counts / (likely @ shares)) @ likely) / total
        return shares, float(counts @ np.log(likely @ shares))


def fit(labelled: DataFrame, text_column: str = "text", language_column: str = "lang") -> LanguageModel:
    """Learn from all texts with a language. Only one count per language and bucket leaves the executors."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for text, language in zip(batch["text"], batch["language"], strict=True):
                found, counts = trigrams(text.as_py())
                sums.setdefault(language.as_py(), np.zeros(BUCKETS, np.int64))[found] += counts
        for language, all_counts in sums.items():
            found = np.flatnonzero(all_counts)
            yield pa.RecordBatch.from_pydict(
                {"language": [language] * len(found), "bucket": found.astype(np.int32), "n": all_counts[found]}
            )

    rows = (
        labelled.select(F.col(text_column).alias("text"), F.col(language_column).alias("language"))
        .where("language is not null")
        .mapInArrow(count, "language string, bucket int, n bigint")
        .groupBy("language", "bucket")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    languages = tuple(sorted(set(rows["language"].to_pylist())))
    counts = np.zeros((BUCKETS, len(languages)))
    columns = np.searchsorted(np.array(languages, object), np.array(rows["language"].to_pylist(), object))
    counts[rows["bucket"].to_numpy(), columns.astype(int)] = rows["n"].to_numpy()
    smoothed = counts + 0.05
    return LanguageModel(languages, smoothed / smoothed.sum(axis=0))


def text_languages(text: Column, model: LanguageModel) -> Column:
    """Per text a struct: ``lang`` (its main language or ``und``), ``score`` (that one's share), ``languages``."""

    @F.arrow_udf("struct<lang:string,score:double,languages:array<string>>")
    def infer(texts: pa.Array) -> pa.Array:
        found = [model.shares(t.as_py()) for t in texts]
        main = [next(iter(shares.items()), (UNDETERMINED, 0.0)) for shares in found]
        return pa.StructArray.from_arrays(
            [
                pa.array([m[0] for m in main], pa.string()),
                pa.array([min(1.0, m[1]) for m in main], pa.float64()),
                pa.array([list(shares) for shares in found], pa.list_(pa.string())),
            ],
            ["lang", "score", "languages"],
        )

    return infer(text)
