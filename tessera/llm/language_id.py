"""Language identification with interpolated Kneser-Ney character models.

One model of four-letter sequences is learned per language. Windows of four
letters are packed into 64-bit keys and hashed; one sorted array of hashes holds
the windows of all languages with their cost in bits under each model. A text
gets the language with the lowest cost per letter. How certain that is, and how
costly a text may be before it counts as none of the languages, is calibrated
on documents that the models have not seen.

Only letters and word ends count, in lower case. A text without a letter and a
null text are ``und``, with score 0. So is every text if there is nothing to
learn from. Rows with a null language are scored but not learned from.
"""

from __future__ import annotations

import functools
import pickle
import sys
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.common import documents, store

ORDER = 4
UNKNOWN = "und"
# About this many documents per language are learned from, a fifth of them for calibration.
DOCUMENTS_PER_LANGUAGE = 3000
CALIBRATION_SHARE = 5
# A text is rejected when it costs more than all but this share of its language's texts.
REJECTED_SHARE = 0.002

_PAD = "\0" * (ORDER - 1)
_ODD = np.uint64(0x9E3779B97F4A7C15)
_INDEX_BITS = 18
# Letters scored at once; bounds the memory of one step.
_CHUNK = 500_000


@functools.cache
def _symbols() -> np.ndarray:
    """A 16-bit symbol for every code point: itself or a hash for letters, otherwise 0."""
    points = range(sys.maxunicode + 1)
    letters = np.fromiter((chr(p).isalpha() for p in points), bool, len(points))
    folded = np.arange(len(points), dtype=np.uint32)
    folded = (folded ^ (folded >> 16) * 0x9E5) & 0xFFFF
    return np.where(letters, np.maximum(folded, 1), 0).astype(np.uint16)


def letter_windows(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Packed windows of all texts, and where each text's windows start.

    A window ends at each letter and at each word end. Runs of other characters
    count as one word end.
    """
    joined = _PAD + _PAD.join([text.replace("\0", " ") for text in texts]).lower() + _PAD
    points = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    symbols = _symbols()[points]
    pad = points == 0
    kept = (symbols != 0) | pad
    kept[1:] |= symbols[:-1] != 0
    symbols, pad = symbols[kept].astype(np.uint64), pad[kept]
    windows = np.zeros(len(symbols), dtype=np.uint64)
    for k in range(ORDER):
        windows[k:] |= symbols[:len(symbols) - k] << np.uint64(16 * k)
    # A text begins after the last of the padding characters in front of it.
    ends = np.concatenate([[0], np.cumsum(pad)])
    begins = np.searchsorted(ends, (ORDER - 1) * np.arange(1, len(texts) + 1), side="left")
    return windows, begins


@dataclass
class _Level:
    """Counts of one order: sequences, and their contexts with totals and distinct followers."""

    grams: np.ndarray
    counts: np.ndarray
    contexts: np.ndarray
    totals: np.ndarray
    types: np.ndarray
    discount: float


def _found(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[at] == wanted, values[at], 0)


def kneser_ney(windows: np.ndarray, counts: np.ndarray) -> list[_Level]:
    """The orders of a model, shortest first, from its distinct windows and their counts."""
    levels = []
    grams, n = windows, counts.astype(np.float64)
    for order in range(ORDER, 0, -1):
        contexts, at = np.unique(grams >> np.uint64(16) << np.uint64(16), return_inverse=True)
        once, twice = (n == 1).sum(), (n == 2).sum()
        levels.append(_Level(grams, n, contexts, np.bincount(at, n), np.bincount(at),
                             max(0.1, min(0.9, once / max(1, once + 2 * twice)))))
        # Shorter sequences count in how many longer ones they occur.
        mask = np.uint64((1 << (16 * (order - 1))) - 1)
        grams, n = np.unique(grams & mask, return_counts=True)
        n = n.astype(np.float64)
    return levels[::-1]


def window_bits(levels: list[_Level], windows: np.ndarray) -> np.ndarray:
    """-log2 of the probability of each window's last symbol after the others."""
    p = np.full(len(windows), 1.0 / (len(levels[0].grams) + 1))
    for order, level in enumerate(levels, 1):
        gram = windows & np.uint64((1 << (16 * order)) - 1)
        context = gram >> np.uint64(16) << np.uint64(16)
        total = _found(level.contexts, level.totals, context)
        spread = level.discount * _found(level.contexts, level.types, context)
        own = np.maximum(_found(level.grams, level.counts, gram) - level.discount, 0)
        p = np.where(total > 0, (own + spread * p) / np.maximum(total, 1), p)
    return -np.log2(p)


class LanguageModels:
    """All languages' models, with one sorted array of window hashes for lookups."""

    def __init__(self, counts: dict[str, tuple[np.ndarray, np.ndarray]]) -> None:
        self.languages = sorted(counts)
        self._levels = [kneser_ney(*counts[lang]) for lang in self.languages]
        windows = np.unique(np.concatenate([counts[lang][0] for lang in self.languages]))
        hashes = windows * _ODD
        order = np.argsort(hashes)
        self._hashes = hashes[order]
        self._bits = np.stack([window_bits(levels, windows[order]) for levels in self._levels],
                              axis=1).astype(np.float32)
        firsts = np.arange(1 << _INDEX_BITS, dtype=np.uint64) << np.uint64(64 - _INDEX_BITS)
        self._index = np.searchsorted(self._hashes, firsts).astype(np.int32)
        self.limits = np.full(len(self.languages), np.inf)
        self.sharpness = 1.0

    def _window_bits(self, windows: np.ndarray) -> np.ndarray:
        hashes = windows * _ODD
        at = self._index[hashes >> np.uint64(64 - _INDEX_BITS)]
        last = len(self._hashes) - 1
        at = np.minimum(at, last)
        behind = np.flatnonzero(self._hashes[at] < hashes)
        while len(behind):
            at[behind] += 1
            behind = behind[at[behind] <= last]
            behind = behind[self._hashes[at[behind]] < hashes[behind]]
        at = np.minimum(at, last)
        bits = self._bits[at]
        unseen = np.flatnonzero(self._hashes[at] != hashes)
        if len(unseen):
            new, back = np.unique(windows[unseen], return_inverse=True)
            bits[unseen] = np.stack([window_bits(levels, new) for levels in self._levels],
                                    axis=1)[back]
        return bits

    def costs(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Bits per letter of each text under each language, and its number of letters."""
        costs = np.zeros((len(texts), len(self.languages)))
        letters = np.zeros(len(texts), dtype=np.int64)
        first = 0
        while first < len(texts):
            end, size = first, 0
            while end < len(texts) and (end == first or size + len(texts[end]) <= _CHUNK):
                size += len(texts[end])
                end += 1
            windows, begins = letter_windows(texts[first:end])
            stops = np.append(begins[1:], len(windows)) - (ORDER - 1)
            scored = np.zeros(len(windows) + 1, dtype=np.int64)
            np.cumsum(windows & np.uint64(0xFFFF) != 0, out=scored[1:])
            for row, (begin, stop) in enumerate(zip(begins, stops, strict=True), first):
                letters[row] = scored[stop] - scored[begin]
            bits = self._window_bits(windows)
            for row, (begin, stop) in enumerate(zip(begins, stops, strict=True), first):
                if letters[row]:
                    costs[row] = bits[begin:stop].sum(axis=0, dtype=np.float64) / (stop - begin)
            first = end
        return costs, letters

    def calibrate(self, costs: np.ndarray, letters: np.ndarray, truth: np.ndarray) -> None:
        """Set the rejection limits and the sharpness of scores from unseen texts."""
        for i in range(len(self.languages)):
            if len(own := costs[truth == i, i]):
                self.limits[i] = np.quantile(own, 1 - REJECTED_SHARE)
        rows = np.arange(len(truth))
        losses = {s: -np.log(np.maximum(self.scores(costs, letters, s)[rows, truth], 1e-12)).sum()
                  for s in (0.03, 0.1, 0.3, 1.0)}
        self.sharpness = min(losses, key=losses.get)

    def scores(self, costs: np.ndarray, letters: np.ndarray,
               sharpness: float | None = None) -> np.ndarray:
        """How likely each language is, given equal shares beforehand."""
        scale = (sharpness or self.sharpness) * letters[:, None] * np.log(2)
        likely = np.exp(-(costs - costs.min(axis=1, keepdims=True)) * scale)
        return likely / likely.sum(axis=1, keepdims=True)


def _count_windows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        by_language: dict[str, list[str]] = {}
        for lang, body in zip(batch["lang"].to_pylist(), batch["body"].to_pylist(), strict=True):
            by_language.setdefault(lang, []).append(body)
        for lang, texts in by_language.items():
            windows, _ = letter_windows(texts)
            windows, n = np.unique(windows, return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(n)), pa.array(windows.view(np.int64)),
                 pa.array(n, pa.int64())], names=["lang", "window", "n"])


def learn_languages(labelled: DataFrame, text: str = "text", lang: str = "lang",
                    per_language: int = DOCUMENTS_PER_LANGUAGE) -> LanguageModels | None:
    """Models of all languages in ``labelled``; None without any text.

    About ``per_language`` documents of each language are used, chosen by a hash
    of their text, so the models' size does not depend on that of the corpus.
    """
    rows = labelled.select(F.col(lang).alias("lang"), F.col(text).alias("body")).dropna()
    sizes = rows.groupBy("lang").count()
    place = F.pmod(F.xxhash64("body"), F.lit(1 << 30)) / (1 << 30)
    sample = store(rows.join(F.broadcast(sizes), "lang")
                   .filter(place * F.col("count") < per_language)
                   .select("lang", "body", (F.pmod(F.xxhash64("body", F.lit(1)),
                                                   F.lit(CALIBRATION_SHARE)) == 0).alias("unseen")),
                   "language-sample")
    counted = (sample.filter("not unseen")
               .mapInArrow(_count_windows, "lang STRING, window BIGINT, n BIGINT")
               .groupBy("lang", "window").agg(F.sum("n").alias("n")).toPandas())
    if not len(counted):
        return None
    counts = {}
    for name, own in counted.groupby("lang"):
        own = own.assign(window=own["window"].to_numpy().view(np.uint64)).sort_values("window")
        counts[name] = own["window"].to_numpy(), own["n"].to_numpy()
    models = LanguageModels(counts)
    costs = (score_texts(sample.filter("unseen").select("lang", "body"), models, "lang", "body")
             .filter(F.col("letters") > 0).toPandas())
    costs = costs[costs["lang"].isin(models.languages)]
    if len(costs):
        truth = np.searchsorted(models.languages, costs["lang"].to_numpy().astype(str))
        models.calibrate(np.stack(costs["costs"].to_list()), costs["letters"].to_numpy(), truth)
    return models


@functools.lru_cache(maxsize=1)
def _loaded(models: bytes) -> LanguageModels:
    return pickle.loads(models)


def score_texts(docs: DataFrame, models: LanguageModels, key: str, text: str) -> DataFrame:
    """Per row: ``key``, lang_pred, score, accepted, letters, and costs in bits per letter."""
    shared = docs.sparkSession.sparkContext.broadcast(pickle.dumps(models))

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _loaded(shared.value)
        names = np.array(known.languages, dtype=object)
        for batch in batches:
            costs, letters = known.costs([body or "" for body in batch["body"].to_pylist()])
            best = costs.argmin(axis=1)
            rows = np.arange(len(best))
            sure = known.scores(costs, letters)[rows, best]
            some = letters > 0
            yield pa.RecordBatch.from_arrays(
                [batch["key"], pa.array(np.where(some, names[best], UNKNOWN), pa.string()),
                 pa.array(np.where(some, sure, 0.0)),
                 pa.array(some & (costs[rows, best] <= known.limits[best])),
                 pa.array(letters), pa.array(list(costs), pa.list_(pa.float64()))],
                names=[key, "lang_pred", "score", "accepted", "letters", "costs"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(F.col(key).alias("key"), F.col(text).alias("body")).mapInArrow(
        score, f"`{key}` {kind}, lang_pred STRING, score DOUBLE, accepted BOOLEAN, "
               "letters BIGINT, costs ARRAY<DOUBLE>")


def fold(doc_id: Column, folds: int) -> Column:
    """The fold (0 to ``folds`` - 1) of a document, by a checksum of its id as text."""
    return F.pmod(F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")),
                  F.lit(folds))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document; a quarter of the ids is never learned from."""
    docs = documents(spark, root)
    held_out = fold(F.col("doc_id"), 4) == 2
    models = learn_languages(docs.filter(~held_out))
    if models is None:
        return docs.select("doc_id", held_out.alias("held_out"), F.lit(UNKNOWN).alias("lang_pred"),
                           F.lit(0.0).alias("score"), F.lit(False).alias("accepted"))
    return score_texts(docs, models, "doc_id", "text").select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "accepted")
