"""Spelling variants: frequent words one letter apart, grouped under the commonest form.

Words are runs of Latin letters, with A to Z in lower case. Two words are near if they
differ by exactly one inserted, deleted or replaced letter. A word's form is its most
frequent near word, if that is several times as frequent as the word; following forms
from word to word leads to its root.

Near words are found by counting letters. One changed letter moves the letter counts of a
word by a squared distance of at most two, and its length by at most one. So words are
blocked by how many of their letters fall in each of a few classes, which fixes their
length too, and only adjacent blocks are compared. One matrix product of two blocks gives
all squared distances; the pairs at most two apart are then checked letter by letter.
A large block is cut into parts that meet each other in tasks of their own.

The vocabulary grows with the texts, and each word visits many blocks. So all joins shuffle:
going by the small stored files, Spark would send every word and visit through the driver.

Null and empty texts have no words. Repeated rows count again. An empty table gives an
empty result. Only the text column is read, so further columns may have any names.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.common import store

MIN_LETTERS = 6
MIN_COUNT = 5
# A form is at least this many times as frequent as the word.
FORM_FACTOR = 5
# Letters belong to the class of their code point modulo this number.
CLASSES = 5
# Letters in one part of a block, on the side that owns the words and on the visiting side.
OWN_LETTERS = 1 << 15
GUEST_LETTERS = 1 << 19
# Elements of one matrix product, and pairs checked letter by letter at once.
PRODUCT_SIZE = 1 << 22
PAIRS_AT_ONCE = 1 << 16
WORDS_KEPT = 1 << 18
# Longer words need more than single precision for exact squared distances.
SINGLE_PRECISION_LETTERS = 1000

# Latin-1 bytes: letters a to z and U+00C0 to U+00FF stay, A to Z become small, the rest blank.
_LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 0xC0 else 32
                 for b in range(256))


def _count_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def flush() -> pa.RecordBatch:
        words = pa.array([word.decode("latin-1") for word in counts], pa.string())
        return pa.RecordBatch.from_arrays([words, pa.array(counts.values(), pa.int64())],
                                          names=["word", "n"])

    counts: Counter = Counter()
    for batch in batches:
        for text in batch["text"].to_pylist():
            counts.update((text or "").encode("latin-1", "replace").translate(_LETTERS).split())
            if len(counts) > WORDS_KEPT:
                yield flush()
                counts.clear()
    yield flush()


def word_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """(word, n): every distinct word of the texts with its number of occurrences."""
    return (docs.select(F.col(text).alias("text"))
            .mapInArrow(_count_batches, "word STRING, n BIGINT")
            .groupBy("word").agg(F.sum("n").alias("n")))


def _letter_classes(word: Column) -> Column:
    """How many letters of the word are in each class."""
    classes = F.transform(F.split(word, ""), lambda letter: F.ascii(letter) % CLASSES)
    return F.transform(F.array(*[F.lit(c) for c in range(CLASSES)]),
                       lambda own: F.size(F.filter(classes, lambda c: c == own)))


def _visited_blocks(block: Column) -> Column:
    """The block itself and the adjacent ones that its words visit, each pair of blocks once.

    A word visits the blocks with one letter less, and those where one letter
    moved on to a later class.
    """
    moves = [[0] * CLASSES]
    for lost in range(CLASSES):
        for gained in [None, *range(lost + 1, CLASSES)]:
            moves.append([(c == gained) - (c == lost) for c in range(CLASSES)])
    steps = F.array(*[F.array(*[F.lit(int(n)) for n in move]) for move in moves])
    return F.filter(F.transform(steps, lambda step: F.zip_with(block, step, lambda a, b: a + b)),
                    lambda there: F.forall(there, lambda n: n >= 0))


def _letter_counts(codes: np.ndarray, alphabet: np.ndarray) -> np.ndarray:
    """One row per word: how often it has each letter of the alphabet."""
    letters, width = np.searchsorted(alphabet, codes), len(alphabet)
    places = letters + width * np.arange(len(codes))[:, None]
    return np.bincount(places.ravel(), minlength=width * len(codes)).reshape(-1, width)


def close_counts(own: np.ndarray, guests: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of rows whose letter counts have a squared distance of at most two.

    ``own`` and ``guests`` hold one word per row, as code points. The squared distance
    is both squared lengths less twice the inner product. Half of each length goes
    into the product as a further column, so the product alone decides.
    """
    alphabet = np.unique(np.concatenate([np.unique(own), np.unique(guests)]))
    exact = np.float32 if guests.shape[1] <= SINGLE_PRECISION_LETTERS else np.float64
    a, b = (_letter_counts(words, alphabet).astype(exact) for words in (own, guests))
    half_a, half_b = ((x * x).sum(axis=1, keepdims=True) / 2 for x in (a, b))
    left = np.hstack([a, -half_a, np.ones_like(half_a)])
    right = np.hstack([b, np.ones_like(half_b), -half_b]).T
    step = max(1, PRODUCT_SIZE // len(own))
    for at in range(0, len(guests), step):
        pairs = np.flatnonzero(left @ right[:, at:at + step] >= -1)
        width = min(step, len(guests) - at)
        for first in range(0, len(pairs), PAIRS_AT_ONCE):
            some = pairs[first:first + PAIRS_AT_ONCE]
            yield some // width, at + some % width


def one_edit_apart(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether row i of ``a`` becomes row i of ``b`` by one replaced or one added letter."""
    length = a.shape[1]
    if b.shape[1] == length:
        return (a != b).sum(axis=1) == 1
    head = np.logical_and.accumulate(a == b[:, :length], axis=1).sum(axis=1)
    tail = np.logical_and.accumulate((a == b[:, 1:])[:, ::-1], axis=1).sum(axis=1)
    return head + tail >= length


def _codes(words: np.ndarray, length: int) -> np.ndarray:
    return words.astype(f"U{length}").view(np.uint32).reshape(len(words), length)


def _near_words(own: pa.Table, guests: pa.Table) -> pa.Table:
    """Per word with near ones in these parts: how many, and the most frequent of them."""
    words = [np.array(column.to_pylist(), dtype=object)
             for column in (own["word"], guests["guest"])]
    counts = [own["n"].to_numpy(), guests["guest_n"].to_numpy()]
    found = []
    if len(words[0]) and len(words[1]):
        length = len(words[0][0])
        own_codes = _codes(words[0], length)
        lengths = np.array([len(word) for word in words[1]])
        same_block = guests["same_block"].to_numpy()
        for guest_length in (length, length + 1):
            chosen = np.flatnonzero(lengths == guest_length)
            if not len(chosen):
                continue
            codes = _codes(words[1][chosen], guest_length)
            for a, b in close_counts(own_codes, codes):
                near = one_edit_apart(own_codes[a], codes[b])
                a, b = a[near], chosen[b[near]]
                # Words of one block meet twice; the smaller one's turn counts.
                once = ~same_block[b] | (words[0][a] < words[1][b]).astype(bool)
                found.append((a[once], b[once]))
    a, b = (np.concatenate([pair[side] for pair in found] or [np.zeros(0, dtype=np.int64)])
            for side in (0, 1))
    everyone, n = np.concatenate(words), np.concatenate(counts)
    word = np.concatenate([a, b + len(words[0])])
    other = np.concatenate([b + len(words[0]), a])
    # Each word's most frequent near word comes first, the smallest of equals.
    in_use, place = np.unique(other, return_inverse=True)
    rank = np.argsort(np.argsort(everyone[in_use].astype(str), kind="stable"), kind="stable")
    order = np.lexsort((rank[place], -n[other], word))
    word, other = word[order], other[order]
    which, first, n_near = np.unique(word, return_index=True, return_counts=True)
    best = other[first]
    return pa.table({"word": pa.array(everyone[which], pa.string()),
                     "n_near": pa.array(n_near, pa.int64()),
                     "near_n": pa.array(n[best], pa.int64()),
                     "near": pa.array(everyone[best], pa.string())})


def near_words(words: DataFrame) -> DataFrame:
    """(word, n_near, near_n, near) for the rows of ``words`` (word, n) that have near ones.

    ``near`` is the most frequent near word, the smallest of equals.
    """
    blocked = store(words.select("word", "n", _letter_classes(F.col("word")).alias("block")),
                    "spelling-words")
    length = F.aggregate("block", F.lit(0), lambda total, n: total + n)
    sizes = blocked.groupBy("block").agg(F.count(F.lit(1)).alias("words"))
    visits = (sizes.select("words", F.explode(_visited_blocks(F.col("block"))).alias("block"))
              .groupBy("block").agg(F.sum("words").alias("guests")))
    parts = sizes.join(visits.hint("merge"), "block").select(
        "block", F.ceil(F.col("words") * length / OWN_LETTERS).alias("own_parts"),
        F.ceil(F.col("guests") * (length + 1) / GUEST_LETTERS).alias("guest_parts")).hint("merge")

    def part(word: str, n: Column) -> Column:
        return F.pmod(F.xxhash64(word), n)

    def every(n: Column) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), n - 1))

    owned = blocked.join(parts, "block").select(
        "word", "n", "block", part("word", F.col("own_parts")).alias("own_part"),
        every(F.col("guest_parts")).alias("guest_part"))
    guests = (blocked.select(F.col("word").alias("guest"), F.col("n").alias("guest_n"),
                             F.col("block").alias("home"),
                             F.explode(_visited_blocks(F.col("block"))).alias("block"))
              .join(parts, "block").select(
                  "guest", "guest_n", "block", (F.col("home") == F.col("block")).alias("same_block"),
                  part("guest", F.col("guest_parts")).alias("guest_part"),
                  every(F.col("own_parts")).alias("own_part")))
    cell = ["block", "own_part", "guest_part"]
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near"))
    return (owned.groupBy(*cell).cogroup(guests.groupBy(*cell))
            .applyInArrow(lambda a, b: _near_words(a, b),
                          "word STRING, n_near BIGINT, near_n BIGINT, near STRING")
            .groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best"))
            .select("word", "n_near", (-F.col("best.less")).alias("near_n"), "best.near"))


def _follow_forms(forms: DataFrame) -> DataFrame:
    """(word, root): where following ``form`` from each word of ``forms`` ends.

    Every round doubles the steps taken. A form is several times as frequent as its
    word, so the chains are short and have no circles.
    """
    roots = forms.select("word", F.col("form").alias("root"))
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        moved = store(roots.join(onward.hint("merge"), "root", "left")
                      .select("word", F.coalesce("further", "root").alias("root"),
                              F.col("further").isNotNull().alias("moved")), "spelling-roots")
        roots = moved.select("word", "root")
        if moved.filter("moved").isEmpty():
            return roots


def spelling_variants(docs: DataFrame, text: str = "text", min_letters: int = MIN_LETTERS,
                      min_count: int = MIN_COUNT, form_factor: int = FORM_FACTOR) -> DataFrame:
    """Every frequent word with its form and root.

    Columns: word, form (null without one), root (the word itself without a form), n
    (occurrences), n_near (near words), form_n (occurrences of the form).
    """
    words = store(word_counts(docs, text).filter(
        (F.length("word") >= min_letters) & (F.col("n") >= min_count)), "spelling-counts")
    is_form = F.col("near_n") >= form_factor * F.col("n")
    judged = store(words.join(near_words(words).hint("merge"), "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(is_form, F.col("near")).alias("form"),
        F.when(is_form, F.col("near_n")).alias("form_n")), "spelling-forms")
    roots = _follow_forms(judged.filter("form IS NOT NULL"))
    return judged.join(roots.hint("merge"), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
