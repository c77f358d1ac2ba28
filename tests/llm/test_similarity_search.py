"""Spelling variants, hard negatives and SimHash components against brute force."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from tessera.llm import hard_negatives, simhash, spelling

# Extra columns whose names the operators use themselves.
DOCS = "doc_id BIGINT, text STRING, print STRING, word STRING, n STRING, component STRING"


def docs_of(spark, texts):
    rows = [(i, text, "x", None, "y", None) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS).repartition(3)


# --- spelling ---------------------------------------------------------------------------

def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def expected_variants(texts, min_letters=6, min_count=5, factor=5):
    counts = Counter()
    for text in texts:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            counts["".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in run)] += 1
    words = {w: n for w, n in counts.items() if len(w) >= min_letters and n >= min_count}
    near = {w: [v for v in words if one_edit(w, v)] for w in words}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-words[v], v), default=None)
        form[w] = best if best and words[best] >= factor * words[w] else None

    def root(w):
        return root(form[w]) if form[w] else w

    return {w: (form[w], root(w), n, len(near[w]), words.get(form[w])) for w, n in words.items()}


def variants(docs, **options):
    return {r["word"]: (r["form"], r["root"], r["n"], r["n_near"], r["form_n"])
            for r in spelling.spelling_variants(docs, **options).collect()}


def test_spelling_variants_match_brute_force(spark):
    rng = random.Random(5)
    bases = ["".join(rng.choices("abcéÿ", k=rng.randint(5, 8))) for _ in range(12)]
    texts = [None, "", " \n", "漢字 1234 ×÷", "q" * 3000 + " " + " ".join(["r" * 3000] * 5)]
    for _ in range(400):
        word = rng.choice(bases)
        at = rng.randrange(len(word))
        letter = rng.choice(["", "a", "É", word[at] + "b"]) if rng.random() < 0.3 else word[at]
        texts.append(f"{word[:at]}{letter}{word[at + 1:]}, {word.upper()}-{rng.choice(bases)}")
    found = variants(docs_of(spark, texts * 4))
    assert found == expected_variants(texts * 4)
    assert any(form for form, *_ in found.values())


def test_forms_are_followed_to_the_root_and_ties_take_the_smaller_word(spark):
    counts = {"walking": 125, "walkin": 25, "walkn": 5, "stones": 5, "stoned": 50, "stoner": 50}
    docs = docs_of(spark, [f"{word} " * n for word, n in counts.items()])
    found = variants(docs, min_letters=5)
    assert found["walkn"] == ("walkin", "walking", 5, 1, 25)
    assert found["stones"] == ("stoned", "stoned", 5, 2, 50)
    assert found["stoner"] == (None, "stoner", 50, 2, None)


def test_large_blocks_are_compared_in_parts(spark, monkeypatch):
    monkeypatch.setattr(spelling, "OWN_LETTERS", 40)
    monkeypatch.setattr(spelling, "GUEST_LETTERS", 90)
    rng = random.Random(6)
    texts = ["".join(rng.choices("ab", k=6)) + " " + "".join(rng.choices("ab", k=7))
             for _ in range(600)]
    assert variants(docs_of(spark, texts), min_count=2) == expected_variants(texts, min_count=2)


def test_words_and_their_visits_never_pass_through_one_process(spark):
    words = spark.createDataFrame([("walking", 9), ("walkin", 5)], "word STRING, n BIGINT")
    plan = spelling.near_words(words)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_spelling_of_no_documents(spark):
    assert variants(docs_of(spark, [])) == {} == variants(docs_of(spark, [None, "", "short"]))


# --- hard negatives ---------------------------------------------------------------------

VECTORS = "vec_id BIGINT, embedding ARRAY<FLOAT>, label INT, row STRING, id STRING, rank STRING"


def vectors_of(spark, rows):
    return spark.createDataFrame([(*r, "x", "y", None) for r in rows], VECTORS).repartition(3)


def expected_negatives(rows, is_anchor):
    usable = sorted((i, [int(np.floor(np.float64(np.float32(x)) * 256)) for x in v], label)
                    for i, v, label in rows if label is not None and v is not None
                    and all(x is not None and np.isfinite(x) for x in v))
    found = []
    for at, (anchor, vector, label) in enumerate(usable):
        if not is_anchor(anchor):
            continue
        scored = [(-sum(a * b for a, b in zip(vector, v, strict=False)), i, at_v, other == label)
                  for at_v, (i, v, other) in enumerate(usable) if at_v != at]
        scored.sort()
        for minus, positive, _, _ in [s for s in scored if s[3]][:5]:
            score = -minus
            fits = [s for s in scored if not s[3] and 80 * score <= -100 * s[0] <= 100 * score]
            found += [(anchor, positive, rank, i, score, -m)
                      for rank, (m, i, _, _) in enumerate(fits[:5], start=1)]
    return sorted(found)


def mined(vectors):
    return sorted(tuple(r) for r in hard_negatives.hard_negatives(
        vectors, F.col("vec_id") % 10 == 0).collect())


def test_hard_negatives_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", 64)
    monkeypatch.setattr(hard_negatives, "BLOCK_ANCHORS", 7)
    rng = np.random.default_rng(3)
    rows = [(i, (rng.normal(size=6) + 0.4).tolist(), int(rng.integers(4))) for i in range(300)]
    rows += [(i, rows[20][1], i % 3) for i in range(300, 360)]  # many ties
    rows += [(400, None, 1), (410, [0.5] * 6, None), (420, [None] + [0.5] * 5, 1),
             (430, [float("nan")] * 6, 1), (440, [float("inf")] + [0.1] * 5, 2),
             (450, [0.0] * 6, 1), (460, [], 2), (470, [1.5, 0.5], 3), (470, [1.5, 0.5], 3)]
    found = mined(vectors_of(spark, rows))
    assert found == expected_negatives(rows, lambda i: i % 10 == 0)
    assert len(found) > 200


def test_threshold_stops_before_all_rows_are_scored():
    vectors = np.zeros((5000, 2), dtype=np.int64)
    vectors[:, 0] = np.arange(5000)
    lists = hard_negatives.SortedLists(vectors)
    lists.vectors = Counted(vectors)
    (rows, scores), = lists.best(np.array([2, 0]), np.ones(5000, dtype=bool), [(0, 9000)], 3)
    assert rows.tolist() == [4500, 4499, 4498] and scores.tolist() == [9000, 8998, 8996]
    assert lists.vectors.rows_read < 2000


class Counted:
    """An array that counts the rows read from it."""

    def __init__(self, rows):
        self.rows, self.rows_read = rows, 0

    def __len__(self):
        return len(self.rows)

    def __getitem__(self, which):
        self.rows_read += len(which)
        return self.rows[which]


def test_hard_negatives_of_few_or_no_rows(spark):
    assert mined(vectors_of(spark, [])) == []
    assert mined(vectors_of(spark, [(0, [0.5], 1)])) == []
    assert mined(vectors_of(spark, [(0, [0.5], 1), (1, [0.5], 2)])) == []


# --- SimHash ----------------------------------------------------------------------------

def expected_print(text: str | None) -> int:
    lowered = (text or "").encode().lower()
    found = re.findall(rb"[^\x20\x09-\x0D]+", lowered)
    if not found:
        return 0
    size = min(3, len(found))
    hashes = [xxhash.xxh64_intdigest(b" ".join(found[i:i + size]), 42)
              for i in range(len(found) - size + 1)]
    return sum(1 << bit for bit in range(64)
               if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_documents_with_odd_texts_share_components_as_fingerprints_do(spark):
    rng = random.Random(8)
    long_text = " ".join(rng.choices(["ab", "c", "Def", "gh\x0b", "é"], k=70_000))
    texts = [None, "", "\t \n", "one", "ONE", "one two", "a b c d", "a  b\nC d", long_text,
             long_text + " end", "É", "é", "x y z w", "a b c d"]
    found = {r["doc_id"]: r for r in simhash.similar_documents(docs_of(spark, texts)).collect()}
    prints = [expected_print(text) for text in texts]
    assert [int(found[i]["fingerprint"], 16) for i in range(len(texts))] == prints
    assert all(len(r["fingerprint"]) == 16 for r in found.values())
    assert [found[i]["component_id"] for i in range(len(texts))] == smallest_reachable(prints)


def smallest_reachable(prints):
    component = list(range(len(prints)))
    changed = True
    while changed:
        changed = False
        for a, b in combinations(range(len(prints)), 2):
            low = min(component[a], component[b])
            if (prints[a] ^ prints[b]).bit_count() <= 2 and component[a] != component[b]:
                component[a] = component[b] = low
                changed = True
    return component


@pytest.fixture(scope="module")
def clustered():
    """Fingerprints with chains and dense clusters of close ones."""
    rng = np.random.default_rng(4)
    prints = rng.integers(0, 1 << 63, 1500, dtype=np.uint64)
    for _ in range(4):
        flips = np.uint64(1) << rng.integers(0, 64, len(prints)).astype(np.uint64)
        prints = np.concatenate([prints, prints[:300] ^ flips[:300] ^ flips[-300:]])
    return np.unique(prints)


def test_tree_search_finds_every_link(spark, clustered, monkeypatch):
    monkeypatch.setattr(simhash, "PAIRS_AT_ONCE", 1 << 10)
    monkeypatch.setattr(simhash, "SHARD_PRINTS", 128)
    expected = smallest_reachable([int(p) for p in clustered])
    alone = simhash.link_prints(clustered, np.ones(len(clustered), dtype=bool))
    assert alone.tolist() == expected
    rows = spark.createDataFrame([(int(p),) for p in clustered.view(np.int64)], "print BIGINT")
    links = simhash.fingerprint_links(rows).collect()
    root = np.arange(len(clustered))
    place = {int(p): i for i, p in enumerate(clustered.view(np.int64))}
    simhash._unite(root, np.array([place[r["a"]] for r in links]),
                   np.array([place[r["b"]] for r in links]))
    assert root.tolist() == expected


def test_components_of_no_documents(spark):
    assert simhash.similar_documents(docs_of(spark, [])).collect() == []
