"""Text operators on small tables with nulls, empty and long texts, copies and clashing columns."""

from __future__ import annotations

import hashlib
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tessera.llm import (
    common,
    components,
    exact_dedup,
    language_id,
    near_dedup,
    packing,
    quality_rules,
    rule_ensemble,
    secret_scan,
    sentencepiece_lattice,
    sharding,
    tokens,
    warc,
)

DOCS = "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT, kept STRING"


def words(seed: int, n: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices("abdeghilmnorstu", k=rng.randint(2, 9))) for _ in range(n)]


def sentences(seed: int, n: int) -> str:
    own = words(seed, n)
    return ".\n".join(" ".join(own[i:i + 12]) for i in range(0, n, 12))


# Made-up texts; the column ``kept`` clashes with one that the operators return.
ROWS = [
    (1, sentences(1, 90), "en", "a", 0, "x"),
    (2, sentences(1, 90).upper(), "en", "a", 0, "x"),
    (3, None, None, None, None, None),
    (4, "", "en", "b", 0, None),
    (5, "one two", "en", "b", 7, "y"),
    (6, sentences(2, 30_000), "en", "b", 0, "y"),
    (7, "ÄÖ é ä", "de", "c", 0, "y"),
    (8, "äö é ä", "de", "c", 0, "y"),
    (9, sentences(3, 60), "en", "c", 0, "y"),
    (9, sentences(3, 60), "en", "c", 0, "y"),
    (None, "\t \n ", "en", "c", 0, "y"),
]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, DOCS).repartition(3).cache()


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], DOCS)


def lowered(text: str | None) -> str:
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")


def test_exact_duplicates_match_a_grouping_of_the_texts(docs, no_docs):
    groups: dict[str, list] = {}
    for doc_id, text, *_ in ROWS:
        groups.setdefault(lowered(text), []).append(doc_id)
    want = sorted(
        ((i, max((x for x in ids if x is not None), default=None), len(ids),
          hashlib.sha256(text.encode()).hexdigest()) for text, ids in groups.items() for i in ids),
        key=str)
    got = exact_dedup.exact_duplicates(docs).collect()
    assert sorted(((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in got), key=str) == want
    assert all(r.kept == (r.doc_id == r.keep_id) for r in got)
    assert exact_dedup.exact_duplicates(no_docs).count() == 0
    assert exact_dedup.drop_exact_duplicates(no_docs).columns == docs.columns


def test_dropping_copies_keeps_one_whole_row_per_text(docs):
    kept = exact_dedup.drop_exact_duplicates(docs)
    assert kept.columns == docs.columns
    rows = kept.collect()
    assert Counter(lowered(r.text) for r in rows) == Counter({lowered(r[1]) for r in ROWS})
    assert {r.doc_id for r in rows} == {2, 4, 5, 6, 7, 8, 9, None}


def test_overfull_buckets_split_until_they_fit_or_hold_one_slot():
    buckets = exact_dedup.directory_depths({0: 3, 1: 3, 6: 50}, max_depth=3, bucket_entries=4)
    assert buckets == [(0, 1, 3), (1, 1, 3), (2, 2, 2), (4, 2, 2), (6, 1, 3), (7, 1, 3)]
    assert sum(slots for _, slots, _ in buckets) == 8


@pytest.mark.parametrize("n", [1, 2, 3, 7, 100, 1009])
def test_the_shuffle_is_a_permutation(spark, n):
    places = [r[0] for r in spark.range(n).select(
        sharding.permuted(F.col("id"), n, seed=5).alias("p")).collect()]
    assert sorted(places) == list(range(n))
    assert n < 100 or places != sorted(places)


def test_shards_are_even_and_slots_gapless(spark, docs, no_docs):
    sharded = sharding.shuffle_into_shards(docs.select("doc_id"), ["doc_id"], shards=4).collect()
    by_shard: dict[int, list[int]] = {}
    for r in sharded:
        by_shard.setdefault(r.shard, []).append(r.slot)
    sizes = [len(slots) for slots in by_shard.values()]
    assert sum(sizes) == len(ROWS) and max(sizes) - min(sizes) <= 1
    assert all(sorted(slots) == list(range(len(slots))) for slots in by_shard.values())
    assert sharding.shuffle_into_shards(no_docs.select("doc_id"), ["doc_id"]).count() == 0


def test_archive_records_read_back_exactly(spark, tmp_path):
    long = "<p>é" + "x" * 1000
    pages = [(1, "http://a.example/", long), (2, "http://b.example/\r\nX: 1", long), (3, None, None),
             (4, "u", "short"), (5, "u", "short"), (5, "u", "short")]
    warc.write_archive(spark.createDataFrame(pages, "page_id INT, url STRING, html STRING"),
                       str(tmp_path / "archive"))
    records = warc.read_archive(spark, str(tmp_path / "archive"))
    got = records.withColumn("bytes", warc.record_bytes(records)).collect()
    kinds = sorted((r.page_id, r.record_type, r.refers_to) for r in got)
    assert kinds == [(1, "revisit", 2), *[(i, "response", None) for i in (2, 3, 4, 5, 5)]]
    payloads = {i: (html or "").encode() for i, _, html in pages}
    for r in got:
        assert r.intact and bytes(r.payload) == payloads[r.page_id]
        assert r.payload_digest == hashlib.sha1(payloads[r.page_id]).hexdigest()
        head, block = bytes(r.bytes).split(b"\r\n\r\n", 1)
        fields = dict(line.split(b": ", 1) for line in head.split(b"\r\n")[1:])
        assert len(block) == int(fields[b"Content-Length"]) + 4 and b"X" not in fields
        assert r.record_type == "revisit" or block[:-4].endswith(payloads[r.page_id])
    stored = spark.read.parquet(str(tmp_path / "archive" / "payloads"))
    assert stored.count() == len(set(payloads.values()))


def brute_repeated(own: list[str]) -> int:
    grams = [tuple(own[i:i + 5]) for i in range(len(own) - 4)]
    counts = Counter(grams)
    return len({i + k for i, gram in enumerate(grams) if counts[gram] > 1 for k in range(5)})


def test_repeated_words_match_brute_force():
    rng = random.Random(4)
    for n in range(80):
        own = rng.choices("ab" if n % 2 else "abcdefgh", k=n)
        assert quality_rules.repeated_words([w.encode() for w in own]) == brute_repeated(own)


def test_word_and_line_counts(docs, no_docs, spark):
    got = {r.doc_id: r for r in quality_rules.score_documents(docs).collect()}
    assert (got[3].n_words, got[3].base_failed, got[3].kept) == (0, True, False)
    assert (got[7].n_words, got[7].word_chars) == (3, 4)
    assert got[1].kept and got[6].kept and not got[5].kept
    assert quality_rules.score_documents(docs).count() == len(ROWS)
    assert quality_rules.keep_good_documents(no_docs).count() == 0
    text = "#a *b\n\n#a *b\n #a *b\n\x0b"
    row = quality_rules.score_documents(spark.createDataFrame([(1, text, "h")],
                                        "doc_id INT, text STRING, source STRING")).first()
    assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines) == (6, 12, 6, 1)


def test_boilerplate_goes_and_copies_stay(spark):
    notice = "all rights reserved by the owner of this site and others 2024"
    rows = [(i, f"{notice}\n{sentences(i + 10, 40)}", "h") for i in range(30)]
    rows += [(100 + i, f"{notice}\n{i} only", "h") for i in range(2)]
    family = sentences(5, 80).split("\n")
    for i in range(40):  # near copies of one text, each with one changed line
        own = [*family]
        own[i % len(own)] = " ".join(words(i + 500, 12))
        rows.append((200 + i, "\n".join(own), "h"))
    good = quality_rules.keep_good_documents(
        spark.createDataFrame(rows, "doc_id INT, text STRING, source STRING"))
    texts = {r.doc_id: r.text for r in good.collect()}
    assert texts == {i: sentences(i + 10, 40) if i < 30 else text
                     for i, text, _ in rows if not 100 <= i < 200}


def test_pages_of_notices_are_rejected_and_near_copies_stay(spark):
    notices = [" ".join(words(i + 900, 11)) for i in range(4)]
    rows = [(i, "\n".join([*notices[:2], " ".join(words(i + 1000, 4))]), "h") for i in range(60)]
    rows += [(100 + i, "\n".join([*notices[i % 2:3], " ".join(words(i + 2000, 15))]), "h")
             for i in range(40)]
    rows += [(200 + i, f"{notices[3]}\n{sentences(i + 3000, 30)}", "h") for i in range(20)]
    short = sentences(6, 36).split()
    for i in range(50):  # near copies of a short text, each with one word more
        rows.append((300 + i, " ".join(short[:12]) + "\n" + " ".join(short[12:24]) + "\n"
                     + " ".join(short[24:]) + " " + words(i + 4000, 1)[0], "h"))
    table = spark.createDataFrame([*rows, (1, rows[1][1], None), (1, None, rows[1][1])],
                                  "doc_id INT, text STRING, source STRING")
    # A plain count of the lines; the family of near copies counts once.
    counts = Counter(line for i, text, _ in rows for line in set(text.split("\n")) if i < 300)
    expected = {}
    for i, text, _ in rows:
        own = [line for line in text.split("\n") if counts[line] <= quality_rules.LINE_LIMIT]
        if len(" ".join(own).split()) >= 10:
            expected[i] = "\n".join(own)
    assert set(expected) == {i for i, _, _ in rows if i >= 100}
    good = quality_rules.keep_good_documents(table).collect()
    assert {r.doc_id: r.text for r in good if r.source == "h"} == expected
    assert [r.doc_id for r in good if r.source != "h"] == [1]


def test_near_duplicates_match_brute_force(spark, docs, no_docs):
    rng = random.Random(7)
    texts = [words(i, 150) for i in range(30)]
    for i in range(20):
        for share in (0.01, 0.03, 0.2):
            texts.append([w if rng.random() > share else "new" + w for w in texts[i]])
    texts += [texts[0], ["short"], ["short"], [], []]

    def shingles(own: list[str]) -> set:
        return {tuple(own[i:i + 5]) for i in range(max(1, len(own) - 4))}

    parent = list(range(len(texts)))

    def root(x: int) -> int:
        while parent[x] != x:
            x = parent[x]
        return x

    sets = [shingles(t) for t in texts]
    for i, a in enumerate(sets):
        for j in range(i):
            if len(a & sets[j]) >= 0.8 * len(a | sets[j]):
                low, high = sorted((root(i), root(j)))
                parent[high] = low
    table = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)],
                                  "doc_id INT, text STRING")
    got = {r.doc_id: r.class_id for r in near_dedup.near_duplicates(table).collect()}
    assert got == {i: root(i) for i in range(len(texts))}
    kept = [r.doc_id for r in near_dedup.drop_near_duplicates(table).collect()]
    assert sorted(kept) == sorted(set(got.values()))
    assert near_dedup.near_duplicates(docs).count() == len(ROWS)
    assert near_dedup.drop_near_duplicates(no_docs).count() == 0


def test_near_duplicates_among_pages_of_one_template(spark):
    template = words(1, 400)
    rows = []
    for i in range(250):  # two pages share nearly half of what the template leaves them
        own = words(i + 1000, 100)
        rows.append((2 * i, " ".join(template + own)))
        rows.append((2 * i + 1, " ".join(template + own[:46] + words(i + 2000, 54))))
    table = spark.createDataFrame(rows, "doc_id INT, text STRING")
    got = {r.doc_id: r.class_id for r in near_dedup.near_duplicates(table).collect()}
    assert got == {i: i - i % 2 for i in range(500)}


def test_only_shared_sketches_are_compared(spark):
    own = {n: [100 * n + i for i in range(near_dedup.SKETCHES)] for n in (1, 2, 3)}
    own[2][4] = own[1][4]
    own[3][5] = own[1][4]  # an equal hash in another place is another sketch
    rows = [(node, 9, sketches) for node, sketches in own.items()]
    sketched = spark.createDataFrame(rows, "node BIGINT, windows INT, sketches ARRAY<BIGINT>")
    found = near_dedup._candidates(sketched)
    assert {(r.node, r.weight) for r in found.collect()} == {(1, 2), (2, 2)}
    buckets = near_dedup._buckets(found, near_dedup.WIDTHS).collect()
    assert sorted(r.node for r in buckets) == [1, 2]
    assert len({r.bucket for r in buckets}) == 1


def test_rows_without_a_partner_stay_out_of_the_shuffle(spark):
    rows = spark.range(20_000).select(F.xxhash64("id").alias("node"), "id")
    keys = rows.filter("id % 50 = 0").select("node")
    found = common.likely_matches(rows, keys, "node")
    assert found.columns == ["node", "id"]
    ids = [row.id for row in found.collect()]
    assert {i for i in ids if i % 50 == 0} == set(range(0, 20_000, 50))
    assert len(ids) == len(set(ids)) < 500


def test_long_texts_reach_python_in_small_batches(spark):
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([batch.nbytes])], names=["size"])

    texts = spark.range(0, 10_000, 1, 1).select(F.repeat(F.lit("x"), 4000).alias("text"))
    before = spark.conf.getAll
    stored = common.store(texts.mapInArrow(sizes, "size BIGINT"), "batch-sizes")
    assert stored.agg(F.max("size")).first()[0] < 10_000_000
    assert spark.conf.getAll == before


def test_alignment_wants_the_order_of_the_text():
    own = words(1, 200)
    there = near_dedup.distinct_windows(" ".join(own).encode())
    swapped = near_dedup.distinct_windows(" ".join(own[100:] + own[:100]).encode())
    assert near_dedup.aligned_similarity(there, there) == 1.0
    assert near_dedup.aligned_similarity(there, swapped) == 0.0


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(100, i) for i in range(101, 150)] + [(7, 7)]
    got = dict(components.connected_components(spark.createDataFrame(links, "a LONG, b LONG"))
               .collect())
    assert got == {i: 1 for i in range(1, 41)} | {i: 100 for i in range(100, 150)}


# The credentials in these texts are made up for the test.
KEY = "q7Xv92LmZp04RtYw8KdB31nC"


def test_secrets_are_found_and_redacted(docs, no_docs, spark):
    text = (f'é Api_Key = "{KEY}" AKIA{"Q7" * 7} AKIA12 {"0f" * 8} pass {KEY[::-1]} '
            f'release-2024-stable-version {"ab" * 20} token=short')
    table = spark.createDataFrame([(1, text), (2, None)], "doc_id INT, text STRING")
    found = {r.doc_id: r for r in secret_scan.scan_secrets(table).collect()}
    spans = [s.split(":") for s in found[1].spans.split(",")]
    assert [(kind, text[int(a):int(b)]) for kind, a, b in spans] == [
        ("assign", f'Api_Key = "{KEY}'), ("access", "AKIA" + "Q7" * 7), ("hex", "0f" * 8),
        ("random", KEY[::-1]), ("hex", "ab" * 20)]
    base = ",".join(":".join(s) for s in spans if s[0] != "random")
    assert found[1].base_sha256 == hashlib.sha256(base.encode()).hexdigest()
    assert (found[2].n_assign, found[2].spans) == (0, "")
    clean = {r.doc_id: r.text for r in secret_scan.redact_secrets(table).collect()}
    assert clean[2] is None and KEY not in clean[1] and "release-2024-stable-version" in clean[1]
    assert clean[1].count(secret_scan.REPLACEMENT) == 5
    assert secret_scan.redact_secrets(docs).count() == len(ROWS)
    assert secret_scan.scan_secrets(no_docs).count() == 0


def test_packing_fills_sequences_without_gaps(docs, no_docs, tmp_path):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokens.vocabulary_file(packing.VOCABULARY))
    want = {}
    for doc_id, text, *_ in ROWS:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for piece, at in enumerate(range(0, len(ids), 2048)):
            own = np.array(ids[at:at + 2048], dtype="<u4")
            want[doc_id, piece] = (at, len(own), own.tobytes())
    rows = packing.pack_documents(docs).collect()
    assert {(r.doc_id, r.piece): (r.start, r.length, bytes(r.ids)) for r in rows} == want
    places: dict[int, list] = {}
    for r in rows:
        places.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for own in places.values():
        assert [offset for offset, _ in sorted(own)] == np.cumsum(
            [0, *[length for _, length in sorted(own)]]).tolist()[:-1]
        assert sum(length for _, length in own) <= 2048
    assert packing.pack_documents(no_docs).count() == 0
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    assert {(r.doc_id, r.piece): r.ids_crc32 for r in packing.packed_documents(
        docs.sparkSession, str(tmp_path)).collect()} == {
            key: zlib.crc32(ids) for key, (_, _, ids) in want.items()}


def test_two_pieces_replace_the_smallest_where_they_fit_better():
    # Greedy filling takes 6 and 3; 2 and 2 fill the gap behind 6 completely.
    plan = packing.plan_sequences({6: 1, 3: 1, 2: 2}, size=10)
    assert sorted((length, pieces, sequence) for _, pieces, length, sequence, _, _ in plan) == [
        (2, 2, 0), (3, 1, 1), (6, 1, 0)]


def test_plans_place_every_piece_once():
    rng = random.Random(2)
    for _ in range(40):
        counts = Counter(rng.randint(1, 50) for _ in range(rng.randint(1, 300)))
        plan = packing.plan_sequences(counts, size=50)
        assert sum(row[1] for row in plan) == sum(counts.values())
        filled: Counter = Counter()
        for _, pieces, length, sequence, each, _ in plan:
            for i in range(pieces):
                filled[sequence + i // each] += length
        assert max(filled.values()) <= 50
        assert len(filled) <= 1.25 * sum(k * n for k, n in counts.items()) / 50 + 1


ODD_TEXTS = ["", " ", "a", " a", "a  b ", "\n x", "a\tb", "ﬁ ２ é", "<s> x </s>", "  \n  a   b    c",
             "日本𝔸\x00b", "a" * 40, "=" * 35, "abab" * 60, "İstanbul ΑΣ. don't²", "<|endoftext|>"]


def test_piece_ids_equal_those_of_the_library(spark, docs):
    import sentencepiece

    model = tokens.vocabulary_file(sentencepiece_lattice.VOCABULARY)
    library = sentencepiece.SentencePieceProcessor(model_file=model)
    rng = random.Random(3)
    texts = [*ODD_TEXTS, *[t or "" for _, t, *_ in ROWS],
             *["".join(rng.choices("abetion  \n_-=*/éß日", k=200)) for _ in range(60)]]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id INT, text STRING")
    encoded = sentencepiece_lattice.encode_pieces(table)
    rows = encoded.collect()
    assert {r.doc_id: r.ids for r in rows} == {i: library.encode(t) for i, t in enumerate(texts)}
    assert all(r.decodes_to_text for r in rows)
    decoded = sentencepiece_lattice.decode_pieces(encoded)
    assert dict(decoded.collect()) == dict(enumerate(texts))


def test_word_ids_equal_those_of_the_library():
    from tokenizers import Tokenizer

    with open(tokens.vocabulary_file(packing.VOCABULARY), encoding="utf-8") as file:
        definition = file.read()
    library = Tokenizer.from_str(definition)
    library.encode_special_tokens = True
    got = tokens.WordEncoder(definition).encode([t.encode() for t in ODD_TEXTS])
    assert [np.frombuffer(ids, "<u4").tolist() for ids in got] == [
        library.encode(t, add_special_tokens=False).ids for t in ODD_TEXTS]


def test_kneser_ney_probabilities_add_up_to_one():
    text = "the cat sat on the mat and the dog sat on the cat "
    windows, n = np.unique(language_id.letter_windows([text])[0], return_counts=True)
    levels = language_id.kneser_ney(windows, n)
    context = np.uint64(ord("t") << 32 | ord("h") << 16)
    letters = levels[0].grams
    total = (2.0 ** -language_id.window_bits(levels, context | letters)).sum()
    assert total == pytest.approx(1, abs=1.0 / len(letters))


def test_languages_of_unseen_texts(spark):
    rng = random.Random(8)
    sounds = {"aa": ["ka", "to", "mi", "ru"], "bb": ["sch", "ung", "er", "tz"]}

    def text(lang: str) -> str:
        return " ".join("".join(rng.choices(sounds[lang], k=3)) for _ in range(30))

    rows = [(i, text(lang), lang) for i in range(60) for lang in sounds] + [(1, "x", None)]
    table = spark.createDataFrame(rows, "doc_id INT, text STRING, lang STRING")
    models = language_id.learn_languages(table)
    new = [(i, text(lang), lang) for i in range(20) for lang in sounds]
    new += [(90, None, "und"), (91, "12 !\0", "und"), (92, "", "und"), (93, text("bb"), "bb")]
    scored = language_id.score_texts(spark.createDataFrame(new, table.schema), models, "lang",
                                     "text").collect()
    assert all(r.lang == r.lang_pred and 0 <= r.score <= 1 for r in scored)
    assert language_id.learn_languages(table.limit(0)) is None


def test_rules_tell_good_from_poor_texts(spark, no_docs):
    rows = [(i, sentences(i, 60) if i % 3 else "### " * 30 + sentences(i, 20)) for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id INT, text STRING")
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(200)] + [(7, None)],
                                   "doc_id INT, label INT")
    model = rule_ensemble.learn_rules(rule_ensemble.labelled_sample(docs, labels))
    assert model.rules and "if" in str(model)
    scored = (rule_ensemble.with_statistics(docs, ["doc_id"])
              .select("doc_id", model.score().alias("score")).filter("doc_id >= 200").collect())
    assert all((r.score >= rule_ensemble.THRESHOLD) == (r.doc_id % 3 > 0) for r in scored)
    nothing = rule_ensemble.learn_rules(rule_ensemble.labelled_sample(no_docs, labels))
    empty = spark.createDataFrame([(1, None), (2, "")], "doc_id INT, text STRING")
    scores = rule_ensemble.with_statistics(empty, ["doc_id"]).select(nothing.score()).collect()
    assert [r[0] for r in scores] == [0.5, 0.5]


def test_spellings_of_a_word_share_its_tokens():
    with open(tokens.vocabulary_file(packing.VOCABULARY), encoding="utf-8") as file:
        encoder = tokens.WordEncoder(file.read())
    model, seen = encoder._model, []

    class Counted:
        def tokenize(self, word):
            seen.append(word)
            return model.tokenize(word)

    encoder._model = Counted()
    list(encoder.encode([b"Meadow meadow, MEADOW (meadow) meadow*** meadow"]))
    assert seen == ["meadow"]


def test_the_component_search_runs_no_join_twice(spark):
    settings = {"spark.sql.adaptive.coalescePartitions.enabled": "false",
                "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {key: spark.conf.get(key) for key in settings}
    tracker = spark.sparkContext.statusTracker()
    earlier = set(tracker.getJobIdsForGroup(None))
    links = spark.createDataFrame([(i, i + 1) for i in range(1, 9)], "a LONG, b LONG").coalesce(1)
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        components.connected_components(links)
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    jobs = set(tracker.getJobIdsForGroup(None)) - earlier
    stages = {stage for job in jobs for stage in tracker.getJobInfo(job).stageIds}
    tasks = sum(info.numCompletedTasks for s in stages if (info := tracker.getStageInfo(s)))
    # 183 tasks on 8 partitions; with each join run for both of its results, 277.
    assert 0 < tasks < 230
