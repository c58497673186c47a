"""The text operators on small tables made up for the tests, against plain Python."""

import collections
import os
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from rulepipe.llm import components, decontaminate, language, licenses, near_duplicates, packing, quality_model, quality_rules, repeated_text, token_counts, toxicity
from rulepipe.llm.arrays import as_texts
from rulepipe.storage import run_folder

WORDS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
SCHEMA = "doc_id long, text string, n_words string, SPANS string"
TOKENIZERS = os.environ.get("TOKENIZER_DIR")


def words(text):
    return WORDS.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))


@pytest.fixture(scope="module")
def texts():
    draw = np.random.default_rng(7)
    vocabulary = [a + b for a in ("ba", "né", "ti", "lo", "ku") for b in ("ra", "so", "mi", "ße", "du", "x1")]
    made = [" ".join(draw.choice(vocabulary, n)) for n in (1, 4, 12, 13, 60, 60, 200, 3000)]
    near = made[6].split()
    near[50] = "Changed"
    odd = [None, "", " \n\t", "!!!", "!!!", "漢字 テスト", "a" * 400, "b" + "a" * 120, "é" * 60, "don't <|endoftext|>  x"]
    return [*made, " ".join(near), made[6].replace("a", "A"), made[4] + "\n" + made[5], made[7], *odd]


@pytest.fixture(scope="module")
def documents(spark, texts):
    return spark.createDataFrame([(i, t, "own", "own") for i, t in enumerate(texts)], SCHEMA)


@pytest.fixture(scope="module")
def no_documents(spark):
    return spark.createDataFrame([], SCHEMA)


def test_benchmark_spans_match_brute_force(spark, documents, no_documents, texts):
    items = [("a", texts[4]), ("b", " ".join(texts[6].split()[20:40])), ("c", texts[1]), ("a", texts[4]), ("d", None), ("e", "?")]
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    windows = collections.defaultdict(set)
    for name, text in items:
        w = words(text)
        for i in range(max(1, len(w) - 12) if w else 0):
            windows[tuple(w[i : i + 13])].add(name)
    for limit in (1 << 20, 1):  # one pass, then one pass per test text
        found = {r.doc_id: r for r in decontaminate.contamination(decontaminate.benchmark_spans(documents, benchmark, pattern_bytes=limit)).collect()}
        for i, text in enumerate(texts):
            w, hit, names = words(text), set(), set()
            for window, owners in windows.items():
                for at in range(len(w) - len(window) + 1):
                    if tuple(w[at : at + len(window)]) == window:
                        hit.update(range(at, at + len(window)))
                        names |= owners
            assert (found[i].n_words, found[i].n_hit, set(found[i]["items"])) == (len(w), len(hit), names)
    assert decontaminate.benchmark_spans(no_documents, benchmark).count() == 0
    assert decontaminate.benchmark_spans(documents, benchmark.limit(0)).where("size(spans) > 0").count() == 0
    kept = decontaminate.remove_contaminated(documents, benchmark)
    assert kept.columns == documents.columns and 4 not in {r.doc_id for r in kept.collect()}


def test_repeated_text_matches_brute_force(documents, no_documents, texts):
    got = {r.doc_id: (r.n_bytes, r.n_removed, bytes(r.kept)) for r in repeated_text.cut_repeated(documents).collect()}
    seen = {}
    for i, text in enumerate(texts):
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for at in range(len(data) - 49):
            if seen.setdefault(data[at : at + 50], i) < i:
                gone[at : at + 50] = True
        assert got[i] == (len(data), gone.sum(), bytes(np.frombuffer(data, np.uint8)[~gone]))
    assert repeated_text.cut_repeated(no_documents).count() == 0
    cut = repeated_text.drop_repeated(documents)
    assert cut.columns == documents.columns and cut.where("text is null").count() == 1


def test_near_duplicates(documents, no_documents):
    found = {r.doc_id: r.class_id for r in near_duplicates.near_duplicates(documents).collect()}
    grouped = {i: c for i, c in found.items() if i != c}
    # 8 and 9 are edits of 6, 11 copies 7; null and empty texts are equal, as are the two "!!!"
    assert grouped == {8: 6, 9: 6, 11: 7, 13: 12, 16: 15}
    assert near_duplicates.near_duplicates(no_documents).count() == 0
    kept = near_duplicates.drop_near_duplicates(documents)
    assert kept.columns == documents.columns and kept.count() == len(found) - len(grouped)


def test_every_document_of_a_bucket_finds_its_likes(spark):
    base = [f"w{i}" for i in range(200)]

    def edited(*places):
        return " ".join(f"x{i}" if any(at <= i < at + 14 for at in places) else w for i, w in enumerate(base))

    # 40 leads the bucket, 24 comes next; 1 is like 2 alone, which is like 40; 5 to 24 are like each other alone
    other = [f"v{i}" for i in range(200)]
    made = {1: edited(20, 60), 2: edited(20), 3: edited(120), 40: edited(), **{i: " ".join([*other[:-1], f"y{i}"]) for i in range(5, 25)}}
    texts = spark.createDataFrame(list(made.items()), "id long, text string")
    signed = near_duplicates.map_texts(texts, near_duplicates.sign, near_duplicates.FIELDS, keep=["id"])
    members = signed.select(F.lit(1).cast("long").alias("key"), "id", "n_shingles", F.lit(len(made)).cast("long").alias("n"))
    links = near_duplicates.link_buckets(members, texts, 0.8)
    found = {r.node: r.component for r in components.components(links).collect()}
    assert found == {**dict.fromkeys((1, 2, 3, 40), 1), **dict.fromkeys(range(5, 25), 5)}


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(5, 5), (3, 2)]
    found = {r.node: r.component for r in components.components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(41)}, **{i: 100 for i in range(100, 130)}}


@pytest.mark.skipif(not TOKENIZERS, reason="needs tokenizer files")
def test_token_counts_and_packing_match_the_library(spark, documents, no_documents, texts):
    path, cache = f"{TOKENIZERS}/word_bpe_49k.json", run_folder(spark, "test-cache")
    expected = [len(x.ids) for x in Tokenizer.from_file(path).encode_batch([t or "" for t in texts], add_special_tokens=False)]
    for _ in range(2):  # the second run finds everything in the cache
        counted = {r.doc_id: r.n_tokens for r in token_counts.count_document_tokens(documents, path, cache).collect()}
        assert [counted[i] for i in range(len(texts))] == expected
    assert spark.read.parquet(cache).count() == len({t or "" for t in texts})

    path = f"{TOKENIZERS}/byte_bpe_50k.json"
    encoded = Tokenizer.from_file(path).encode_batch([t or "" for t in texts], add_special_tokens=False)
    pieces, sequences = collections.defaultdict(list), collections.defaultdict(list)
    for r in packing.pack(documents, path, size=64).collect():
        pieces[r.doc_id].append((r.start, np.frombuffer(bytes(r.ids), "<u4").tolist()))
        sequences[r.sequence_id].append((r.offset, r.length))
    for i, x in enumerate(encoded):
        assert [t for _, ids in sorted(pieces[i]) for t in ids] == [*x.ids, 0]
    for placed in sequences.values():
        ends = np.cumsum([n for _, n in sorted(placed)])
        assert [o for o, _ in sorted(placed)] == [0, *ends[:-1]] and ends[-1] <= 64 and ends[-1] & (ends[-1] - 1) == 0
    assert packing.pack(no_documents, path).count() == 0


@pytest.mark.skipif(not TOKENIZERS, reason="needs tokenizer files")
def test_documents_without_an_id_are_counted(spark):
    rows = spark.createDataFrame([(None, "one"), (None, "one"), (None, "two words"), (1, "three")], "doc_id long, text string")
    cache = run_folder(spark, "test-cache")
    counted = token_counts.count_document_tokens(rows, f"{TOKENIZERS}/word_bpe_49k.json", cache).collect()
    assert sorted(r.n_bytes for r in counted) == [3, 3, 5, 9] and all(r.n_tokens for r in counted)
    assert spark.read.parquet(cache).count() == 3


@pytest.mark.skipif(not TOKENIZERS, reason="needs tokenizer files")
def test_close_documents_are_packed_together_from_anywhere(spark):
    # documents i and i + 40 have the same words, in another order
    topics = [[f"t{i}w{j}" for j in range(30)] for i in range(40)]
    rows = [(i, " ".join(["x", *w])) for i, w in enumerate(topics)] + [(i + 40, " ".join(["x", *w[::-1]])) for i, w in enumerate(topics)]
    packed = packing.pack(spark.createDataFrame(rows, "doc_id long, text string"), f"{TOKENIZERS}/byte_bpe_50k.json", shard_bytes=2000)
    order = [r.doc_id for r in packed.where("start = 0").orderBy("sequence_id", "offset").collect()]
    assert sorted(order) == list(range(80))
    assert sum(abs(a - b) == 40 for a, b in zip(order, order[1:])) >= 25


def test_quality_rules_and_ablation(spark, no_documents):
    good = " ".join(f"word{i}" for i in range(40))
    rows = [(1, good), (2, "one two three four five six seven eight " * 9), (3, "a# b# c#"), (4, None), (5, good + "\n" + "x y\n" * 5)]
    ledger = quality_rules.rule_ledger(spark.createDataFrame(rows, "doc_id long, text string"))
    got = {r.doc_id: (r.n_words, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in ledger.collect()}
    assert got == {1: (40, 0, 0, 0), 2: (72, 0, 0, 72), 3: (3, 3, 0, 0), 4: (0, 0, 0, 0), 5: (50, 0, 4, 10)}
    assert {r.doc_id for r in ledger.where(quality_rules.passes(quality_rules.DEFAULT_POLICY)).collect()} == {1}
    report = {r.rule: (r.failed, r.failed_alone) for r in quality_rules.ablation(ledger, quality_rules.BASE_POLICY).collect()}
    assert report == {"too_few_words": (2, 2), "repeated_text": (1, 1)}
    assert quality_rules.rule_ledger(no_documents).count() == 0


def test_licenses(spark, documents, no_documents):
    far = "filler " * 70
    rows = [(1, far + "Released under the\nMIT License. " + far + "CC BY-NC 4.0"), (2, "This is licensed under the GNU General Public License"), (3, "the license"), (4, None)]
    got = {r.doc_id: (r.places, r.phrase_labels, r.notice_labels) for r in licenses.license_matches(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {1: ([71, 145], ["cc-by-nc", "mit"], []), 2: ([], [], ["gpl"]), 3: ([], [], []), 4: ([], [], [])}
    assert licenses.license_matches(documents).count() == documents.count()
    assert licenses.license_matches(no_documents).count() == 0


def test_ngrams_come_text_by_text_and_rank_by_frequency():
    given = ["To be, or  not to be", None, "é", "", "a1b", "...", "the the the  theme"]
    owners, keys = language.ngrams(as_texts(pa.array(given)))
    assert (np.diff(owners) >= 0).all()
    for i, text in enumerate(given):
        plain = "".join(chr(c) if c > 127 or chr(c).isalpha() else " " for c in (text or "").lower().encode())
        starts = [at for at in range(len(plain)) if plain[max(at - 1, 0) : at + 1] != "  "]
        expected = [plain[at : at + n] for n in (1, 2, 3, 4) for at in starts if at + n <= len(plain) and plain[at : at + min(n, 2)].strip()]
        own = keys[owners == i]
        assert sorted(collections.Counter(own.tolist()).values()) == sorted(collections.Counter(expected).values())
        if len(own):
            ranked = sorted(collections.Counter(own.tolist()).items(), key=lambda x: (-x[1], x[0]))
            for size in (1, 5, 400):
                assert language.top(own, size).tolist() == [key for key, _ in ranked[:size]]


def test_language_on_held_out_documents(spark, data_root, documents, no_documents):
    rows = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    profiles = language.learn_profiles(rows.where(~held_out))
    scored = language.identify_language(rows.where(held_out), profiles, keep=["lang"])
    assert scored.agg(F.avg((F.col("lang") == F.col("language")).cast("int"))).first()[0] > 0.95
    unknown = language.identify_language(documents, profiles).where("language = 'und'")
    assert {r.doc_id for r in unknown.collect()} == {12, 13, 14, 15, 16}
    assert language.identify_language(documents, language.learn_profiles(no_documents.withColumn("lang", F.lit("en")))).where("language <> 'und'").count() == 0


@pytest.mark.parametrize("label, parts, fit", [("quality", 5, quality_model), ("toxic", 3, toxicity)])
def test_classifiers_on_held_out_labels(spark, data_root, documents, label, parts, fit):
    rows, labels = (spark.read.parquet(f"{data_root}/sf0.1/{t}.parquet") for t in ("documents", "labels"))
    used = F.crc32(F.col("doc_id").cast("string")) % parts != 1
    score = {"quality": quality_model.score_quality, "toxic": toxicity.score_toxicity}[label]
    model = fit.train(rows, labels, label, used)
    tested = score(rows, model).toDF("doc_id", "p").join(labels.where(~used), "doc_id")
    assert tested.agg(F.avg(((F.col("p") >= 0.5).cast("int") == F.col(label)).cast("int"))).first()[0] > 0.97
    assert score(documents, model).toDF("doc_id", "p").where("p between 0 and 1").count() == documents.count()
    none = fit.train(rows, labels.limit(0), label, used)
    assert score(documents, none).toDF("doc_id", "p").agg(F.count_distinct("p")).first()[0] == 1


def test_disguised_words_are_restored(spark):
    text = " ".join(["moron", "idiot", "stupid", "the", "more", "did"] * 20)
    model = toxicity.character_model(spark.createDataFrame([(text,)], "text string"))
    # spellings made up for the test
    assert [toxicity.restore(x, model) for x in ("m0r0n", "i d i o t", "1diot", "stuuuupid", "s.t.u.p.i.d")] == ["moron", "idiot", "idiot", "stupid", "stupid"]


def test_scores_see_words_behind_every_disguise(spark):
    text = " ".join(["moron", "idiot", "dumb", "hate", "you", "are", "a", "the", "more", "did"] * 20)
    words = toxicity.Words(toxicity.character_model(spark.createDataFrame([(text,)], "text string")))

    def found(text):
        return set(words.features(toxicity.as_texts(toxicity.pa.array([text])))[1].tolist())

    # spellings made up for the test
    spelled = {"idio7": "idiot", "hat3": "hate", "so dum8!": "dumb", "m 0 r 0 n": "moron", "mooron": "moron", "an i d i o t.": "idiot", "a m o r o n": "moron"}
    assert [x for x, word in spelled.items() if not found(word) <= found(x)] == []
