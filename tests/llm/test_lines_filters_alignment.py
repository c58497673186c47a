"""Shared lines, filter interactions and token alignment against plain Python, on texts made up for the tests."""

import collections
import hashlib
import itertools
import os
import re

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from rulepipe.llm import alignment, filter_audit, line_dedup

TOKENIZERS = os.environ.get("TOKENIZER_DIR")
needs_tokenizers = pytest.mark.skipif(not TOKENIZERS, reason="TOKENIZER_DIR names no tokenizer files")
BLANKS = " \t\n\x0b\f\r"


def lower(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text)


def test_shared_lines_stay_in_the_last_document_only(spark):
    menu, notice, short = "Home | Über uns | Kontakt | Impressum | ABC Ä", "this notice stands in exactly four of the texts", "short"
    texts = {
        1: f"{menu}\n{short}\n  {lower(menu)}\t",
        2: f"{short}\n{menu}\r\n{notice}\n",
        3: f"{menu}",
        4: f"\n{notice}\n{menu}\n\n",
        5: f"{menu.replace('Ä', 'ä')}\n{short}\n{notice}",
        6: f"{menu}\nown\n{menu}\n{notice}",
        7: None,
        8: "",
        9: short,
        10: short,
    }
    rows = [(i, t, "x") for i, t in texts.items()] + [(1, texts[3], "again")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, LINES string")
    found = sorted(((r.doc_id, r.n_lines, r.n_dropped, r.kept) for r in line_dedup.drop_repeated_lines(documents).collect()))

    keys = collections.defaultdict(list)
    for i, text, _ in rows:
        for key in {lower(line.strip(BLANKS)) for line in (text or "").split("\n")}:
            keys[key].append(i)
    expected = []
    for i, text, _ in rows:
        lines = (text or "").split("\n")
        gone = [(k := lower(line.strip(BLANKS))) and len(k) >= 40 and len(keys[k]) >= 5 and max(keys[k]) != i for line in lines]
        expected.append((i, len(lines), sum(map(bool, gone)), "\n".join(x for x, g in zip(lines, gone) if not g)))
    assert found == sorted(expected) and any(x[2] for x in found)
    assert line_dedup.drop_repeated_lines(documents.limit(0)).count() == 0


def test_rows_without_ids_and_long_texts_lose_shared_lines_too(spark):
    line = "one line that stands in every document of this small table"
    long = "\n".join(f"line {i} of a long text that no other document has at all" for i in range(60_000)) + "\n" + line
    documents = spark.createDataFrame([(None, line), (None, f"a\n{line}"), (1, line), (2, line), (3, long), (4, line)], "doc_id long, text string")
    found = sorted((r.doc_id or 0, r.n_lines, r.n_dropped, len(r.kept)) for r in line_dedup.drop_repeated_lines(documents).collect())
    assert found == [(0, 1, 1, 0), (0, 2, 1, 1), (1, 1, 1, 0), (2, 1, 1, 0), (3, 60_001, 1, len(long) - len(line) - 1), (4, 1, 0, len(line))]


def failed_filters(text, earlier):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    tests = (len(words) < 200, 100 * len(set(words)) < 50 * len(words), 100 * len(re.findall("[A-Z]", text)) > 3 * len(text), bool(re.search(r"[#$%&*|]", text)), earlier)
    return "".join(c for c, failed in zip("ABCDE", tests) if failed)


@pytest.fixture
def audited(scratch):
    """Files whose later ones hold smaller ids, so that first documents are replaced again and again."""
    draw = np.random.default_rng(3)
    kinds = [" ".join(f"w{x}" for x in draw.integers(0, top, n)) for top, n in ((900, 250), (20, 250), (900, 30), (900, 199), (900, 200))]
    kinds += [kinds[0] + " #", kinds[1].upper(), "É A　a", "", None]
    rows = [(i, kinds[draw.integers(len(kinds))], [None, "", "de", "en"][draw.integers(4)], "x") for i in range(120)]
    folder = os.path.join(scratch, "documents.parquet")
    os.makedirs(folder)
    for at in range(4):
        part = [r for r in rows if r[0] % 4 == at][::-1] if at else sorted((r for r in rows if r[0] % 4 == 0), reverse=True)
        part = [(r[0] if r[0] % 10 else None if r[0] == 50 else r[0], *r[1:]) for r in part]
        names = [("doc_id", pa.int64()), ("text", pa.string()), ("lang", pa.string()), ("good", pa.string())]
        pq.write_table(pa.table({n: pa.array([r[i] for r in part], t) for i, (n, t) in enumerate(names)}), f"{folder}/part-{3 - at}.parquet")
    return folder, [(None if i == 50 else i, *rest) for i, *rest in rows]


def test_filter_interactions_match_brute_force(spark, audited):
    folder, rows = audited
    marks = {i: (int(i % 3 == 0), int(i % 7 == 0)) for i in range(0, 120, 2)}
    labels = spark.createDataFrame([(i, *m) for i, m in marks.items()] + [(0, 1, 1), (None, 1, None)], "doc_id long, quality int, toxic int")
    found = {(r.part, r.filter_order, r.step): tuple(r)[3:] for r in filter_audit.audit_filters(spark, folder, labels, batch_bytes=1).collect()}

    firsts = {}
    for i, text, *_ in rows:
        firsts[text or ""] = min(firsts.get(text or "", 1 << 63), i if i is not None else 1 << 62)
    judged = [(lang or "", failed_filters(text or "", firsts[text or ""] != (i if i is not None else 1 << 62)), *marks.get(i, (0, 0))) for i, text, lang, _ in rows]
    expected, orders = {}, ["".join(x) for x in itertools.permutations("ABCDE")]
    removed_in_all = collections.Counter()
    for order in orders:
        for step, name in enumerate(order, 1):
            for part in {x[0] for x in judged}:
                own = [x for x in judged if x[0] == part]
                left = [x for x in own if not set(x[1]) & set(order[: step - 1])]
                removed = [x for x in left if name in x[1]]
                removed_in_all[part, name] += len(removed)
                failing = [x for x in own if name in x[1]]
                expected[part, order, step] = [len(left) - len(removed), len(removed), len(failing) - len(removed), sum(x[1] == name for x in own), sum(x[2] for x in removed), sum(x[3] for x in removed)]
    for (part, order, step), row in expected.items():
        row.append(removed_in_all[part, order[step - 1]])
    assert found == {k: tuple(v) for k, v in expected.items()}


def test_filters_of_an_empty_table_and_of_a_single_file(spark, scratch):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    path = os.path.join(scratch, "one.parquet")
    pq.write_table(pa.table({"doc_id": pa.array([], pa.int64()), "text": pa.array([], pa.string()), "lang": pa.array([], pa.string())}), path)
    assert filter_audit.audit_filters(spark, path, labels).count() == 0
    pq.write_table(pa.table({"doc_id": [2, 2], "text": ["a", "a"], "lang": ["x", "x"]}), path)
    found = filter_audit.failure_counts(spark, path, labels).collect()
    assert sorted((r.fails, r.n) for r in found) == [("A", 1), ("AE", 1)]


def brute_alignment(texts):
    byte_level = Tokenizer.from_file(os.path.join(TOKENIZERS, "byte_bpe_50k.json"))
    byte_level.encode_special_tokens = True
    pieces = sentencepiece.SentencePieceProcessor(model_file=os.path.join(TOKENIZERS, "piece_bpe_32k.model"))
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    as_byte = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in printable)}
    all_groups = []
    for text in texts:
        groups = []
        if text:
            a = byte_level.encode(" " + text, add_special_tokens=False)
            b = pieces.encode(text)
            bytes_a = [bytes(as_byte[c] for c in x) for x in a.tokens]
            names = [pieces.id_to_piece(i) for i in b]
            bytes_b = [bytes.fromhex(x[3:5]) if re.fullmatch("<0x..>", x) else x.replace("▁", " ").encode() for x in names]
            if b"".join(bytes_a) == b"".join(bytes_b) == (" " + text).encode():
                ends = [dict(zip(itertools.accumulate(map(len, x)), range(1, len(x) + 1))) for x in (bytes_a, bytes_b)]
                before = (0, 0)
                for end in sorted(set(ends[0]) & set(ends[1])):
                    at = (ends[0][end], ends[1][end])
                    groups.append((a.ids[before[0] : at[0]], b[before[1] : at[1]]))
                    before = at
        all_groups.append(groups)
    links = [collections.Counter(pair for a, b in groups for pair in itertools.product(a, b)) for groups in all_groups]
    held = collections.Counter(pair for x in links for pair in x)
    best = collections.defaultdict(int)
    for (a, _), n in held.items():
        best[a] = max(best[a], n)
    rows = []
    for groups, linked in zip(all_groups, links):
        text = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups)
        sums = [sum(n for (a, b), n in linked.items() if held[a, b] == best[a]), sum(n * held[x] for x, n in linked.items())]
        rows.append((sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), len(groups), sum(linked.values()), *sums, hashlib.sha256(text.encode()).hexdigest() if text else ""))
    return rows


@needs_tokenizers
def test_alignment_matches_brute_force_at_every_chunk_size(spark):
    draw = np.random.default_rng(5)
    vocabulary = ["tokenisation", "Wörterbuch", "naïve", "the", "x1", "don't", "12345", "漢字かな", "\U0001f600", "<|endoftext|>", "  ", "\n", "\t\n", "...", "_" * 40]
    texts = [" ".join(draw.choice(vocabulary, n)) for n in (1, 5, 40, 300, 300, 2000)]
    texts += ["", None, " ", "  a", "a ", "a  b", "　 x", "has ▁ in it", "é é", "</s> <s> <unk>", "漢字" * 700, "Q7x" * 900, texts[2], "a\x00b", "﻿x\r\n y"]
    documents = spark.createDataFrame([(i if i != 3 else None, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, PAIRS string")
    expected = sorted(((i if i != 3 else -1, *row) for i, row in enumerate(brute_alignment(texts))))
    files = [os.path.join(TOKENIZERS, name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    for size in (alignment.CHUNK_BYTES, 500, 37):  # short texts whole; then fragments of few and of many chunks
        found = alignment.align_tokens(documents, *files, chunk_bytes=size).collect()
        assert sorted((-1 if r.doc_id is None else r.doc_id, *tuple(r)[1:]) for r in found) == expected
    assert alignment.align_tokens(documents.limit(0), *files).count() == 0


@needs_tokenizers
def test_alignment_reads_a_few_blocks_at_a_time_however_many_a_task_has(spark, scratch, monkeypatch):
    monkeypatch.setattr(alignment, "TOGETHER_BYTES", 1)  # every text is a block
    monkeypatch.setattr(alignment, "run_folder", lambda _, purpose: f"{scratch}/{purpose}")
    documents = spark.range(150).selectExpr("id AS doc_id", "repeat(concat('made up ', id, ' '), IF(id < 9, 90, 1)) AS text").coalesce(1)
    files = [os.path.join(TOKENIZERS, name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    assert alignment.align_tokens(documents, *files, chunk_bytes=100).count() == 150
    for purpose, most in (("alignment", alignment.BLOCKS_READ), ("alignment-chunks", alignment.CHUNKS_READ)):
        written = [pq.ParquetFile(f"{scratch}/{purpose}/{x}").metadata for x in os.listdir(f"{scratch}/{purpose}") if x.endswith(".parquet")]
        assert sum(x.num_rows for x in written) > most
        assert max(x.row_group(i).num_rows for x in written for i in range(x.num_row_groups)) <= most


@needs_tokenizers
@settings(max_examples=60, deadline=None)
@given(st.text(st.sampled_from("ab e\n漢é.0'"), min_size=1, max_size=80), st.data())
def test_fragments_compose_in_any_grouping(text, data):
    files = tuple(os.path.join(TOKENIZERS, name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    size = len((" " + text).encode())
    cuts = [0, *sorted(data.draw(st.sets(st.integers(1, size), max_size=5)) - {size}), size]
    piece = " " + text.replace(" ", "_")  # one piece, cut anywhere
    size = len(piece.encode())
    parts = [alignment.chunk_fragment(piece, a, b, files) for a, b in zip(cuts, cuts[1:])]
    middle = data.draw(st.integers(0, len(parts)))
    whole = alignment.finished(alignment.chunk_fragment(piece, 0, size, files))
    for made in (alignment.compose(parts), alignment.compose([alignment.compose(parts[:middle]), alignment.compose(parts[middle:])])):
        made = alignment.finished(made)
        assert (made.text, made.links, made.n_links, made.n_groups) == (whole.text, whole.links, whole.n_links, whole.n_groups) and whole.text
