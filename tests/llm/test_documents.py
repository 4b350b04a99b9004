"""Operators on documents: small tables with nulls, empty and long texts, repeated rows and clashing columns."""

from __future__ import annotations

import math
import os
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from starloom.llm import (
    language_id,
    near_duplicates,
    packing,
    quality_rules,
    token_files,
)
from starloom.session import Scratch

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, doc string, words string, size string, key string, kept string"
TOKENIZERS = os.environ.get("TOKENIZER_DIR", "")


def sentence(seed: int, count: int, letters: str = "abcdefgh") -> list[str]:
    draw = random.Random(seed)
    return ["".join(draw.choices(letters, k=draw.randint(3, 7))) for _ in range(count)]


def table(spark, texts):
    """Documents with these texts; the other columns clash with names that the operators use."""
    rows = [(i, t, "xx" if i % 2 else None, "s", 1, "d", "w", "z", "k", "?") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


ODD = [None, "", " \n ", "...", "word", "word", "To " * 3000, "é" * 50_000, " ".join(sentence(1, 300))]


def lcs_similarity(a, b):
    row = [0] * (len(b) + 1)
    for x in a:
        last = 0
        for j, y in enumerate(b):
            last, row[j + 1] = row[j + 1], last + 1 if x == y else max(row[j], row[j + 1])
    return row[-1] / (len(a) + len(b) - row[-1])


def test_alignment_equals_brute_force():
    draw = random.Random(3)
    for symbols in (2, 5, 60):
        for _ in range(60):
            a = [draw.randrange(symbols) for _ in range(draw.randint(1, 60))]
            b = [draw.randrange(symbols) if draw.random() < 0.05 else x for x in a if draw.random() > 0.03] or [1]
            true, found = lcs_similarity(a, b), near_duplicates.aligned(a, b)
            assert found == pytest.approx(true) if true >= 0.8 else found <= true + 1e-9


def test_near_duplicates_link_edited_copies_only(spark):
    base = sentence(7, 400)
    edited = [" ".join([*base[:i], "changed", *base[i + 1 :]]) for i in range(0, 400, 20)]
    half = " ".join(base[:200] + sentence(8, 200))
    docs = table(spark, [*ODD, " ".join(base), *edited, half, " ".join(sentence(9, 400))])
    docs = docs.union(docs.where("doc_id = 9"))
    classes = near_duplicates.near_duplicate_classes(docs, Scratch(spark, "test")).collect()
    assert len(classes) == docs.count()
    groups = {}
    for row in classes:
        groups.setdefault(row.class_id, set()).add(row.doc_id)
    assert sorted(g for g in map(sorted, groups.values()) if len(g) > 1) == [[4, 5], [*range(9, 30)]]
    kept = near_duplicates.keep_one_of_each(docs, Scratch(spark, "test"))
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {*range(5), 6, 7, 8, 9, 30, 31}


def _by_comparing_all(texts):
    """Class of each text, from the aligned shingles of every pair."""
    found = [near_duplicates.shingles(x).tolist() for x in near_duplicates.text_words(pa.array(texts))]
    group = [*range(len(texts))]
    find = lambda x: x if group[x] == x else find(group[x])
    for i, a in enumerate(found):
        for j in range(i):
            if texts[i] == texts[j] or (a and found[j] and lcs_similarity(a, found[j]) >= 0.8):
                x, y = sorted((find(i), find(j)))
                group[y] = x
    return [find(i) for i in range(len(texts))]


def test_short_texts_lose_no_link(spark):
    draw, texts = random.Random(8), []
    for i in range(60):
        words = sentence(i, draw.randint(1, 17))
        texts.append(" ".join(words))
        for _ in range(2):
            copy = words.copy()
            at = draw.choice([0, -1, draw.randrange(len(words))])
            copy[at : at + 1 or None] = draw.choice([[], ["new"], [copy[at], "new"]])
            texts.append(" ".join(copy))
    # The same word over and over, so that a text repeats its shingles.
    texts += ["ab " * n for n in range(5, 20)]
    docs = table(spark, texts)
    got = {r.doc_id: r.class_id for r in near_duplicates.near_duplicate_classes(docs, Scratch(spark, "test")).collect()}
    want = _by_comparing_all(texts)
    assert [got[i] for i in range(len(texts))] == want


def test_one_row_of_each_group_stays(spark):
    long = [" ".join(sentence(i, 80)) for i in range(3)]
    edited = long[0] + " end"
    # Id 2 has a near copy and a unique text; id 1 comes three times; two rows have no text, one no id.
    rows = [(1, long[0]), (1, long[0]), (1, long[0]), (2, edited), (2, long[1]), (3, None), (3, None), (None, long[2]), (7, long[2])]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id bigint, text string, digest string")
    kept = near_duplicates.keep_one_of_each(docs, Scratch(spark, "test"))
    assert kept.columns == docs.columns
    assert Counter((r.doc_id, r.text) for r in kept.collect()) == Counter([(1, long[0]), (2, long[1]), (3, None), (3, None), (7, long[2])])


def test_documents_without_labels_all_keep_their_place(spark):
    docs = table(spark, ["some words", None, "more"]).withColumn("lang", F.lit(None).cast("string"))
    assert corpus_pipeline.known_language(spark, docs, "").count() == 3


def test_language_of_held_out_texts(spark):
    # Invented languages: each has letters of its own.
    kinds = {"aa": "abcdeé", "bb": "defghß", "cc": "ijklmn"}
    rows = [(i, " ".join(sentence(i, 30, kinds[k])), k) for i, k in enumerate(sorted(kinds) * 60)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    model = language_id.train(docs.where("doc_id < 120"))
    truth = {i: k for i, _, k in rows}
    found = language_id.identify(docs.where("doc_id >= 120"), model).collect()
    assert np.mean([truth[r.doc_id] == r.lang_pred for r in found]) > 0.95
    odd = {r.doc_id: r for r in language_id.identify(table(spark, ODD), model).collect()}
    assert [odd[i].lang_pred for i in range(4)] == ["und"] * 4
    assert all(0 <= r.score <= 1 for r in odd.values())


def test_languages_left_out_of_training_are_rejected():
    # Invented languages: each has letters of its own.
    kinds = {"aa": "abcdeé", "bb": "defghß", "cc": "ijklmn"}
    texts = {k: [" ".join(sentence(i, 30, letters)) for i in range(300)] for k, letters in kinds.items()}
    model = language_id.fit(texts["aa"][:200] + texts["bb"][:200], ["aa"] * 200 + ["bb"] * 200)
    accepted = {k: np.mean(model.predict(pa.array(own[200:]))[1] >= model.least_score) for k, own in texts.items()}
    assert min(accepted["aa"], accepted["bb"]) > 0.95 and accepted["cc"] < 0.05


def test_quality_counts_and_limits(spark):
    good = [" ".join(sentence(i, 100)) for i in range(300)]
    noisy = " ".join(f"{w} # $" for w in sentence(500, 100))
    passage = " ".join(sentence(600, 8))
    repeated = f"{' '.join(sentence(601, 60))}\n{passage}\n{passage}\n \nend"
    docs = table(spark, [*ODD, *good, noisy, repeated])
    counted = quality_rules.with_counts(docs)
    rows = {r.doc_id: r for r in counted.collect()}
    assert [rows[i].n_words for i in range(5)] == [0, 0, 0, 1, 1]
    assert (rows[6].n_repeat_words, rows[6].base_failed) == (3000, True)
    last = rows[len(ODD) + 301]
    assert (last.n_words, last.n_dup_lines, last.n_repeat_words) == (77, 1, 16)
    assert rows[len(ODD) + 300].n_symbols == 200
    kept = {r.doc_id for r in quality_rules.judge(counted, Scratch(spark, "test")).where("kept").collect()}
    assert kept >= set(range(len(ODD), len(ODD) + 300)) and len(ODD) + 300 not in kept
    assert quality_rules.keep_good(docs, Scratch(spark, "test")).columns == docs.columns


def test_packing_keeps_every_token_once(spark):
    docs = table(spark, [*ODD, *(" ".join(sentence(i, 40 * i)) for i in range(40))])
    path = os.path.join(TOKENIZERS, "word_bpe_49k.json")
    pieces = packing.pack_documents(docs, path).collect()
    encode = Tokenizer.from_file(path).encode
    for row in docs.collect():
        ids = np.array([*encode(row.text or "", add_special_tokens=False).ids, 1], "<u4").tobytes()
        own = sorted((p for p in pieces if p.doc_id == row.doc_id), key=lambda p: p.start)
        assert b"".join(bytes(p.ids) for p in own) == ids
        assert [p.start for p in own] == [sum(q.length for q in own[:i]) for i in range(len(own))]
    sequences = {}
    for p in pieces:
        sequences.setdefault(p.sequence_id, []).append((p.offset, p.length))
    padding = 0
    for parts in sequences.values():
        ends = [0, *np.cumsum([n for _, n in sorted(parts)]).tolist()]
        assert [at for at, _ in sorted(parts)] == ends[:-1] and ends[-1] <= 2048
        padding += 0 if ends[-1].bit_count() == 1 else 2048 - ends[-1]
    assert padding < 0.02 * sum(p.length for p in pieces)


def test_token_files_round_trip(spark):
    docs = table(spark, ODD[::-1])
    path = os.path.join(TOKENIZERS, "byte_bpe_50k.json")
    target = Scratch(spark, "test").path("tokens")
    token_files.write_token_files(docs, target, path)
    encode, start = Tokenizer.from_file(path).encode, 0
    for row, text in zip(token_files.with_ids_crc32(token_files.read_token_files(spark, target)).orderBy("doc_id").collect(), ODD[::-1], strict=True):
        ids = np.array([*encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_pipeline_stages_keep_columns(spark):
    texts = [" ".join(sentence(i, 100)) for i in range(60)]
    docs = table(spark, [*ODD, *texts, texts[0]]).withColumn("lang", F.lit("xx"))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, "")
        assert after.columns == docs.columns
        docs = after
    ids = {r.doc_id for r in docs.collect()}
    assert ids >= set(range(len(ODD), len(ODD) + 60)) and len(ODD) + 60 not in ids
