"""Each operator on small rows: nulls, empty and long texts, repeated rows, an empty table, clashing columns."""

import base64
import gzip
import itertools
import os
import random
import re
import urllib.parse
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from linkedcare.llm import (benchmark_leaks, inner_products, language, license_notices, near_duplicates, packing, personal_data,
                            quality, secret_scan, token_counts, token_pieces)

DOCS = "doc_id long, text string, spans string, n_tokens string"
TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
#: Made up for the tests.
SECRET, MAIL = 'token = "abcdefgh12345678"', "jane.doe@mail.example.org"


def prose(seed: int, words: int) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abcdeinorst", k=draw.randint(2, 8))) for _ in range(words))


def frame(spark, texts: list):
    return spark.createDataFrame([(k, t, "old", "old") for k, t in enumerate(texts)], DOCS)


@pytest.fixture(scope="module")
def tokenizer():
    from tokenizers import Tokenizer

    return Tokenizer.from_file(TOKENIZER)


ODD_TEXTS = [None, "", " ", "a  b   c \n\n d\t\te  ", "!\x1c!\x1d a\x85b\xa0c", "x<|endoftext|>y  <|endoftext|>", "é" * 3000, prose(1, 12_000), prose(2, 3), prose(2, 3)]


def test_token_counts_equal_whole_texts(spark, tokenizer):
    got = {r.doc_id: (r.n_bytes, r.n_tokens, r.over_limit) for r in token_counts.count_tokens(frame(spark, ODD_TEXTS), TOKENIZER, 512).collect()}
    sizes = [len(tokenizer.encode(t or "", add_special_tokens=False)) for t in ODD_TEXTS]
    assert got == {k: (len((t or "").encode()), n, n > 512) for k, (t, n) in enumerate(zip(ODD_TEXTS, sizes))}
    assert token_counts.count_tokens(frame(spark, []), TOKENIZER, 512).count() == 0


@pytest.mark.parametrize("chunk, overlap", [(20, 3), (50, 7), (400, 50)])
def test_spliced_chunks_equal_one_pass(chunk, overlap):
    for text in [t for t in ODD_TEXTS if t] + ["word " + "x" * 900 + "  end "]:
        assert token_pieces.split_pieces(text, chunk, overlap) == token_pieces.PIECE.findall(text)


@pytest.mark.parametrize("ids_stand_for_bytes", [True, False])
def test_new_pieces_are_encoded_together(tokenizer, ids_stand_for_bytes):
    encoder, calls = token_pieces.PieceEncoder(TOKENIZER, bytes), []

    class Counted:
        def encode_batch_fast(self, texts, **options):
            calls.append(len(texts))
            return tokenizer.encode_batch_fast(texts, **options)

    encoder.tokenizer = Counted()
    if not ids_stand_for_bytes:
        encoder.sizes[:] = 0
    texts = [prose(5, 3000), *ODD_TEXTS[1:]]
    whole = [np.array(tokenizer.encode(t, add_special_tokens=False).ids, "<u4").tobytes() for t in texts]
    assert [b"".join(v) for v in encoder.encode(texts)] == whole
    assert (sum(calls) < 100) == ids_stand_for_bytes


def test_packing_places_every_token_once(spark, tokenizer):
    rows = packing.pack_documents(frame(spark, ODD_TEXTS + [prose(k, k) for k in range(60)]), TOKENIZER, 2, 128).collect()
    ids = {k: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 2] for k, t in enumerate(ODD_TEXTS + [prose(k, k) for k in range(60)])}
    for r in rows:
        part = np.array(ids[r.doc_id][r.start:r.start + r.length], "<u4")
        assert zlib.crc32(part.tobytes()) == r.ids_crc32 and len(part) == r.length
    assert sum(r.length for r in rows) == sum(map(len, ids.values()))
    sequences = {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 128
    assert len(sequences) <= sum(map(len, ids.values())) / 128 + 2


def test_patterns_use_up_all_lengths():
    counts = {length: random.Random(length).randint(1, 30) for length in range(3, 101, 2)}
    used = dict.fromkeys(counts, 0)
    for times, lengths in packing.fill_patterns(counts, 100):
        assert sum(length * n for length, n in lengths) <= 100
        for length, n in lengths:
            used[length] += times * n
    assert used == counts


def test_secrets_behind_nested_encodings(spark):
    packed = base64.b64encode(gzip.compress(SECRET.encode())).decode()
    texts = [None, "", f"a {SECRET} b", f"a {urllib.parse.quote(SECRET)} b", f"a {packed} b", "".join(f"\\u{ord(c):04x}" for c in SECRET),
             "q " + urllib.parse.quote(base64.b64encode(packed.encode()).decode()), prose(4, 4000), "key AKIA" + "Q7" * 9, "f0" * 20]
    got = {r.doc_id: r for r in secret_scan.scan_secrets(frame(spark, texts)).collect()}
    assert [got[k].n_hidden for k in range(10)] == [0, 0, 0, 1, 1, 1, 1, 0, 0, 0]
    assert [(got[k].n_assign, got[k].n_access, got[k].n_hex) for k in (2, 8, 9)] == [(1, 0, 0), (0, 1, 0), (0, 0, 1)]
    assert got[4].spans == f"assign:2:{2 + len(packed.rstrip('='))}" or got[4].spans == f"assign:2:{2 + len(packed)}"
    masked = {r.doc_id: r.text for r in secret_scan.mask_secrets(frame(spark, texts)).collect()}
    assert masked[0] is None and masked[2] == 'a [assign]" b' and packed not in masked[4] and masked[7] == texts[7]


def test_every_place_of_a_repeated_hidden_secret():
    run = base64.b64encode(SECRET.encode()).decode()
    twice = f"{run} and {run}"
    spans = [("assign", 0, len(run)), ("assign", len(run) + 5, len(twice))]
    assert secret_scan.hidden_secrets(twice) == spans
    nested = base64.b64encode(twice.encode()).decode()
    assert secret_scan.hidden_secrets(f"{nested} {run} {nested}") == [
        ("assign", 0, len(nested)), ("assign", len(nested) + 1, len(nested) + 1 + len(run)), ("assign", len(nested) + len(run) + 2, 2 * len(nested) + len(run) + 2)]


@pytest.mark.parametrize("width", [16, 60, 64, 76])
@pytest.mark.parametrize("before, brk, after", [("", "\n", ""), ("Attached:\n", "\r\n", "\r\nRegards"), ("blob: ", "\n    ", "\n\nend of it"), ("> word\n> ", "\n> ", "\n> ok")])
def test_secrets_in_wrapped_base64(width, before, brk, after):
    for size in range(40, 100, 7):
        text = f"{prose(size, size)} {SECRET} {prose(size + 1, 30)}"
        for data, whole in ((text.encode(), False), (gzip.compress(text.encode()), True), (zlib.compress(text.encode()), True)):
            run = base64.b64encode(data).decode()
            lines = [run[k:k + width] for k in range(0, len(run), width)]
            page = before + brk.join(lines) + after
            (kind, start, end), = secret_scan.hidden_secrets(page)
            first, last = text.index(SECRET) * 4 // 3 // width, ((text.index(SECRET) + len(SECRET) - 1) * 4 - 1) // 3 // width
            wanted = brk.join(lines if whole else lines[first:last + 1])
            assert kind == "assign" and page[start:end].startswith(wanted), (size, whole)


def test_personal_data_patterns_and_disguises(spark):
    patterns = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
    texts = [None, "", f"x {MAIL} y a@b @c.d e@f.g@h.i", "at 10.20.30.40, 1.2.3.400", "card 4242 4242 4242 4242 or 4242424242424241", "+1 (652) 555-5229", prose(5, 5000)]
    tagger = personal_data.fit_tagger([prose(6, 400)])
    got = {r.doc_id: r for r in personal_data.find_personal_data(frame(spark, texts), tagger).collect()}
    assert [(got[k].n_email, got[k].n_ip, got[k].n_card, got[k].n_phone) for k in range(7)] == [
        (0, 0, 0, 0), (0, 0, 0, 0), (len(list(patterns.finditer(texts[2]))), 0, 0, 0), (0, 1, 0, 0), (0, 0, 1, 0), (0, 0, 0, 1), (0, 0, 0, 0)]
    assert got[6].spans == ""
    rng, found = np.random.default_rng(99), 0
    for k in range(200):
        value = personal_data._example(k % 4 + 1, rng)
        text = f"{prose(k, 12)} {value} {prose(k + 500, 12)}"
        at = text.index(value)
        found += any(s < at + len(value) and at < e for _, s, e in personal_data.tagged_personal_data([text], tagger)[0])
    assert found >= 100


def test_near_duplicates_equal_brute_force(spark):
    draw, texts = random.Random(3), [None, "", " ", "one", "one", "One two", prose(7, 9000)]
    for k in range(12):
        base = prose(100 + k, 120).split()
        for _ in range(draw.randint(1, 8)):
            copy = list(base)
            for _ in range(draw.choice((0, 1, 2, 4, 6, 9))):
                copy[draw.randrange(len(copy))] = prose(draw.randrange(10**6), 1)
            texts.append(" ".join(copy))
    sets = []
    for t in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower())
        sets.append({tuple(w[i:i + 4]) for i in range(max(1, len(w) - 3))} if w else set())
    name = list(range(len(texts)))
    for _ in texts:
        for a, b in itertools.combinations(range(len(texts)), 2):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                name[a] = name[b] = min(name[a], name[b])
        if all(name[n] == n for n in name):
            break
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates.near_duplicates(frame(spark, texts), size=4).collect()}
    assert got == {k: (len(s), name[k], name[k] == k) for k, s in enumerate(sets)}


def test_inner_products_equal_brute_force(spark):
    rng = np.random.default_rng(1)
    vectors = [*rng.normal(0, 0.2, (300, 16)).tolist(), *[[0.5] * 16] * 15, None, [None] * 16, [float("nan")] * 16, [0.1] * 3, []]
    rows = spark.createDataFrame([(k, v) for k, v in enumerate(vectors)], "vec_id long, embedding array<float>")
    got = {}
    for r in inner_products.top_inner_products(rows, F.col("vec_id") % 10 == 0).collect():
        got.setdefault(r.query_id, {})[r.rank] = (r.vec_id, r.score)
    whole = {k: np.floor(1024 * np.pad(np.float32(v), (0, 16 - len(v))).astype(float)) for k, v in enumerate(vectors)
             if v is not None and None not in v and np.isfinite(v).all()}
    for q in (k for k in whole if k % 10 == 0):
        best = sorted(((-int(whole[q] @ x), k) for k, x in whole.items() if k != q))[:10]
        assert got.pop(q) == {n + 1: (k, -s) for n, (s, k) in enumerate(best)}
    assert not got
    assert inner_products.top_inner_products(rows.limit(0), F.col("vec_id") % 10 == 0).count() == 0


def test_language_on_held_out_rows(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet").select("doc_id", F.col("lang").alias("truth"))
    got = language.document_languages(spark, f"{data_dir}/sf0.01").where("held_out").join(docs, "doc_id").where("truth is not null")
    assert got.select(F.avg((F.col("truth") == F.col("lang_pred")).cast("int"))).first()[0] > 0.95
    names, weights = language.fit_languages([prose(k, 50) for k in range(20)], ["xx"] * 20)
    rows = language.predict_languages(frame(spark, [None, "", "12 !", prose(3, 30)]), names, weights, ["doc_id"]).collect()
    assert [r.lang_pred for r in rows] == ["und", "und", "und", "xx"]


def test_quality_agrees_with_labels(spark, data_dir):
    tables = f"{data_dir}/sf0.01"
    labels = spark.read.parquet(f"{tables}/labels.parquet").where("quality is not null").select("doc_id", F.col("quality").alias("label"))
    rows = quality.document_quality(spark, tables).join(labels, "doc_id").collect()
    assert np.mean([r.accepted for r in rows if r.label == 1]) > 0.98
    assert np.mean([not r.accepted for r in rows if r.label == 0]) > 0.85


def test_license_notices(spark):
    texts = [None, "", "short", f"{prose(8, 60)} Licensed under the Apache License, Version 2.0. {prose(9, 60)}", f"Released under the MIT License.\n{prose(9, 30)}", prose(10, 5000)]
    rows = license_notices.find_notices(frame(spark, texts)).collect()
    assert {(r.doc_id, r.license, texts[r.doc_id][r.start:r.end]) for r in rows} == {
        (3, "Apache-2.0", "Licensed under the Apache License, Version 2.0."), (4, "MIT", "Released under the MIT License.")}


def test_license_notices_with_other_punctuation_and_versions(spark):
    gpl = "This work is licensed under the GNU General Public License"
    wanted = {"Released under the MIT License": "MIT", "Released under the MIT License, as is": "MIT", "(Licensed under CC BY 4.0)": "CC-BY-4.0", f"{gpl}, version 3 or later": "GPL-3.0",
              f"{gpl}, version 2 or later": "GPL-2.0", f"{gpl} v3.": "GPL-3.0", f"{gpl}.": None, "# Licensed under the Apache\n# License, Version 2.0": "Apache-2.0"}
    for around in ("", prose(18, 40)):
        texts = [f"{around} {t} {around}".strip() for t in wanted]
        got = {r.doc_id: r.license for r in license_notices.find_notices(frame(spark, texts)).collect()}
        assert [got.get(k) for k in range(len(texts))] == list(wanted.values())


GNU = ("This {} is free software{} you can redistribute it and/or modify\n * it under the terms of the GNU {} Public License as published by\n * the Free "
       "Software Foundation{} either version {} of the License, or\n * (at your option) any later version.")
BSD = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution.
"""
THIRD = """3. Neither the name of the copyright holder nor the names of its
   contributors may be used to endorse or promote products derived from
   this software without specific prior written permission.
"""


def test_licenses_of_one_family_are_told_apart(spark):
    wanted = {GNU.format("program", ";", "General", ";", "2"): "GPL-2.0", GNU.format("program", ":", "General", ",", "3"): "GPL-3.0",
              GNU.format("library", ";", "Lesser General", ";", "2.1"): "LGPL-2.1", GNU.format("library", ";", "Lesser General", ";", "3"): "LGPL-3.0",
              GNU.format("program", ":", "Affero General", ",", "3"): "AGPL-3.0", BSD: "BSD-2-Clause", BSD + THIRD: "BSD-3-Clause"}
    for around in ("", prose(19, 50)):
        got = {r.doc_id: r.license for r in license_notices.find_notices(frame(spark, [f"{around}\n{t}\n{around}" for t in wanted])).collect()}
        assert got == dict(enumerate(wanted.values()))


def test_a_notice_is_found_whatever_stands_beside_its_text():
    notice, alone = "Licensed under the MIT License", license_notices._Templates(license_notices.NOTICES)
    for texts in ([notice], [notice, "a b"], ["x", notice, prose(3, 30)], [notice] * 3):
        words = license_notices.Words(texts, bare=True)
        hashes, first = words.shingles(license_notices.SHINGLE)
        found = license_notices._near(alone, hashes, words.text_of[first])
        per_text = [{(k, at - int(np.flatnonzero(words.text_of[first] == n)[0])) for k, at in found if words.text_of[first][at] == n}
                    for n, text in enumerate(texts) if text == notice]
        assert per_text[0] and all(p == per_text[0] for p in per_text)


def test_leaks_with_other_numbers_and_names(spark):
    question = "If a train with Anna leaves at 30 km from the town and Anna walks 12 km then how far is the train from 30 km"
    other = question.replace("Anna", "Boris").replace("30", "77").replace("12", "5")
    mixed = other.replace("from 77 km", "from 78 km").replace("Boris walks", "Carla walks")
    texts = [None, "", f"{prose(11, 50)} {question} {prose(12, 50)}", f"{prose(13, 50)} {other} {prose(14, 50)}", mixed, prose(15, 4000), question[:50]]
    questions = spark.createDataFrame([(1, question), (1, question), (2, "too short"), (3, None), (None, question)], "item_id long, text string")
    got = benchmark_leaks.find_leaks(frame(spark, texts), questions).collect()
    assert {(r.doc_id, r.item_id) for r in got} == {(2, 1), (3, 1)}


def test_a_name_does_not_match_a_number(spark):
    question = "in the town we walk with Anna to the mill and then Anna walks home before Anna sleeps"
    texts = [question, question.replace("Anna", "Boris"), question.replace("Anna", "7")]
    got = benchmark_leaks.find_leaks(frame(spark, texts), spark.createDataFrame([(1, question)], "item_id long, text string")).collect()
    assert {r.doc_id for r in got} == {0, 1}


def test_leaks_with_other_names_that_begin_sentences(spark):
    question = "Anna has 5 apples. Anna buys 3 more apples. How many apples does Anna have?"
    other = question.replace("Anna", "Boris")
    texts = [question, other, f"{prose(16, 40)}. {other} {prose(17, 40)}", other.replace("Boris buys", "Carla buys").replace("does Boris", "does David")]
    got = benchmark_leaks.find_leaks(frame(spark, texts), spark.createDataFrame([(1, question)], "item_id long, text string")).collect()
    assert {(r.doc_id, r.coverage, r.consistency) for r in got} == {(0, 1.0, 1.0), (1, 1.0, 1.0), (2, 1.0, 1.0)}
