"""Packing, vectors, classifiers and licences on small made-up rows."""

import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from payguard.llm import licences, neighbours, packing, quality, tokens, toxicity

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_pieces_tile_documents_and_sequences(spark):
    texts = [None, "", " ", "It's  a\tb\n\nc <|endoftext|> é\u2003x", "foo.\nBar 12 3½", "word " * 5_000, *("some more text " * n for n in range(1, 300, 7))]
    plain = Tokenizer.from_file(FILE)
    rows = packing.pack(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), FILE).collect()
    for i, text in enumerate(texts):
        ids = np.array(plain.encode(text or "", add_special_tokens=False).ids + [2], "<u4")
        own = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.piece)
        assert [r.piece for r in own] == list(range(len(own)))
        assert sum(r.length for r in own) == len(ids) and all(r.length == 1024 for r in own[1:])
        assert all(r.ids_crc32 == zlib.crc32(ids[r.start:r.start + r.length].tobytes()) for r in own)
    for sequence in {r.sequence_id for r in rows}:
        at = 0
        for r in sorted((r for r in rows if r.sequence_id == sequence), key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= 1024
    assert len({r.sequence_id for r in rows}) <= -(-sum(r.length for r in rows) // 1024) + 1
    assert packing.pack(spark.createDataFrame([], "doc_id long, text string"), FILE).count() == 0


def test_nearest_vectors_equal_a_full_scan(spark):
    rng = np.random.default_rng(2)
    values = [rng.standard_normal(24).tolist() for _ in range(300)]
    values[10:40] = [values[9]] * 30
    rows = list(enumerate(values)) + [(900, None), (901, [0.0] * 24), (902, [float("nan")] * 24), (903, [None] * 24), (904, []), (None, values[0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = neighbours.nearest(vectors, vectors.filter("vec_id % 20 = 0"), count=10).collect()
    right, all_values = 0, np.array(values)
    for query in range(0, 300, 20):
        scores = (all_values * all_values[query]).sum(axis=1)
        best = [int(i) for i in np.lexsort((np.arange(300), -scores)) if i != query][:10]
        own = sorted((r for r in got if r.query_id == query), key=lambda r: r.rank)
        assert [r.rank for r in own] == list(range(1, 11)) and all(r.score == pytest.approx(scores[r.vec_id]) for r in own)
        right += len({r.vec_id for r in own} & set(best))
    assert right >= 0.9 * 150 and {r.query_id for r in got} == set(range(0, 300, 20))


@pytest.mark.parametrize("method, label", [(toxicity.toxicity, "toxic"), (quality.quality, "quality")])
def test_held_out_accuracy(spark, method, label):
    rng = random.Random(4)
    rows, labels = [(-1, None, None, None), (-2, "", "en", "s")], []
    for i in range(600):
        words = [f"{rng.choice('bcdfg')}a{rng.choice('lmnrst')}o{rng.choice('bdgkp')}e" for _ in range(rng.randrange(20, 60))]
        if marked := i % 3 == 0:
            words = [w for w in words for w in ((w, "zgrumpf", "|") if rng.random() < 0.3 else (w,))]
        rows.append((i, " ".join(words), "en", f"s{i % 5}"))
        labels.append((i, int(marked)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    known = spark.createDataFrame(labels, f"doc_id long, {label} int")
    got = {r.doc_id: r for r in method(docs, known).collect()}
    assert len(got) == len(rows) and all(0 <= r.score <= 1 for r in got.values())
    assert all(r.held_out == (zlib.crc32(str(i).encode()) % 5 == 0) for i, r in got.items())
    held = [got[i].predicted == y for i, y in labels if got[i].held_out]
    assert sum(held) >= 0.95 * len(held)
    assert method(docs, known.limit(0)).count() == len(rows)


def test_vocabulary_file_gives_the_tokenizers_ids():
    encode, plain = tokens.encoder(*tokens.read_vocabulary(FILE)), Tokenizer.from_file(FILE)
    rng = random.Random(1)
    for _ in range(300):
        text = "".join(rng.choice([*"ab'sé1 .\n\t\u00a0日", "<|endoftext|>", "<|end"]) for _ in range(rng.randrange(30)))
        assert np.frombuffer(encode(text), "<u4").tolist() == plain.encode(text, add_special_tokens=False).ids
    for text in ("a" + " " * 1_000_000 + "b", "\n" * 1_000_000):
        assert np.frombuffer(encode(text), "<u4").tolist() == plain.encode(text, add_special_tokens=False).ids


def test_files_inherit_the_nearest_licence(spark):
    rows = [(1, "LICENSE", "Released under the MIT License."), (2, "a/b/x.py", "code"), (3, "a/LICENSE", "Licensed under the Apache License, Version 2.0."),
            (4, "y.py", None), (5, "a/z.py", "x\n# This is licensed under the GNU General Public License, version 3.\n"), (6, None, "text"), (7, "c/w", "a licence to thrill")]
    got = {r.file_id: (r.licence, r.inherited_from) for r in licences.file_licences(
        spark.createDataFrame(rows, "file_id long, path string, text string"),
        spark.createDataFrame(licences.TEMPLATES, "licence string, text string")).collect()}
    assert got == {1: ("MIT", None), 2: ("Apache-2.0", "a/"), 3: ("Apache-2.0", None), 4: ("MIT", ""), 5: ("GPL-3.0", None), 6: (None, None), 7: ("MIT", "")}


def test_headers_and_full_texts_name_the_licence(spark):
    full = {name: text for name, text in licences.TEMPLATES if len(text) > 600}
    gpl = """ * This program is free software; you can redistribute it and/or modify
 * it under the terms of the GNU General Public License as published by
 * the Free Software Foundation; either version 2 of the License, or
 * (at your option) any later version."""
    code = "import os\n\ndef first(values):\n    return values[0]\n"
    cases = [("MIT", "// SPDX-License-Identifier: MIT\n" + code), ("Apache-2.0", "# SPDX-License-Identifier: Apache-2.0\n" + code),
             ("GPL-3.0", "/* SPDX-License-Identifier: GPL-3.0-or-later */ " + code), ("GPL-2.0", f"/*\n{gpl}\n */\n{code}"),
             ("GPL-3.0", gpl.replace("version 2", "version 3")), ("LGPL-2.1", "SPDX-License-Identifier: LGPL-2.1-only"),
             ("MIT", "The parser reads tables of any size. Released under the MIT License by its authors, who thank all readers for reports."),
             (None, "SPDX-License-Identifier: Zlib"), (None, "Copyright 2020 by the authors, who kept a licence to thrill"),
             *((name, text) for name, text in full.items()), *((name, f"{code} {' '.join(text.split())} {code}") for name, text in full.items())]
    got = {r.file_id: r.licence for r in licences.file_licences(
        spark.createDataFrame([(i, f"{i}/f", text) for i, (_, text) in enumerate(cases)], "file_id long, path string, text string"),
        spark.createDataFrame(licences.TEMPLATES, "licence string, text string")).collect()}
    assert [got[i] for i in range(len(cases))] == [name for name, _ in cases]
