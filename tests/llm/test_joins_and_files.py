"""Jobs on pairs and on token ids, against brute force and exact round trips."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.rows import ODD, documents, sentence
from transitlens.llm import nearest, sentence_pieces, similarity_join, token_files
from transitlens.plans.storage import new_run_folder


def shingles(text, k):
    words = (text or "").lower().split()
    return {tuple(words[i:i + k]) for i in range(len(words) - k + 1)} or ({tuple(words)} if words else set())


def brute_force(rows, k, threshold):
    group = {i: i for i, _ in rows}
    for i, a in rows:
        for j, b in rows:
            x, y = shingles(a, k), shingles(b, k)
            if i < j and x and y and len(x & y) >= threshold * len(x | y) - 1e-9:
                low, high = sorted((group[i], group[j]))
                group = {n: low if g == high else g for n, g in group.items()}
    return group


@pytest.mark.parametrize(("k", "threshold"), [(3, 0.9), (5, 0.8)])
def test_similar_groups_equal_brute_force(spark, monkeypatch, k, threshold):
    monkeypatch.setattr(similarity_join, "BLOCK_SHINGLES", 3000)  # families in several blocks
    rows = []
    for base in range(6):
        words = sentence(base, 60 + 50 * base).split(" ")
        for copy in range(12):
            changed = list(words)
            for n in range(copy // 2):
                changed[(7 + 31 * n + copy) % len(words)] = f"w{copy}"
            rows.append((100 * base + copy, " ".join(changed)))
    rows += [(990, "two words"), (991, "TWO  words"), *[r for r in ODD if r[0] is not None]]
    docs = documents(spark, [*rows, rows[3], (None, "no id")])
    found = {r.doc_id: r.component_id for r in similarity_join.similar_groups(docs, k, threshold).collect()}
    assert found == brute_force(rows, k, threshold)


def test_no_documents(spark):
    empty = documents(spark, [])
    assert similarity_join.similar_groups(empty).count() == 0
    assert nearest.nearest(spark.createDataFrame([], "vec_id long, embedding array<float>"), F.lit(True)).count() == 0


def test_nearest_vectors(spark):
    random = np.random.default_rng(1)
    vectors = random.standard_normal((1500, 16)).astype(np.float32)
    vectors[7] = vectors[3]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(5000, None), (5001, [0.0] * 16), (5002, [float("nan")] * 16), (5003, [None] * 16), (5004, [1.0]), (None, [1.0] * 16), rows[3]]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    found = nearest.nearest(df, F.col("vec_id") % 20 == 0, k=10, block_rows=600).collect()
    exact, hits = vectors.astype(float), 0
    for q in range(0, 1500, 20):
        score = (exact * exact[q]).sum(axis=1)
        score[q] = -np.inf
        best = np.lexsort((np.arange(1500), -score))[:10]
        mine = sorted((r.rank, r.vec_id, r.score) for r in found if r.query_id == q)
        assert [m[0] for m in mine] == list(range(1, 11))
        assert all(s == pytest.approx(score[v], abs=1e-12) for _, v, s in mine)
        hits += len({v for _, v, _ in mine} & set(best.tolist()))
    assert hits >= 0.9 * 750


def test_nearest_of_unequal_lengths(spark):
    random = np.random.default_rng(2)
    vectors = random.standard_normal((3000, 16)) * np.exp(0.6 * random.standard_normal((3000, 1)))
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = nearest.nearest(df, F.col("vec_id") % 50 == 0, k=10, effort=2.5).collect()
    score = vectors[::50] @ vectors.T
    score[np.arange(60), np.arange(0, 3000, 50)] = -np.inf
    best = {(50 * q, v) for q, row in enumerate(np.argsort(-score, axis=1)[:, :10].tolist()) for v in row}
    assert len(best & {(r.query_id, r.vec_id) for r in found}) >= 0.9 * 600


def test_encoder_gives_the_ids_of_whole_texts():
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    # Made up for the test: pieces with signs, digits, line ends and letters of several scripts, in every order.
    pieces = ["word", "word,", "word.", "don't", "we'll,", "été!", "naïve", "one.\nTwo", "line\n", "12,", "a1;", "1a", "...", "?!", ",word",
              "'s", "×", "ª", "ǅ:", "привет", "привет,", "語,", "e\u0301.", "x\u00a0y", "tab\tt", "(word)", "word,,", "<b>", "🙂"]
    texts = [" ".join(pieces[i:] + pieces[:i]) for i in range(len(pieces))] + ["", " word", "a  b", "a\n b", "word ", "a\u2003 b"]
    coder, plain = token_files.Encoder(path), Tokenizer.from_file(path)
    for _ in range(2):  # the second time from memory
        found = [np.frombuffer(x, coder.dtype).tolist() for x in coder.encode(texts)]
        assert found == [plain.encode(x, add_special_tokens=False).ids for x in texts]


def test_token_store_round_trip(spark):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts = ["a  b", "<|endoftext|>x", " lead", "tab\t z", "日本 語", "it's é÷ 12ab!?\n\n a", "end "]
    rows = [*enumerate(texts), *[(20 + i, sentence(i, 80)) for i in range(60)], *[r for r in ODD if r[0] is not None]]
    folder = token_files.write_store(documents(spark, rows[::-1]), new_run_folder(spark, "test"), path)
    found = {r.doc_id: r for r in token_files.read_index(spark, folder).collect()}
    encoder, start = Tokenizer.from_file(path), 0
    for doc_id, text in sorted(rows):
        ids = [*encoder.encode(text or "", add_special_tokens=False).ids, 0]
        assert (found[doc_id].start, found[doc_id].n_tokens) == (start, len(ids))
        assert found[doc_id].ids_crc32 == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)
    one = token_files.read_documents(spark, folder, [3]).collect()
    assert [r.ids for r in one] == [[*encoder.encode(texts[3], add_special_tokens=False).ids, 0]]


@pytest.fixture(scope="module")
def pieces():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_pieces_decode_to_the_text(spark, pieces):
    rows = [(1, sentence(1, 400)), (2, "international" * 30), (3, "a   b\tc\n é 日本語 𝄞"), *ODD]
    encoded = sentence_pieces.encode(documents(spark, rows), pieces, chunk=100).checkpoint()
    found = sentence_pieces.decode(encoded, pieces).collect()
    assert {r.doc_id: r.text for r in found} == {i: t or "" for i, t in rows}
    assert encoded.where("exact").count() == len(rows)


def test_texts_that_do_not_decode_exactly(spark, pieces):
    """The model has one sign for the blank and for U+2581."""
    rows = [(1, "a\u2581b"), (2, "a b"), (3, "long " * 50 + "\u2581"), (4, "long " * 50)]
    encoded = sentence_pieces.encode(documents(spark, rows), pieces, chunk=100).collect()
    assert {r.doc_id: r.exact for r in encoded} == {1: False, 2: True, 3: False, 4: True}


def test_chunks_give_the_best_segmentation(spark, pieces):
    """Also where no blank separates the chunks, the pieces' scores sum up to those of the whole text."""
    model = sentence_pieces.PieceModel(pieces)
    score = lambda ids: sum(model.processor.get_score(int(i)) for i in ids)
    texts = ["internationalization" * 12, "theothersarehereandthere" * 9, sentence(3, 90), "information " * 25]
    encoded = sentence_pieces.encode(documents(spark, list(enumerate(texts))), pieces, chunk=37).collect()
    for row in encoded:
        text = model.prepared(texts[row.doc_id])
        best = model.best(text, 0, len(text), len(text))[0]
        assert score(row.ids) == pytest.approx(best, abs=1e-3)


def test_combining_matrices_is_associative():
    random = np.random.default_rng(0)
    matrices = random.standard_normal((7, 4, 4))
    running = matrices[0]
    for i, prefix in enumerate(sentence_pieces.prefixes(matrices)):
        running = sentence_pieces.combine(running, matrices[i]) if i else running
        assert np.allclose(prefix, running)
