"""Every stage of the corpus pipeline over a few documents made up for the tests."""

from __future__ import annotations

import corpus_pipeline
from tests.llm.rows import sentence

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_stages_take_effect(spark, tmp_path):
    notice = "this very notice stands in every text"
    texts = {i: f"{sentence(i, 60)}\n{notice}" for i in range(30)}
    texts[40] = texts[3].replace(sentence(3, 60).split()[9], "changed")  # a near copy
    texts[41] = f"{sentence(41, 30)} {sentence(500, 25)} {sentence(42, 30)}"  # holds a benchmark item
    texts[42] = "12 34 -- !"  # not a letter
    texts[43] = None
    rows = [(i, t, "aa", "s", len(t or "")) for i, t in texts.items()]
    spark.createDataFrame([*rows, rows[5]], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, sentence(500, 25))], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs, seen = spark.read.parquet(f"{tmp_path}/documents.parquet"), []
    for n, (_, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, str(tmp_path)).write.parquet(f"{tmp_path}/stage-{n}")
        docs = spark.read.parquet(f"{tmp_path}/stage-{n}")
        seen.append({r.doc_id: r for r in docs.collect()})
        if n < 4:
            assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    languages, lines, copies, clean, pieces = seen
    assert set(languages) == set(texts) - {42, 43}
    assert notice in lines[0].text and notice not in lines[7].text and lines[7].n_chars == len(lines[7].text)
    assert set(lines) - set(copies) == {40}
    assert set(copies) - set(clean) == {41}
    assert set(pieces) == set(clean) and all(r.exact and r.n_tokens == len(r.ids) for r in pieces.values())


def test_no_documents(spark, tmp_path):
    docs = spark.createDataFrame([], SCHEMA)
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, str(tmp_path)).count() == 0


def test_clashing_columns_and_rows_without_an_id(spark, tmp_path):
    """Columns that the stages use themselves stay; rows without an id are checked, and repeated rows go."""
    spark.createDataFrame([(1, sentence(500, 25))], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    near = sentence(1, 60).replace(sentence(1, 60).split()[9], "changed")
    texts = [(1, sentence(1, 60)), (1, sentence(1, 60)), (2, sentence(2, 60)), (None, near), (None, sentence(3, 60)), (None, sentence(3, 60)),
             (None, f"{sentence(41, 30)} {sentence(500, 25)}"), (3, None), (3, None)]
    extra = ("mine", 5, "id", "row", "doc")
    names = "language string, lines_dropped int, id string, text_id string, doc string"
    docs = spark.createDataFrame([(i, t, "aa", "s", 7, *extra) for i, t in texts], f"{SCHEMA}, {names}")
    stages = dict(corpus_pipeline.STAGES)
    for name in list(stages)[:4]:
        found = stages[name](spark, docs, str(tmp_path))
        assert found.columns == docs.columns
        assert all(tuple(r)[5:] == extra for r in found.collect())
    kept = lambda name: sorted(((r.doc_id or 0, r.text or "") for r in stages[name](spark, docs, str(tmp_path)).collect()))
    assert kept("near-duplicate removal") == sorted([(0, sentence(3, 60)), (0, texts[6][1]), (1, sentence(1, 60)), (2, sentence(2, 60)), (3, "")])
    assert kept("benchmark decontamination") == sorted((i or 0, t or "") for i, t in texts if t != texts[6][1])
