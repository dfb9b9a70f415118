"""The mix of sources, ranked search and the manifest, against brute force over small rows."""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.rows import ODD, documents, sentence
from transitlens.llm import lexical_search, manifest, mixing, words


def sourced(spark, rows):
    """(doc_id, source, text) rows with other columns whose names the jobs use themselves."""
    return spark.createDataFrame([(*r, "k", 1.5, 7) for r in rows], "doc_id long, source string, text string, key string, rate double, n long")


def shared_out(sizes, weights):
    """Targets by dealing out the rest again and again, as long as a source is over three times its size."""
    total, full = sum(sizes.values()), {}
    while True:
        rest = [s for s in sizes if s not in full]
        left = total - sum(full.values())
        target = {s: left * weights[s] / sum(weights[r] for r in rest) for s in rest}
        over = {s: 3 * sizes[s] for s in rest if target[s] > 3 * sizes[s]}
        if not over:
            return {**full, **target}
        full |= over


def test_sources_come_near_their_targets(spark):
    size_of = lambda i: 5 + i * i % 97 + (900 if i % 50 == 7 else 0)
    rows = [(i, "abcd"[i % 4] if i < 400 else "hot", sentence(i, size_of(i))) for i in range(700)]
    rows += [(1000, "b2", "two words"), (1001, None, "no source"), (1002, "empty", None), *[(i, "hot", t) for i, t in ODD], rows[3]]
    found = mixing.mix(sourced(spark, rows)).collect()
    names = sorted({s for _, s, _ in rows if s}) + [None]
    sizes = {s: sum(len((t or "").split()) for _, r, t in rows if r == s) for s in names}
    targets = shared_out(sizes, {s: (5, 2, 1)[i % 3] for i, s in enumerate(names)})
    source = {i: s for i, s, _ in rows}
    assert len(found) == len(rows)
    assert all(r.taken == r.copies * r.size and 0 <= r.copies <= 3 for r in found)
    for s in names:
        own = [r for r in found if source[r.doc_id] == s]
        assert {r.source_size for r in own} == {sizes[s]}
        assert own[0].target == pytest.approx(targets[s])
        assert sum(r.taken for r in own) == pytest.approx(targets[s], rel=0.01, abs=2)


def test_rates_are_tilted_exponentially(spark):
    rows = [(i, "ab"[i % 2], sentence(i, 5 + i % 40)) for i in range(400)]
    found = [r for r in mixing.mix(sourced(spark, rows), weights=(1, 3)).collect() if r.doc_id % 2 == 0]
    slopes = [math.log(r.rate) / r.size for r in found]
    assert max(slopes) == pytest.approx(min(slopes)) and max(slopes) < 0
    assert sum(r.rate * r.size for r in found) == pytest.approx(found[0].target, rel=1e-5)


def test_mix_is_the_same_in_any_order(spark, monkeypatch):
    monkeypatch.setattr(mixing, "NUMBERED_ROWS", 20)  # sizes in several parts
    docs = sourced(spark, [(i, "abc"[i % 3], sentence(i, 5 + i % 4)) for i in range(300)])
    first, second = ({tuple(r) for r in mixing.mix(d).collect()} for d in (docs, docs.repartition(5, "text")))
    assert first == second
    taken = mixing.repeated(docs, mixing.mix(docs))
    assert taken.columns == docs.columns
    assert taken.count() == sum(r.copies for r in mixing.mix(docs).collect())


def test_nothing_to_mix_search_or_prove(spark):
    docs = sourced(spark, [])
    assert mixing.mix(docs).count() == 0
    nulls = mixing.mix(sourced(spark, [(1, "a", None), (2, None, "")])).collect()
    assert [(r.target, r.taken) for r in nulls] == [(0.0, 0)] * 2
    items = spark.createDataFrame([(1, "some words")], "item_id long, text string")
    assert lexical_search.ranked(docs, items).count() == 0
    assert lexical_search.ranked(sourced(spark, [(1, "a", "some words")]), items.limit(0)).count() == 0
    assert manifest.verified(docs, fields=("doc_id", "source", "text")).count() == 0


def scores(docs, items):
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    texts = [(i, Counter(split(t))) for i, t in docs if i is not None and split(t)]
    n_docs, size = len(texts), sum(c.total() for _, c in texts)
    df = Counter(w for _, c in texts for w in c)
    for item, text in items:
        found = []
        for i, c in texts:
            m = 25 + 75 * c.total() * n_docs // size
            total = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[w] + 1))) * (10**9 * c[w] // (1000 * c[w] + 8 * m)) for w in split(text))
            if total > 0:
                found.append((-total, i))
        yield from ((item, rank, i, -total) for rank, (total, i) in enumerate(sorted(found)[:10], 1))


@pytest.mark.parametrize("at_once", [5000, 7])
def test_ranked_search_equals_brute_force(spark, monkeypatch, at_once):
    monkeypatch.setattr(lexical_search, "BUCKET", 16)
    rows = [(i, sentence(i % 150, 10 + i % 60).replace("a", "") + (" É-é" if i % 9 == 0 else "")) for i in range(300)]
    rows += [(i, f"{rows[i][1]} Shared Words here" * (i % 3 + 1)) for i in range(40)]
    items = [(i, f"{sentence(i, 12)[5:]} shared words WORDS") for i in range(30)] + [(90, None), (91, "?!"), (92, "é"), (93, "nowhere")]
    found = lexical_search.ranked(documents(spark, [*rows, *ODD]), spark.createDataFrame(items, "item_id long, text string"), at_once=at_once)
    assert sorted(map(tuple, found.collect())) == sorted(scores([*rows, *ODD], items))


def test_short_vectors_are_skipped():
    """Once the best documents are known, most others can't reach them and aren't scored."""
    queries = lexical_search.queries_of([1], ["alpha beta gamma"])
    texts = pa.array(["alpha beta gamma"] * 10 + ["beta " + sentence(i, 40) for i in range(500)])
    vectors = list(lexical_search.vectors_of(texts, queries.vocabulary))
    assert len(vectors) == 1 and len(vectors[0].rows) == 510
    impacts = 1000 // np.repeat(vectors[0].sizes, np.diff(vectors[0].first))
    lengths = np.sqrt(np.add.reduceat(impacts.astype(float) ** 2, vectors[0].first[:-1]))
    best = [lexical_search.Best(10)]
    seen = 0
    for i in range(0, 510, 10):
        own = slice(vectors[0].first[i], vectors[0].first[i + 10])
        seen += lexical_search.search_bucket(np.arange(i, i + 10), vectors[0].first[i:i + 11] - vectors[0].first[i], vectors[0].terms[own],
                                             impacts[own], lengths[i:i + 10], queries, np.array([3, 3, 3]), best)
    assert seen == 10 and best[0].ids.tolist() == list(range(10))


@pytest.fixture(scope="module")
def ranked_sql(data_dir):
    import duckdb
    connection = duckdb.connect()
    for name in ("documents", "benchmark"):
        connection.execute(f"create view {name} as select * from '{data_dir}/sf0.001/{name}.parquet'")
    return connection.execute(lexical_search.RANKED_DOCUMENTS_SQL).fetchall()


def test_benchmark_matches_equal_sql(spark, data_dir, ranked_sql):
    assert sorted(map(tuple, lexical_search.benchmark_matches(spark, f"{data_dir}/sf0.001").collect())) == sorted(ranked_sql)


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def folded(nodes):
    """The root over some nodes, and for each the siblings (before, after) on its way."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for path, i in zip(paths, at):
            path.append(("".join(nodes[i - i % 3:i]), "".join(nodes[i + 1:i - i % 3 + 3])))
        at = [i // 3 for i in at]
        nodes = ["".join(nodes[i:i + 3]) for i in range(0, len(nodes), 3)]
        nodes = [sha(n) for n in nodes]
    return nodes[0], paths


@pytest.mark.parametrize("height", [1, 2, 8])
def test_manifest_equals_plain_trees(spark, monkeypatch, height):
    monkeypatch.setattr(manifest, "HEIGHT", height)  # low subtrees, in several tiers
    rows = [(i, "abcdeé"[i % 6] if i > 40 else "hot", f"text {i}\nend") for i in range(90)] + [(200, None, "é"), (201, "lone", None), (202, "", "")]
    back = F.when(F.col("doc_id") % 4 == 0, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text"))
    fields = ("doc_id", "source", "text")
    found = manifest.verified(sourced(spark, rows[::-1]), manifest.leaf_hash(F.col("doc_id"), F.col("source"), back), fields).collect()
    leaf = lambda row: sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))
    trees = []
    for source in [None, *sorted({r[1] for r in rows if r[1] is not None})]:
        own = [r for r in rows if r[1] == source]
        trees.append((own, *folded([leaf(r) for r in own])))
    root, uppers = folded([t[1] for t in trees])
    want = {}
    for (own, subroot, paths), upper in zip(trees, uppers):
        for row, path in zip(own, paths):
            value = leaf((*row[:2], row[2].replace("\n", "") if row[2] and row[0] % 4 == 0 else row[2]))
            for before, after in path + upper:
                value = sha(before + value + after)
            want[row[0]] = (row[0], leaf(row), subroot, root, sha("".join(b + a for b, a in path + upper)), value, value == root)
    assert {r.doc_id: tuple(r) for r in found} == want


def test_repeated_rows_are_leaves_of_their_own(spark):
    found = manifest.verified(sourced(spark, [(1, "a", "x"), (1, "a", "x"), (None, "a", "y")]), fields=("doc_id", "source", "text")).collect()
    assert len(found) == 3 and all(r.verified for r in found)


def test_places_of_a_subtree_are_those_of_van_emde_boas():
    levels = [level.tolist() for level in manifest.addresses(4)]
    assert levels[:2] == [[0], [1, 2, 3]]
    assert levels[2] == list(range(4, 40, 4))  # each with its own three leaves behind it
    assert levels[3] == [p + i for p in levels[2] for i in (1, 2, 3)]
    assert sorted(p for level in manifest.addresses(7) for p in level) == list(range((3**7 - 1) // 2))


def test_word_count_is_that_of_the_words(spark):
    texts = ["a b", " é\tx\vy ", "", None, "  z"]
    rows = spark.createDataFrame([(t,) for t in texts], "text string").select(mixing.word_count(F.col("text"))).collect()
    assert [r[0] for r in rows] == [sum(len(p.hashes) for p in words.words(pa.array([t], pa.string()))) for t in texts]
