"""Jobs on single texts, against plain Python over the same texts."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from tests.llm.rows import ODD, documents, sentence
from transitlens.llm import decontaminate, language, licenses, line_templates, secrets, toxicity


def test_license_phrases_and_notices(spark):
    texts = {
        1: "Released UNDER the MIT License. under the mit license",
        2: "Licensed under CC BY-NC 4.0.",
        3: "Redistribution and use in source and compiled binary forms, with or without modification, are permitted "
           "provided that the following conditions are met",  # one word put in
        4: "the license of mit under",
    }
    found = {r.doc_id: r for r in licenses.license_spans(documents(spark, [*texts.items(), *ODD, ODD[3]])).collect()}
    places = {i: [(s.start, s.end, s.label) for s in r.spans if s.exact] for i, r in found.items()}
    assert places[1] == [(1, 5, "mit"), (5, 9, "mit")]
    assert places[2] == [(2, 5, "cc-by-nc")]
    assert [s.label for s in found[3].spans] == ["bsd"]
    assert places[4] == [] and found[4].n_words == 5
    assert [found[i].n_words for i in (900, 901, 902, 903)] == [0, 0, 0, 1]


def test_every_row_has_its_own_license_result(spark):
    assert licenses.license_spans(documents(spark, [(1, "cc by nc"), (1, "cc by nc"), (None, "a")])).count() == 3


def test_secrets_and_their_owners(spark):
    copied, own = "AKIA" + "EXAMPLE0" * 2, "ghp_" + "a1B2" * 6  # neither opens anything
    texts = [(i, f"é key {copied} end", f"owner{i}") for i in range(4)]
    texts += [(10, f"Token: 'abc.def' {own} secret=ab", "owner1"), (11, f"see {own}", "owner1"), (12, "𝄞" + "0af" * 8, None),
              (13, "secret=token: abcdefgh", "x"), (14, None, "x")]
    docs = spark.createDataFrame(texts, "doc_id long, text string, owner string").withColumn("repository", F.col("doc_id"))
    found = {r.doc_id: [(s.kind, s.start, s.end, s.owners, s.live) for s in r.spans] for r in secrets.secret_spans(docs).collect()}
    assert found[0] == [("access", 6, 26, 4, False)]
    assert found[10] == [("assign", 0, 15, 1, True), ("issued", 17, 45, 1, True)]
    assert found[11] == [("issued", 4, 32, 1, True)]
    assert found[12] == [("hex", 1, 25, 1, True)]
    assert found[13] == [] and found[14] == []  # the first match takes "token" and is too short


def test_recurring_templates_stay_in_one_document(spark):
    rows = [(i, f"{sentence(i, 12)}\nPage {i} of the large manual\n{sentence(100 + i, 9)}") for i in range(12)]
    rows += [(50, rows[0][1]), *ODD]
    kept = {r.doc_id: r for r in line_templates.drop_recurring_lines(documents(spark, rows)).collect()}
    assert len(kept) == len(rows)
    assert kept[0].text == rows[0][1] and kept[0].lines_dropped == 0
    assert kept[5].text == f"{sentence(5, 12)}\n{sentence(105, 9)}" and kept[5].lines_dropped == 1
    assert (kept[900].text, kept[901].text, kept[904].text) == (None, "", "x" * 40_000)
    assert kept[5].line == "l" and kept[5].row == 1


def test_rare_lines_are_kept(spark):
    docs = documents(spark, [(i, f"{sentence(i, 30)}\nseen in only nine texts" if i < 9 else sentence(i, 30)) for i in range(20)])
    assert line_templates.drop_recurring_lines(docs).where("lines_dropped > 0").count() == 0


def test_long_lines_recur_from_two_texts_on(spark):
    passage = sentence(70, 55)
    rows = [(1, f"{sentence(1, 9)}\n{passage}"), (2, f"{passage}\n{sentence(2, 9)}"), (3, sentence(3, 60)), (4, sentence(3, 60))]
    kept = {r.doc_id: r.text for r in line_templates.drop_recurring_lines(documents(spark, rows)).collect()}
    assert kept == {**dict(rows), 2: sentence(2, 9)}  # copies of a whole text count as one


def test_menu_entries_recur_from_more_texts_on(spark):
    docs = documents(spark, [(i, "\n".join(["Log in", "Home", "--", *["So what"] * (i < 19), sentence(i, 9)])) for i in range(20)])
    kept = {r.doc_id: r.text for r in line_templates.drop_recurring_lines(docs).collect()}
    assert kept[0].startswith("Log in\nHome\n") and kept[5] == f"--\nSo what\n{sentence(5, 9)}"


@pytest.mark.parametrize("n", [300, 10_000])
def test_fields_stay_variable_in_large_tables(spark, n):
    names, cities = sentence(1, 80).split(" ")[:50], sentence(2, 80).split(" ")[:50]
    docs = documents(spark, [(i, f"{sentence(i, 4)}\nThis page was last edited by {names[i % 50]} in {cities[i // 50 % 50]}") for i in range(n)])
    assert line_templates.drop_recurring_lines(docs).where("lines_dropped = 1").count() == n - 1


def test_benchmark_passages_with_replaced_words(spark):
    items = [(1, sentence(1, 30)), (2, sentence(2, 20)), (3, "too short"), (4, None)]
    changed = sentence(1, 30).split(" ")
    changed[4] = changed[11] = changed[20] = "other"
    longer = sentence(2, 20).split(" ")
    longer.insert(9, "inserted")
    half = sentence(1, 30).split(" ")[:15]
    rows = [(10, f"{sentence(7, 50)} {' '.join(changed).upper()}, {sentence(8, 9)}"), (11, " ".join(longer)),
            (12, f"{' '.join(half)} {sentence(9, 40)}"), (13, "too short"), (11, " ".join(longer)),
            (14, f"{' '.join(half[:10])} {sentence(9, 40)}"), (15, "short too"), (16, f"{sentence(6, 20)} {' '.join(half[1:])}"), *ODD]
    found = decontaminate.contaminated(documents(spark, rows), spark.createDataFrame(items, "item_id long, text string")).collect()
    assert sorted((r.doc_id, r.item_id, r.start, round(r.share, 2)) for r in found) == [
        (10, 1, 50, 0.9), (11, 2, 0, 1.0), (12, 1, 0, 0.5), (13, 3, 0, 1.0), (16, 1, 20, 0.47)]


@pytest.fixture(scope="module")
def tongues(spark):
    """Two invented languages with letters of their own."""
    rows = [(i, sentence(i, 25).translate(str.maketrans("abc", "öüß") if i % 2 else {}), "bb" if i % 2 else "aa") for i in range(400)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string")


def test_language_of_held_out_texts(spark, tongues):
    docs = tongues.union(spark.createDataFrame([(*r, None) for r in ODD], tongues.schema))
    found = language.languages(docs, F.col("doc_id") % 4 < 2).join(tongues, "doc_id", "left").collect()
    held = [r for r in found if r.held_out and r.lang]
    assert len(held) == 200 and sum(r.lang == r.lang_pred for r in held) >= 198
    assert {r.doc_id for r in found if r.lang_pred == "und"} == {900, 901, 902}
    assert all(0 <= r.score <= 1 for r in found)


def test_language_without_labels(spark):
    assert {r.lang_pred for r in language.languages(documents(spark, ODD).withColumn("lang", F.lit(None).cast("string")), F.lit(True)).collect()} == {"und"}


def test_network_gradient_matches_differences():
    import numpy as np
    random = np.random.default_rng(0)
    table, recurrent = random.standard_normal((256, 6)) * 0.5, random.standard_normal((2, 6)) * 0.5
    inputs, outer = random.integers(0, 9, (5, 3)).astype(np.uint8), random.standard_normal((5, 3, 2))
    value = lambda t, r: float((language._layer(inputs, t, r)[0] * outer).sum())
    of_table, of_recurrent = language._layer_gradient(inputs, recurrent, language._layer(inputs, table, recurrent, True)[1], outer)
    for weights, gradient, place in ((table, of_table, (int(inputs[1, 1]), 3)), (table, of_table, (int(inputs[0, 0]), 5)), (recurrent, of_recurrent, (1, 4))):
        step = np.zeros_like(weights)
        step[place] = 1e-2
        pair = [(table + s * step, recurrent) if weights is table else (table, recurrent + s * step) for s in (1, -1)]
        assert gradient[place] == pytest.approx((value(*pair[0]) - value(*pair[1])) / 2e-2, rel=0.02, abs=1e-3)


def test_toxicity_of_held_out_texts(spark):
    rude = ["zubbag", "krottel", "zubbags"]  # invented insults
    rows = [(i, f"{sentence(i, 30)} {rude[i // 4 % 3]} {sentence(1000 + i, 10)}" if i % 4 == 0 else sentence(i, 40)) for i in range(400)]
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(400)] + [(900, None), (None, 1)], "doc_id long, toxic int")
    found = toxicity.toxicity(documents(spark, [*rows, *ODD]), labels, F.col("doc_id") % 5 != 0).collect()
    assert len(found) == len(rows) + len(ODD) and all(0 <= r.score <= 1 for r in found)
    held = [r for r in found if r.held_out and r.doc_id is not None and r.doc_id < 400]
    assert sum(r.predicted == (r.doc_id % 4 == 0) for r in held) >= 0.97 * len(held)
    assert all(r.predicted == 0 for r in found if r.doc_id in (900, 901, 902))


def test_words_against_a_regular_expression():
    import numpy as np
    import pyarrow as pa
    from transitlens.llm import words
    texts = ["Ab, ab  c3-é\nab", None, "", "x", "yz", "  ", "tail word"]
    seen = {}
    for part in words.words(pa.array(texts), words.ALPHANUMERIC):
        for i, text in enumerate(texts):
            own = part.hashes[part.first[i]:part.first[i + 1]].tolist()
            want = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").lower())
            assert len(own) == len(want)
            for word, value in zip(want, own):
                assert seen.setdefault(word, value) == value
    assert len(set(seen.values())) == len(seen) and np.all([isinstance(v, int) for v in seen.values()])


def test_toxicity_differences_against_plain_counts(spark):
    from collections import Counter
    from math import log

    import numpy as np
    rows = [("abcd abce", 1), ("abcd bbcd bcdab", 0), ("bbce abc", None), ("abcd", 0)]
    parts = lambda text: [s[max(0, i - 4):i + 1] for w in text.split(" ") for s in [f" {w} "] for i in range(1, len(s))]
    seen = {s for text, _ in rows for s in parts(text)}
    counts = [Counter(s for text, label in rows if label == c for s in parts(text)) for c in (1, 0)]
    inner = [Counter() for _ in counts]
    for own, shorter in zip(counts, inner):
        for s, n in own.items():
            shorter[s[1:]] += n * (len(s) == 5)
    before, longer = {}, {s for s in seen if len(s) == 5}
    for n in (4, 3, 2, 1):
        longer = longer | {s for s in seen if len(s) == n + 1 and n < 4}
        before[n] = Counter(s[1:] for s in longer if len(s) == n + 1)
        longer = set(before[n])

    def p(s, c, whole=True):
        table = counts[c] if whole else inner[c] if len(s) == 4 else before[len(s)]
        if len(s) == 1:
            return table[s] / sum(table.values())
        following = [n for t, n in table.items() if n and len(t) == len(s) and t[:-1] == s[:-1]]
        lower = p(s[1:], c, False)
        return (max(table[s] - 0.75, 0) + 0.75 * len(following) * lower) / sum(following) if following else lower

    found = toxicity.learn(spark.createDataFrame(rows, "text string, toxic int"))
    texts = sorted(seen)
    values = found.backed_off(np.array([int.from_bytes(s.encode(), "big") for s in texts], np.uint64))
    assert values.tolist() == pytest.approx([log(p(s, 0)) - log(p(s, 1)) for s in texts], abs=1e-4)


def test_toxicity_without_labels_or_texts(spark):
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    found = toxicity.toxicity(documents(spark, ODD), labels, F.lit(True)).collect()
    assert len(found) == len(ODD) and all(r.predicted == 0 and 0 <= r.score <= 1 for r in found)
    assert toxicity.toxicity(documents(spark, ODD).limit(0), labels, F.lit(True)).count() == 0


def test_licenses_in_an_empty_table(spark):
    assert licenses.license_spans(documents(spark, ODD).limit(0)).count() == 0
