"""Credentials and licences of stored documents, against plain Python over the same texts."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from transitlens.llm import licenses, secrets

#: Made up for the tests; none of the credentials opens anything.
SECRETS = ["password", "PassWd", "secret", "Token", "api_key", "APIKEY", "'", '"', " ", ":", "=", ": ", "a1b2c3", "x.y/z+_-", "short",
           "AKIA" + "EXAMPLE7" * 2, "AKIA12", "0af" * 8, "0af" * 7, "F0" * 13, "ghp_" + "k9" * 12, "ghp_k9", "\n", "\t", "é", "𝄞", "ſecret", "apı_key=abcdef"]
LICENCES = ["Under", "the", "MIT", "license", "under the mit license", "Apache License, Version 2", ".0", "apache", "version", "2", "CC", "BY",
            "NC", "cc-by-nc", "é", "LICENSE x", "\n", "\x00", "_", "𝄞", "İ"]
SOURCES = ["web", "books", "code", "chat", None]


@pytest.fixture()
def stored(spark, scratch_dir):
    """Writes a documents table of random pieces, and returns its folder and texts."""
    def write(pieces, n, gap):
        pick = random.Random(len(pieces))
        texts = [gap.join(pick.choices(pieces, k=pick.randint(1, 40))) for _ in range(n)]
        texts += [None, "", " ", gap.join(pick.choices(pieces, k=20_000)), texts[0], texts[0]]
        rows = [(i, t, SOURCES[i % len(SOURCES)], -1, "x") for i, t in enumerate(texts)]
        spark.createDataFrame(rows, "doc_id long, text string, source string, row int, kind string").write.parquet(
            f"{scratch_dir}/documents.parquet")
        return scratch_dir, rows
    return write


def credentials(text):
    """(start, kind's place in the order, kind, end, secret) of everything that the patterns find."""
    found = []
    for order, (kind, (pattern, group, least)) in enumerate({
        "assign": (r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
        "access": ("AKIA[A-Z0-9]+", 0, 20),
        "hex": ("[0-9a-f]+", 0, 24),
        "issued": (secrets.KINDS["issued"][0], 0, secrets.KINDS["issued"][2]),
    }.items()):
        found += [(m.start(), order, kind, m.end(), m[group]) for m in re.finditer(pattern, text or "") if len(m[group]) >= least]
    return sorted(found)


def test_stored_secrets_equal_plain_patterns(spark, stored):
    folder, rows = stored(SECRETS, 300, "")
    owners = {}
    for _, text, source, *_ in rows:
        for *_, secret in credentials(text):
            owners.setdefault(secret, set()).add(source)
    got = {r.doc_id: r for r in secrets.document_secrets(spark, folder).collect()}
    assert len(got) == len(rows)
    for doc_id, text, *_ in rows:
        found, row = credentials(text), got[doc_id]
        listed = lambda kinds: ",".join(f"{kind}:{start}:{end}" for start, _, kind, end, _ in kinds)
        base = [f for f in found if f[2] != "issued"]
        assert (row.n_assign, row.n_access, row.n_hex) == tuple(sum(f[2] == kind for f in base) for kind in ("assign", "access", "hex"))
        assert row.base_sha256 == hashlib.sha256(listed(base).encode()).hexdigest()
        assert row.spans == listed(f for f in found if f[2] != "issued" or len(owners[f[4]]) <= secrets.MOST_OWNERS)


def test_stored_licences_equal_plain_search(spark, stored):
    folder, rows = stored(LICENCES, 300, " ")
    got = {r.doc_id: r for r in licenses.document_licenses(spark, folder).collect()}
    assert len(got) == len(rows)
    for doc_id, text, *_ in rows:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
        places = [(i, label) for phrase, label in licenses.PHRASES.items() for i in range(len(words))
                  if words[i:i + len(phrase.split())] == phrase.split()]
        row, starts, labels = got[doc_id], [i for i, _ in places], {label for _, label in places}
        assert (row.n_words, row.n_base) == (len(words), len(places))
        assert (row.first_word, row.last_word) == (min(starts, default=None), max(starts, default=None))
        assert row.base_labels == ",".join(sorted(labels))
        assert labels <= set(row.labels.split(",")) and row.labels == ",".join(sorted(set(row.labels.split(","))))
        assert 0 <= row.score <= 1


def test_secrets_of_an_empty_table(spark, stored):
    folder, _ = stored(SECRETS, 1, "")
    none = spark.read.parquet(f"{folder}/documents.parquet").selectExpr("doc_id", "text", "doc_id repository", "source owner").limit(0)
    assert secrets.secret_spans(none).count() == 0
