"""Toxicity of texts by two Kneser-Ney models over the characters of their words.

One model is learnt from texts labelled toxic, one from ordinary ones. Both see up to four
characters before each, from the start of the word on. Where a class has seen too little,
both fall back on the same counts: how many different characters stand before a sequence
anywhere in the corpus. The log-likelihoods of each word in the two models are compared;
what clearly speaks for the toxic one is summed up over the text and divided by its number
of words. A part of the labelled texts, from which the models don't learn, turns that into a
probability.

What is sent to the tasks are the sequences of the labelled texts, of which a bounded number
is learnt from. For all others the difference follows from the sequences they back off to.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from transitlens.llm import words
from transitlens.llm.tables import broadcast_up_to, read

ORDER = 5
DISCOUNT = 0.75
#: About how many texts of each class the models learn from, at most; which ones follows from their ids.
LEARNT_TEXTS = 50_000
#: Log-likelihood difference of a word that may be chance, and the most that one word can add to it.
CHANCE, WORD_LIMIT = 2.0, 20.0
#: The bit of a key at which its kind begins, above the longest sequence.
KIND = 8 * ORDER
#: One in so many labelled texts is kept for the probability.
FIT_SHARE = 5
#: Bins over the scores, to which the probability is fitted.
BINS = 400
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def sequences(part: words.Words, chosen: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Each word's character sequences, and where each word's first one is.

    A sequence holds a character, or the blank that ends the word, and up to ORDER - 1
    before it, the last in the lowest byte; the blank before the word is the first.
    """
    starts, ends = (part.starts, part.ends) if chosen is None else (part.starts[chosen], part.ends[chosen])
    lengths = ends - starts + 1
    first = np.cumsum(lengths) - lengths
    at = np.arange(lengths.sum()) - np.repeat(first, lengths)
    source = at + np.repeat(starts, lengths)
    characters = np.full(len(at) + ORDER - 1, 32, np.uint64)
    own = characters[ORDER - 1:]
    own[:] = _LOWER[part.data[np.minimum(source, len(part.data) - 1)]]
    own[first + lengths - 1] = 32
    packed = np.zeros(len(at), np.uint64)
    for back in range(ORDER):
        seen = characters[ORDER - 1 - back:len(characters) - back] << np.uint64(8 * back)
        packed |= seen if back < 2 else np.where(at >= back - 1, seen, np.uint64(0))
    return packed, first


@dataclass
class Differences:
    """Log-likelihood differences of the labelled texts' sequences, by ascending key.

    A key holds, above the sequence, its kind: a whole one, the context of one, one that
    others back off to, the context of such a one. The last key is greater than any other.
    """

    keys: np.ndarray
    values: np.ndarray

    def find(self, packed: np.ndarray, kind: int) -> tuple[np.ndarray, np.ndarray]:
        """Each sequence's own difference, 0 where it has none, and whether it has one."""
        key = packed | np.uint64(kind << KIND)
        at = np.searchsorted(self.keys, key)
        found = self.keys[at] == key
        return np.where(found, self.values[at], np.float32(0)), found

    def backed_off(self, packed: np.ndarray, kind: int = 0) -> np.ndarray:
        """Each sequence's difference, from its context and the shorter sequence where it wasn't seen."""
        value, found = self.find(packed, kind)
        new = packed[~found]
        other = self.find(new >> np.uint64(8), kind + 1)[0]
        if kind == 0:
            whole = new >> np.uint64(8 * (ORDER - 1)) > 0
            other[whole] += self.backed_off(new[whole] & np.uint64((1 << 8 * (ORDER - 1)) - 1), 2)
        value[~found] = other
        return value


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sequences of all texts with their counts in toxic and in ordinary ones."""
    held: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []

    def merged() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        keys, inverse = np.unique(np.concatenate([h[0] for h in held]), return_inverse=True)
        return keys, *(np.bincount(inverse, np.concatenate([h[i] for h in held]), len(keys)) for i in (1, 2))

    for batch in batches:
        labels = batch.column(1).fill_null(-1).to_numpy()
        for part in words.words(batch.column(0), words.ALPHANUMERIC):
            if len(part.hashes):
                label = np.repeat(labels[part.row:part.row + len(part.first) - 1], np.diff(part.first))
                _, example, inverse = np.unique(part.hashes, return_index=True, return_inverse=True)
                packed, first = sequences(part, example)
                lengths = np.diff(np.append(first, len(packed)))
                held.append((packed, *(np.repeat(np.bincount(inverse, label == c, len(example)), lengths) for c in (1, 0))))
                if sum(len(h[0]) for h in held) > 4_000_000:
                    held = [merged()]
    if held:
        keys, toxic, ordinary = merged()
        for i in range(0, len(keys), 100_000):
            some = slice(i, i + 100_000)
            yield pa.RecordBatch.from_arrays([pa.array(keys[some].view(np.int64)), pa.array(toxic[some]), pa.array(ordinary[some])],
                                             ["sequence", "toxic", "ordinary"])


def _rest(sequence: Column, length: int) -> Column:
    return sequence.bitwiseAND(F.lit((1 << 8 * length) - 1))


def _backed_off(count: str, lower: Column) -> Column:
    """Kneser-Ney probability of a sequence's last character, `lower` without its first one."""
    context = Window.partitionBy(F.shiftright("sequence", 8))
    total = F.sum(count).over(context)
    kinds = F.sum((F.col(count) > 0).cast("int")).over(context)
    own = (F.greatest(F.col(count) - DISCOUNT, F.lit(0.0)) + DISCOUNT * kinds * lower) / total
    return F.when(total > 0, own).otherwise(lower)


def _held_back(counts: DataFrame) -> DataFrame:
    """(sequence, difference) of each context: what the classes leave for characters not seen after it."""
    share = [F.when(F.sum(c) > 0, DISCOUNT * F.sum((F.col(c) > 0).cast("int")) / F.sum(c)).otherwise(1.0) for c in ("toxic", "ordinary")]
    return counts.groupBy(F.shiftright("sequence", 8).alias("sequence")).agg((F.log(share[0]) - F.log(share[1])).alias("difference"))


def learn(texts: DataFrame) -> Differences:
    """Log-likelihood differences from `texts` (text, toxic: 1, 0, or null where nothing is known)."""
    counts = texts.select("text", F.col("toxic").cast("int")).mapInArrow(_count, "sequence long, toxic double, ordinary double")
    counts = counts.groupBy("sequence").agg(F.sum("toxic").alias("toxic"), F.sum("ordinary").alias("ordinary"))
    length = F.ceil(F.length(F.hex("sequence")) / 2).cast("int")
    counts = counts.withColumn("length", length).checkpoint()
    # How many different characters stand before each shorter sequence, longest first.
    before, longer = {}, counts.where(F.col("length") == ORDER).select("sequence")
    for n in range(ORDER - 1, 0, -1):
        if n < ORDER - 1:
            longer = longer.union(counts.where(F.col("length") == n + 1).select("sequence"))
        before[n] = longer.groupBy(_rest(F.col("sequence"), n).alias("sequence")).agg(F.count("*").alias("n"))
        longer = before[n].select("sequence")
    shared = before[1].withColumn("p", F.col("n") / F.sum("n").over(Window.partitionBy()))  # one row for each byte
    lower = lambda table, n: table.select(F.lit(n).alias("shorter"), F.col("sequence").alias("rest"), F.col("p").alias("p_toxic"), F.col("p").alias("p_ordinary"))
    every = lower(shared, 1)
    for n in range(2, ORDER - 1):
        shared = before[n].withColumn("rest", _rest(F.col("sequence"), n - 1)).join(lower(shared, n - 1), "rest")
        shared = shared.select("sequence", _backed_off("n", F.col("p_toxic")).alias("p")).checkpoint()
        every = every.union(lower(shared, n))
    # Each class has counts of its own for the two longest kinds of sequences.
    by_class = [_backed_off(c, F.col(f"p_{c}")).alias(f"p_{c}") for c in ("toxic", "ordinary")]
    inner = counts.where(F.col("length") == ORDER).groupBy(_rest(F.col("sequence"), ORDER - 1).alias("sequence")).agg(
        F.sum("toxic").alias("toxic"), F.sum("ordinary").alias("ordinary"))
    known = F.col("toxic") + F.col("ordinary") > 0
    counts, inner_counts = counts.where(known), inner.where(known)
    inner = inner_counts.withColumn("rest", _rest(F.col("sequence"), ORDER - 2)).join(lower(shared, ORDER - 2), "rest").select(
        "sequence", *by_class)
    every = every.union(inner.select(F.lit(ORDER - 1), F.col("sequence").alias("rest"), "p_toxic", "p_ordinary"))
    rest = F.coalesce(*(F.when(F.col("length") == n, _rest(F.col("sequence"), n - 1)) for n in range(2, ORDER + 1)))
    both = counts.withColumns({"rest": rest, "shorter": F.col("length") - 1}).join(every, ["rest", "shorter"]).select("sequence", *by_class)
    difference = (F.log("p_toxic") - F.log("p_ordinary")).alias("difference")
    kinds = [both.select("sequence", difference), _held_back(counts), inner.select("sequence", difference), _held_back(inner_counts)]
    found = [kind.toArrow() for kind in kinds]
    keys = np.concatenate([f.column(0).to_numpy().view(np.uint64) | np.uint64(n << KIND) for n, f in enumerate(found)])
    order = np.argsort(keys)
    return Differences(np.append(keys[order], ~np.uint64(0)),
                       np.append(np.concatenate([f.column(1).to_numpy() for f in found])[order], 0).astype(np.float32))


def compare(texts: DataFrame, differences: Differences) -> DataFrame:
    """(doc_id, toxic, evidence) for each row of `texts`: the logarithm of what speaks for the toxic model, per word."""
    sent = texts.sparkSession.sparkContext.broadcast((differences.keys, differences.values))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        differences = Differences(*sent.value)
        for batch in batches:
            evidence = [np.zeros(0)]
            for part in words.words(batch.column(2), words.ALPHANUMERIC):
                n = np.diff(part.first)
                evidence.append(np.zeros(len(n)))
                if len(part.hashes):
                    _, example, inverse = np.unique(part.hashes, return_index=True, return_inverse=True)
                    packed, first = sequences(part, example)
                    word = np.add.reduceat(differences.backed_off(packed).astype(float), first)[inverse]
                    word = np.clip(word - CHANCE, 0, WORD_LIMIT)
                    evidence[-1][n > 0] = np.add.reduceat(word, part.first[:-1][n > 0]) / n[n > 0]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(np.log(np.concatenate(evidence) + 1e-3))],
                                             ["doc_id", "toxic", "evidence"])

    return texts.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("toxic").cast("int").alias("toxic"), "text").mapInArrow(
        score, "doc_id long, toxic int, evidence double")


def fit_probability(compared: DataFrame) -> tuple[float, float]:
    """Slope and offset of the logistic curve through the labelled rows of `compared`."""
    known = compared.where("toxic is not null")
    low, high = known.agg(F.min("evidence"), F.max("evidence")).first()
    if low is None or low == high:
        return 1.0, -1.0
    at = F.least(F.floor((F.col("evidence") - low) / (high - low) * BINS), F.lit(BINS - 1))
    rows = known.groupBy(at.alias("bin"), "toxic").agg(F.count("*").alias("n"), F.avg("evidence").alias("x")).collect()
    x, y, n = (np.array([r[c] for r in rows], float) for c in ("x", "toxic", "n"))
    centre, scale = np.average(x, weights=n), np.sqrt(np.cov(x, aweights=n, ddof=0)) or 1.0
    design, beta = np.stack([(x - centre) / scale, np.ones_like(x)], 1), np.zeros(2)
    for _ in range(50):  # Newton steps, with a small penalty that keeps the slope finite
        p = 1 / (1 + np.exp(-design @ beta))
        hessian = design.T @ (design * (n * p * (1 - p))[:, None]) + 0.1 * np.eye(2)
        beta += np.linalg.solve(hessian, design.T @ (n * (y - p)) - 0.1 * beta)
    return beta[0] / scale, beta[1] - beta[0] * centre / scale


def toxicity(docs: DataFrame, labels: DataFrame, learn_from: Column) -> DataFrame:
    """(doc_id, held_out, score, predicted) for each row of `docs` (doc_id, text).

    `labels` (doc_id, toxic) are used only where `learn_from`, a condition on doc_id, holds;
    held_out tells the other rows. The text of all rows goes into the shared counts. score is
    the probability that a text is toxic, predicted is 1 from 0.5 on. A null text is an empty
    one, and neither compares as more toxic than ordinary. Rows that repeat an id, or lack one,
    are scored alike; of contradicting labels the higher counts. Other columns are ignored.
    """
    known = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    learnt = F.coalesce(learn_from, F.lit(False))
    texts = docs.select("doc_id", "text").join(broadcast_up_to(known), "doc_id", "left").withColumn("toxic", F.when(learnt, F.col("toxic")))
    fits = F.pmod(F.xxhash64("doc_id"), F.lit(FIT_SHARE)) == 0
    sizes = {r.toxic: r.n for r in known.where(learnt & ~fits).groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    most = F.when(F.col("toxic") == 1, LEARNT_TEXTS / max(1, sizes.get(1, 0))).otherwise(LEARNT_TEXTS / max(1, sizes.get(0, 0)))
    chosen = ~fits & (F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(1_000_000)) < most * 1_000_000)
    compared = compare(texts, learn(texts.withColumn("toxic", F.when(chosen, F.col("toxic"))))).checkpoint()
    slope, offset = fit_probability(compared.where(fits))
    score = 1 / (1 + F.exp(-(F.lit(slope) * F.col("evidence") + F.lit(offset))))
    return compared.select("doc_id", (~learnt).alias("held_out"), score.alias("score"), (score >= 0.5).cast("int").alias("predicted"))


def document_toxicity(spark: SparkSession, tables: str) -> DataFrame:
    """Toxicity of the stored documents, learnt from four fifths of the labels."""
    learn_from = F.crc32(F.col("doc_id").cast("string")) % 5 != 0
    return toxicity(read(spark, tables, "documents"), read(spark, tables, "labels"), learn_from)
