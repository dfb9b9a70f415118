"""Language of texts by a small bidirectional recurrent network over their bytes.

Two gated recurrent layers, one from each side, give every byte of a text a probability
for each language; the text's probabilities are their means over its letters. The network
is trained in numpy by backpropagation through time on a bounded sample of labelled texts
and then read by the tasks, which run many stretches of text side by side.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from transitlens.llm import words
from transitlens.llm.tables import read

UNKNOWN = "und"
HIDDEN = 8
#: Labelled texts of each language that are learnt from, all of each, and the most characters that one may have.
SAMPLE_TEXTS, SAMPLE_CHARACTERS = 1000, 100_000
#: Bytes of the stretches that a training step takes from anywhere in the texts.
STEP_BYTES = 64
STEPS, BATCH, RATE = 300, 160, 0.01
#: Bytes that are labelled in one go, those read before and after them for context, and stretches side by side.
STRETCH, CONTEXT, SIDE_BY_SIDE = 224, 16, 1536
#: Parts of a language's texts that are ranked on their own first, so that a frequent language is spread over tasks.
RANKED_PARTS = 64
#: Texts that are returned in one go.
ROWS = 500


@dataclass
class Network:
    """Weights by name: bytes, states and biases of each direction, and the output layer."""

    languages: list[str]
    weights: dict[str, np.ndarray]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def _layer(inputs: np.ndarray, table: np.ndarray, recurrent: np.ndarray, keep: bool = False) -> tuple[np.ndarray, list]:
    """States (time, row, unit) of a gated layer over byte values (time, row); with `keep`, also what its gradient needs."""
    n = recurrent.shape[0]
    state = np.zeros((inputs.shape[1], n), np.float32)
    states, tape = np.empty((*inputs.shape, n), np.float32), []
    for t, values in enumerate(inputs):
        x, u = table[values], state @ recurrent
        gates = _sigmoid(x[:, :2 * n] + u[:, :2 * n])
        stay, reset = gates[:, :n], gates[:, n:]
        new = np.tanh(x[:, 2 * n:] + reset * u[:, 2 * n:])
        if keep:
            tape.append((state, stay, reset, new, u[:, 2 * n:]))
        state = new + stay * (state - new)
        states[t] = state
    return states, tape


def _layer_gradient(inputs: np.ndarray, recurrent: np.ndarray, tape: list, outer: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Gradients of the byte table and the recurrent weights, from those of the states."""
    n = recurrent.shape[0]
    of_inputs, of_recurrent, carried = np.empty((*inputs.shape, 3 * n), np.float32), np.zeros_like(recurrent), 0.0
    for t in range(len(inputs) - 1, -1, -1):
        before, stay, reset, new, candidate = tape[t]
        whole = outer[t] + carried
        at_new = whole * (1 - stay) * (1 - new * new)
        at_gates = np.concatenate([whole * (before - new) * stay * (1 - stay), at_new * candidate * reset * (1 - reset)], 1)
        of_inputs[t] = np.concatenate([at_gates, at_new], 1)
        at_state = np.concatenate([at_gates, at_new * reset], 1)
        of_recurrent += before.T @ at_state
        carried = whole * stay + at_state @ recurrent.T
    flat = inputs.ravel()
    one_hot = np.zeros((256, len(flat)), np.float32)
    one_hot[flat, np.arange(len(flat))] = 1
    return one_hot @ of_inputs.reshape(len(flat), -1), of_recurrent


def _probabilities(ahead: np.ndarray, back: np.ndarray, weights: dict[str, np.ndarray]) -> np.ndarray:
    n = ahead.shape[-1]
    out = ahead @ weights["output"][:n] + back @ weights["output"][n:] + weights["bias"]
    np.exp(out, out=out)  # states lie between -1 and 1, so this can't overflow
    out /= (out @ np.ones(out.shape[-1], np.float32))[..., None]
    return out


def train(texts: list[bytes], labels: list[str], hidden: int = HIDDEN, steps: int = STEPS, seed: int = 7) -> Network:
    """Fit the network to label every byte of the texts (none is empty) with its text's language."""
    languages = sorted(set(labels))
    random = np.random.default_rng(seed)
    size = len(languages)
    start = lambda *shape, scale=0.2: (random.standard_normal(shape) * scale).astype(np.float32)
    weights = {"ahead": start(256, 3 * hidden), "ahead_state": start(hidden, 3 * hidden), "back": start(256, 3 * hidden),
               "back_state": start(hidden, 3 * hidden), "output": start(2 * hidden, size), "bias": np.zeros(size, np.float32)}
    # Texts that are shorter than a step's stretch are repeated.
    texts = [t * -(-STEP_BYTES // len(t)) for t in texts]
    sizes, target = np.array([len(t) for t in texts]), np.searchsorted(languages, labels)
    data, begin = np.frombuffer(b"".join(texts), np.uint8), np.cumsum(sizes) - sizes
    mean, square = ({k: np.zeros_like(w) for k, w in weights.items()} for _ in range(2))
    for step in range(1, steps + 1):
        rows = random.integers(0, len(texts), BATCH)
        at = begin[rows] + random.integers(0, sizes[rows] - STEP_BYTES + 1)
        inputs, gradients = data[np.arange(STEP_BYTES)[:, None] + at], {}
        ahead, tape = _layer(inputs, weights["ahead"], weights["ahead_state"], True)
        back, back_tape = _layer(inputs[::-1], weights["back"], weights["back_state"], True)
        error = _probabilities(ahead, back[::-1], weights)
        error[:, np.arange(BATCH), target[rows]] -= 1
        error /= inputs.size
        both = np.concatenate([ahead, back[::-1]], 2).reshape(-1, 2 * hidden)
        gradients["output"], gradients["bias"] = both.T @ error.reshape(-1, size), error.sum(axis=(0, 1))
        outer = error @ weights["output"].T
        gradients["ahead"], gradients["ahead_state"] = _layer_gradient(inputs, weights["ahead_state"], tape, outer[:, :, :hidden])
        gradients["back"], gradients["back_state"] = _layer_gradient(inputs[::-1], weights["back_state"], back_tape, outer[::-1, :, hidden:])
        for k, g in gradients.items():  # Adam
            mean[k] += 0.1 * (g - mean[k])
            square[k] += 0.01 * (g * g - square[k])
            rate = RATE * (1 - (step - 1) / steps) * np.sqrt(1 - 0.99**step) / (1 - 0.9**step)
            weights[k] -= rate * mean[k] / (np.sqrt(square[k]) + 1e-8)
    return Network(languages, weights)


def text_probabilities(column: pa.Array, network: Network) -> np.ndarray:
    """Mean probability of each language over the letters of each whole text (0 where there are none)."""
    totals = np.zeros((len(column), len(network.languages)))
    for row, data, offsets in words.slices(column):
        lengths = np.diff(offsets)
        pieces = -(-lengths // STRETCH)
        text = np.repeat(np.arange(len(lengths)), pieces)
        begin = offsets[text] + STRETCH * (np.arange(len(text)) - np.repeat(np.cumsum(pieces) - pieces, pieces))
        end = np.minimum(begin + STRETCH, offsets[text + 1])
        # Neighbouring bytes of the same text are read too, but not counted here.
        first, last = np.maximum(begin - CONTEXT, offsets[text]), np.minimum(end + CONTEXT, offsets[text + 1])
        size = last - first
        order = np.argsort(-size, kind="stable")
        padded = np.append(data, np.zeros(STRETCH + 2 * CONTEXT, np.uint8))
        for i in range(0, len(order), SIDE_BY_SIDE):
            some = order[i:i + SIDE_BY_SIDE]
            places = np.arange(size[some[0]])[:, None]
            inside = places < size[some]
            inputs = np.where(inside, padded[first[some] + places], 0).astype(np.uint8)
            own = (places >= begin[some] - first[some]) & (places < end[some] - first[some])
            w = network.weights
            ahead, _ = _layer(inputs, w["ahead"], w["ahead_state"])
            back, _ = _layer(inputs[::-1], w["back"], w["back_state"])
            of_byte = _probabilities(ahead, back[::-1], w)
            of_byte *= (own & LETTERS[inputs])[:, :, None]
            np.add.at(totals, row + text[some], of_byte.sum(axis=0))
    return totals / np.maximum(totals.sum(axis=1, keepdims=True), 1e-9)


#: Bytes of letters: a-z, A-Z and all beyond ASCII.
LETTERS = words.byte_class(b"abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ")


def learn(docs: DataFrame, texts: int = SAMPLE_TEXTS) -> Network | None:
    """A network from at most `texts` whole texts of each lang of `docs` (text, lang)."""
    known = docs.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}") & (F.length("text") <= SAMPLE_CHARACTERS))
    known = known.select("lang", "text", F.xxhash64("text").alias("order"))
    # Hashes choose the texts, so that only the chosen ones leave their tasks.
    hashes = known.select("lang", "order").distinct()
    for part in (F.pmod("order", F.lit(RANKED_PARTS)), F.lit(0)):
        first = Window.partitionBy("lang", part).orderBy("order")
        hashes = hashes.withColumn("nth", F.row_number().over(first)).where(F.col("nth") <= texts)
    last = hashes.groupBy("lang").agg(F.max("order").alias("last"))
    chosen = known.join(F.broadcast(last), "lang").where(F.col("order") <= F.col("last"))  # `last` has a row for each language
    rows = chosen.groupBy("lang", "order").agg(F.min("text").alias("text")).orderBy("lang", "order").collect()
    return train([r.text.encode() for r in rows], [r.lang for r in rows]) if rows else None


def identify(docs: DataFrame, network: Network | None) -> DataFrame:
    """`docs` (text and any other columns) with `language` (name, score), which replaces a column of that name.

    score is the mean probability of the most probable language. The name is `und`, with
    score 0, for texts that are null or have no letter, and if nothing could be learnt.
    """
    docs = docs.drop("language")
    if network is None:
        return docs.withColumn("language", F.struct(F.lit(UNKNOWN).alias("name"), F.lit(0.0).alias("score")))
    sent = docs.sparkSession.sparkContext.broadcast(network)
    text = docs.columns.index("text")

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        network = sent.value
        names = np.array(network.languages, object)
        # The texts go back with the results, so large batches are returned in small ones.
        for batch in (whole.slice(i, ROWS) for whole in batches for i in range(0, whole.num_rows, ROWS)):
            found = text_probabilities(batch.column(text), network)
            best = found.argmax(axis=1)
            scores = np.clip(found[np.arange(len(best)), best], 0, 1)
            language = pa.StructArray.from_arrays([pa.array(names[best], pa.string()), pa.array(scores)], ["name", "score"])
            yield pa.RecordBatch.from_arrays([*batch.columns, language], [*batch.schema.names, "language"])

    schema = docs.select("*", F.struct(F.lit("").alias("name"), F.lit(0.0).alias("score")).alias("language")).schema
    lettered = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    unknown = F.struct(F.lit(UNKNOWN).alias("name"), F.lit(0.0).alias("score"))
    return docs.mapInArrow(predict, schema).withColumn("language", F.when(lettered, F.col("language")).otherwise(unknown))


def languages(docs: DataFrame, learn_from: Column) -> DataFrame:
    """(doc_id, held_out, lang_pred, score) for each row of `docs` (doc_id, text, lang).

    The network learns from the rows for which `learn_from`, a condition on doc_id, holds;
    held_out tells the other rows. Rows that repeat an id, or lack one, are judged alike.
    """
    learnt = F.coalesce(learn_from, F.lit(False))
    found = identify(docs.select("doc_id", "text"), learn(docs.where(learnt)))
    return found.select("doc_id", (~learnt).alias("held_out"), F.col("language.name").alias("lang_pred"), "language.score")


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Languages of the stored documents, learnt from three quarters of their labels."""
    return languages(read(spark, tables, "documents"), F.crc32(F.col("doc_id").cast("string")) % 4 != 2)
