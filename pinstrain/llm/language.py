"""Language identification with a bidirectional gated recurrent network over bytes.

The network is trained with numpy by backpropagation through time on a
bounded sample of labelled passages. It reads every text in windows of
WINDOW bytes, gives each byte position a probability for each language, and
a document's probabilities are the mean over all its positions.

Empty cases: a text that is null or has no letter gets the language `und`
with score 1.0; so does every text if no labelled passage exists. Documents
keep their order; repeated rows get equal answers, and columns that the
operator does not know are left alone by `identify_language`.
"""

from __future__ import annotations

from collections import Counter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pinstrain.llm.byte_text import pieces
from pinstrain.sources.tables import read_table

UNKNOWN = "und"
WINDOW = 64
EMBED = 8
HIDDEN = 8
LANES = 4096
TRAIN_PASSAGES = 2000
#: Passages for each language, where it has so many texts, however many languages there are.
LEAST_PASSAGES = 100
PASSAGE_CHARS = 256
STEPS = 250


class Network(NamedTuple):
    """Weights; where the first axis is 2, it holds the two reading directions."""

    embed: np.ndarray  # (256, EMBED): a vector for every byte
    enter: np.ndarray  # (2, 3 * HIDDEN, EMBED): input of the update gate, reset gate and candidate
    enter_bias: np.ndarray  # (2, 3 * HIDDEN, 1)
    recur: np.ndarray  # (2, 3 * HIDDEN, HIDDEN): the same from the last state
    out: np.ndarray  # (languages, 2 * HIDDEN)
    out_bias: np.ndarray  # (languages, 1)


def _read(net: Network, steps: np.ndarray, tape: list | None = None) -> np.ndarray:
    """States (2, time, HIDDEN, lanes) after each step; `steps` is (time, lanes) of bytes.

    A `tape` gets what backpropagation needs of every step.
    """
    time, lanes = steps.shape
    states = np.empty((2, time, HIDDEN, lanes), dtype=np.float32)
    for way in (0, 1):
        state = np.zeros((HIDDEN, lanes), dtype=np.float32)
        for t in range(time) if way == 0 else range(time - 1, -1, -1):
            given = net.enter[way] @ net.embed.take(steps[t], axis=0, mode="clip").T
            given += net.enter_bias[way]
            own = net.recur[way] @ state
            gates = given[: 2 * HIDDEN]
            gates += own[: 2 * HIDDEN]
            gates *= 0.5
            np.tanh(gates, out=gates)
            gates += 1
            gates *= 0.5
            update, reset, inner = gates[:HIDDEN], gates[HIDDEN:], own[2 * HIDDEN :]
            new = given[2 * HIDDEN :]
            new += reset * inner
            np.tanh(new, out=new)
            if tape is not None:
                tape.append((way, t, state, update, reset, inner, new))
            state = np.subtract(state, new, out=states[way, t])
            state *= update
            state += new
    return states


def _label(net: Network, states: np.ndarray) -> np.ndarray:
    """Probabilities (time, languages, lanes) of every position."""
    chance = net.out[:, :HIDDEN] @ states[0]
    chance += net.out[:, HIDDEN:] @ states[1]
    chance += net.out_bias
    np.minimum(chance, 60, out=chance)
    np.exp(chance, out=chance)
    chance /= chance.sum(axis=1, keepdims=True)
    return chance


def loss_and_slopes(net: Network, steps: np.ndarray, target: np.ndarray) -> tuple[float, list[np.ndarray]]:
    """Mean cross-entropy over all positions and its gradient by each weight, through time."""
    tape: list = []
    states = _read(net, steps, tape)
    error = _label(net, states)
    (time, lanes), lane = steps.shape, np.arange(steps.shape[1])
    loss = float(-np.log(error[:, target, lane] + 1e-9).mean())
    error[:, target, lane] -= 1
    error /= time * lanes
    slopes = [np.zeros_like(w) for w in net]
    embed, enter, enter_bias, recur, out, out_bias = slopes
    for way in (0, 1):
        out[:, way * HIDDEN : (way + 1) * HIDDEN] = np.einsum("tcl,thl->ch", error, states[way], optimize=True)
    out_bias[:, 0] = error.sum(axis=(0, 2))
    by_byte = np.zeros((time, lanes, net.embed.shape[1]), dtype=np.float32)
    carried = np.zeros((2, HIDDEN, lanes), dtype=np.float32)
    for way, t, before, update, reset, inner, new in reversed(tape):
        up = carried[way] + net.out[:, way * HIDDEN : (way + 1) * HIDDEN].T @ error[t]
        to_new = up * (1 - update) * (1 - new * new)
        to_gates = (up * (before - new) * update * (1 - update), to_new * inner * reset * (1 - reset))
        to_enter = np.concatenate((*to_gates, to_new))
        to_recur = np.concatenate((*to_gates, to_new * reset))
        enter[way] += to_enter @ net.embed[steps[t]]
        enter_bias[way, :, 0] += to_enter.sum(axis=1)
        recur[way] += to_recur @ before.T
        by_byte[t] += to_enter.T @ net.enter[way]
        carried[way] = up * update + net.recur[way].T @ to_recur
    for k in range(embed.shape[1]):
        embed[:, k] = np.bincount(steps.ravel(), weights=by_byte[:, :, k].ravel(), minlength=256)
    return loss, slopes


def new_network(languages: int, seed: int = 7) -> Network:
    """A network with random weights for the given number of languages."""
    rng = np.random.default_rng(seed)
    draw = lambda scale, *shape: rng.normal(0, scale, shape).astype(np.float32)
    return Network(
        draw(0.5, 256, EMBED), draw(0.4, 2, 3 * HIDDEN, EMBED), np.zeros((2, 3 * HIDDEN, 1), np.float32),
        draw(0.3, 2, 3 * HIDDEN, HIDDEN), draw(0.3, languages, 2 * HIDDEN), np.zeros((languages, 1), np.float32),
    )


def train_network(windows: np.ndarray, target: np.ndarray, languages: int, steps: int = STEPS, seed: int = 7) -> Network:
    """Fits a network to windows of bytes (count, WINDOW) by Adam on random batches."""
    rng, net = np.random.default_rng(seed), new_network(languages, seed)
    first, second = ([np.zeros_like(w) for w in net] for _ in range(2))
    for step in range(1, steps + 1):
        pick = rng.integers(0, len(windows), 256)
        _, slopes = loss_and_slopes(net, np.ascontiguousarray(windows[pick].T), target[pick])
        rate = 0.03 * min(1.0, 2 * (1 - step / (steps + 1)))
        for weight, slope, mean, square in zip(net, slopes, first, second, strict=True):
            mean += 0.1 * (slope - mean)
            square += 0.01 * (slope * slope - square)
            weight -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return net


def document_chances(net: Network, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Mean probability of each language over all positions of each document: (documents, languages)."""
    length = np.diff(offsets)
    windows = -(-length // WINDOW)
    document = np.repeat(np.arange(len(length)), windows)
    place = np.arange(int(windows.sum())) - np.repeat(np.cumsum(windows) - windows, windows)
    start = offsets[document] + place * WINDOW
    filled = np.minimum(offsets[document + 1] - start, WINDOW)
    total = np.zeros((len(length), len(net.out)))
    padded = np.concatenate((data, np.zeros(WINDOW, np.uint8)))
    strips = np.lib.stride_tricks.sliding_window_view(padded, WINDOW)
    for at in range(0, len(start), LANES):
        part = slice(at, at + LANES)
        inside = np.arange(WINDOW)[:, None] < filled[part]
        steps = np.where(inside, strips[start[part]].T, 0).astype(np.uint8)
        chance = _label(net, _read(net, steps))
        chance *= inside[:, None]
        for k, sums in enumerate(chance.sum(axis=0)):
            total[:, k] += np.bincount(document[part], weights=sums, minlength=len(length))
    return total / np.maximum(length, 1)[:, None]


def sample_passages(labelled: DataFrame, passages: int = TRAIN_PASSAGES) -> tuple[np.ndarray, np.ndarray, list[str]]:
    """Training windows from labelled texts, chosen by a hash of the text.

    Every language has the same quota: an equal part of `passages`, but at least
    LEAST_PASSAGES. A language with fewer texts gives them all, so a rare one is learnt
    however large the others are. From each text comes one passage of PASSAGE_CHARS
    characters at a place that the hash picks, so the sample grows with the number of
    languages only. Copies of a text count once, so they cannot crowd out others.
    """
    mark = F.pmod(F.xxhash64("text"), F.lit(1 << 40))
    marked = labelled.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")).select("lang", "text", mark.alias("mark"))
    texts = {r.lang: r.texts for r in marked.groupBy("lang").agg(F.approx_count_distinct("mark").alias("texts")).collect()}
    quota = max(passages // max(len(texts), 1), LEAST_PASSAGES)
    # Half as many again, since the hash and the count of texts are only about even.
    limits = [F.lit(x) for lang, n in texts.items() for x in (lang, int(min(1.5 * quota / n, 1) * (1 << 40)))]
    room = F.greatest(F.length("text") - PASSAGE_CHARS, F.lit(0)) + 1
    passage = F.expr("text").substr((F.pmod("mark", room) + 1).cast("int"), F.lit(PASSAGE_CHARS))
    chosen = marked.where(F.col("mark") < F.element_at(F.create_map(*limits), F.col("lang"))) if texts else marked.limit(0)
    once = chosen.groupBy("mark").agg(F.min(F.struct("lang", passage.alias("passage"))).alias("r")).select("mark", "r.*")
    rows, taken = [], Counter()
    for r in sorted(once.collect()):
        taken[r.lang] += 1
        if taken[r.lang] <= quota:
            rows.append(r)
    languages = sorted({r.lang for r in rows})
    windows, target = [], []
    for r in rows:
        data = np.frombuffer(r.passage.encode(), np.uint8)
        for at in range(0, max(len(data) - WINDOW // 2, 1), WINDOW):
            strip = data[at : at + WINDOW]
            windows.append(np.pad(strip, (0, WINDOW - len(strip))))
            target.append(languages.index(r.lang))
    return np.array(windows, dtype=np.uint8).reshape(-1, WINDOW), np.array(target, dtype=np.int64), languages


def identify_language(docs: DataFrame, labelled: DataFrame, passages: int = TRAIN_PASSAGES) -> DataFrame:
    """Adds `lang_pred` and `score` (the mean probability of that language) to every row of `docs`.

    `labelled` has the columns text and lang; only a bounded sample of it is
    used. Nothing but the text takes part in a prediction.
    """
    windows, target, languages = sample_passages(labelled, passages)
    net = train_network(windows, target, len(languages)) if languages else None
    shared = docs.sparkSession.sparkContext.broadcast((net, languages))
    schema = docs.drop("lang_pred", "score").select("*", F.lit("").alias("lang_pred"), F.lit(0.0).alias("score")).schema

    def predict(batches):
        net, languages = shared.value
        for rows, data, offsets in pieces(batches):
            lettered = pc.fill_null(pc.match_substring_regex(rows.column("text"), r"\p{L}"), False).to_numpy(zero_copy_only=False)
            if languages:
                chance = document_chances(net, data, offsets)
                names = np.where(lettered, np.array(languages, dtype=object)[chance.argmax(axis=1)], UNKNOWN)
                score = np.where(lettered, np.clip(chance.max(axis=1), 0, 1), 1.0)
            else:
                names, score = np.full(len(lettered), UNKNOWN, dtype=object), np.ones(len(lettered))
            columns = [*rows.columns, pa.array(names, pa.string()), pa.array(score, pa.float64())]
            yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return docs.drop("lang_pred", "score").mapInArrow(predict, schema)


def held_out_fold(doc_id: Column | str) -> Column:
    """True for the quarter of documents whose labels are kept for measuring."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The predicted language of every document, learnt from the documents outside the held-out fold."""
    docs = read_table(spark, tables_dir, "documents")
    labelled = docs.where(~held_out_fold("doc_id")).select("text", "lang")
    return identify_language(docs.select("doc_id", held_out_fold("doc_id").alias("held_out"), "text"), labelled).drop("text")
