"""Score whole texts with a gated recurrent language model trained on the corpus itself.

The ``vocabulary`` most frequent training words, the end of a text and one stand-in for all rarer words
are the network's tokens. The output softmax is factored: first a class of tokens, then a token of
that class; classes hold about equal shares of the text. A rare word's probability is the stand-in's
times its share of the rare words, which is counted over the whole training corpus.

Every partition trains its own copy by truncated backpropagation on all of its training texts, many
texts side by side, with the hidden state carried from window to window. The copies are averaged
part by part in Spark. Scoring carries the state through each whole text, so a text's score is the
log-probability of all its words and its end.

Held-out texts take no part in counting or training. Null texts are empty and have an end only. Rows
with a null id are trained on; equal rows are scored one by one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rinklab.llm.hashing import texts_of, word_hashes
from rinklab.llm.texts import stored
from rinklab.session import read_table

VOCABULARY = 4_096
CLASSES = 64
HIDDEN = 16
STREAMS, STEPS = 256, 16
RATE = 0.05
PIECES = 32
END = np.uint64(0)


def start_weights(counts: np.ndarray, hidden: int = HIDDEN, classes: int = CLASSES) -> dict[str, np.ndarray]:
    """A network that gives every token its share of the text; ``counts`` descend."""
    n = len(counts)
    rng = np.random.default_rng(0)
    share = (np.cumsum(counts) - counts / 2) / counts.sum()
    of = np.unique((share * classes).astype(int), return_inverse=True)[1]
    first = np.searchsorted(of, np.arange(of[-1] + 2))
    mass = np.add.reduceat(counts, first[:-1])
    shape = {"x": (n, 3 * hidden), "u": (hidden, 3 * hidden), "wc": (hidden, len(mass)), "wo": (n, hidden)}
    weights = {k: rng.normal(0, 0.1, s).astype(np.float32) for k, s in shape.items()}
    weights["wc"] *= 0
    weights["wo"] *= 0
    weights["bc"] = np.log(mass / counts.sum()).astype(np.float32)
    weights["bo"] = np.log(counts / mass[of]).astype(np.float32)
    return weights | {"first": first, "of": of}


def _gates(w: dict, token: np.ndarray, h: np.ndarray) -> tuple[np.ndarray, ...]:
    """The states after ``token`` and what they are made of; ``h`` has one column for each text, which keeps numpy's loops long."""
    n = len(h)
    x, s = np.ascontiguousarray(w["x"][token].T), w["u"].T @ h
    zr = 1 / (1 + np.exp(-(x[: 2 * n] + s[: 2 * n])))
    z, r, own = zr[:n], zr[n:], s[2 * n :]
    new = np.tanh(x[2 * n :] + r * own)
    return new + z * (h - new), z, r, own, new


def _softmax(x: np.ndarray) -> np.ndarray:
    """Probabilities of each row, written over its logits."""
    x -= x.max(axis=1, keepdims=True)
    np.exp(x, out=x)
    x /= x.sum(axis=1, keepdims=True)
    return x


def _log_p(w: dict, h: np.ndarray, target: np.ndarray, slopes: dict | None = None) -> np.ndarray:
    """Log-probabilities of ``target`` after states ``h``; ``slopes`` collects the gradients of their sum."""
    # Tokens of one class lie together.
    order = np.argsort(w["of"][target], kind="stable")
    h, target = h[order], target[order]
    of, rows = w["of"][target], np.arange(len(h))
    p = h @ w["wc"]
    p += w["bc"]
    p = _softmax(p)
    found = np.log(p[rows, of])
    if slopes is not None:
        np.negative(p, out=p)
        p[rows, of] += 1
        back = p @ w["wc"].T
        slopes |= {"wc": h.T @ p, "bc": p.sum(axis=0), "wo": np.zeros_like(w["wo"]), "bo": np.zeros_like(w["bo"])}
    bounds = np.searchsorted(of, np.arange(len(w["first"])))
    for c in np.flatnonzero(np.diff(bounds)):
        a, b = w["first"][c], w["first"][c + 1]
        if b - a == 1:
            continue
        at = slice(bounds[c], bounds[c + 1])
        q = h[at] @ w["wo"][a:b].T
        q += w["bo"][a:b]
        q = _softmax(q)
        pick = (np.arange(len(q)), target[at] - a)
        found[at] += np.log(q[pick])
        if slopes is not None:
            np.negative(q, out=q)
            q[pick] += 1
            slopes["wo"][a:b] = q.T @ h[at]
            slopes["bo"][a:b] = q.sum(axis=0)
            back[at] += q @ w["wo"][a:b]
    out = np.empty_like(found)
    out[order] = found
    if slopes is not None:
        slopes["h"] = np.empty_like(back)
        slopes["h"][order] = back
    return out


def train_window(w: dict, memory: dict, tokens: np.ndarray, before: np.ndarray, h: np.ndarray, rate: float = RATE) -> np.ndarray:
    """One update from a window ``tokens (steps, streams)``; returns the state after it. ``before`` precedes each token."""
    steps, streams = tokens.shape
    n, h = h.shape[1], h.T
    trace, states = [], []
    for t in range(steps):
        # A new text starts from the empty state.
        h = h * (before[t] != w["end"])
        trace.append((h, *_gates(w, before[t], h)))
        h = trace[-1][1]
        states.append(h.T)
    slopes: dict = {}
    _log_p(w, np.concatenate(states), tokens.ravel(), slopes)
    from_output = np.ascontiguousarray(slopes.pop("h").reshape(steps, streams, n).transpose(0, 2, 1))
    dx, du, back = np.empty((steps, 3 * n, streams), np.float32), np.zeros_like(w["u"]), np.zeros((n, streams), np.float32)
    for t in reversed(range(steps)):
        last, _, z, r, own, new = trace[t]
        d = from_output[t] + back
        dnew = d * (1 - z) * (1 - new * new)
        dx[t, :n] = d * (last - new) * z * (1 - z)
        dx[t, n : 2 * n] = dnew * own * r * (1 - r)
        dx[t, 2 * n :] = dnew
        ds = dx[t].copy()
        ds[2 * n :] *= r
        du += last @ ds.T
        back = (d * z + w["u"] @ ds) * (before[t] != w["end"])
    order = np.argsort(before.ravel(), kind="stable")
    used, first = np.unique(before.ravel()[order], return_index=True)
    slopes["u"] = du
    for name, slope in slopes.items():
        slope = slope / tokens.size
        memory[name] += slope * slope
        w[name] += rate * slope / np.sqrt(memory[name] + 1e-10)
    slope = np.add.reduceat(dx.transpose(0, 2, 1).reshape(-1, 3 * n)[order], first, axis=0) / tokens.size
    memory["x"][used] += slope * slope
    w["x"][used] += rate * slope / np.sqrt(memory["x"][used] + 1e-10)
    return h.T


def score_texts(w: dict, tokens: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Natural log-probability of each text; ``tokens`` holds the texts one after the other, ends included."""
    order = np.argsort(-counts, kind="stable")
    start, length = (np.cumsum(counts) - counts)[order], counts[order]
    out, h, before = np.zeros(len(counts)), np.zeros((w["u"].shape[0], len(counts)), np.float32), np.full(len(counts), w["end"])
    t = 0
    while len(counts) and t < length[0]:
        states, targets, owners, size = [], [], [], 0
        while t < length[0] and size < 16_384:
            n = np.searchsorted(-length, -t, "left")
            h = _gates(w, before[:n], h[:, :n])[0]
            before = tokens[start[:n] + t]
            states.append(h.T)
            targets.append(before)
            owners.append(order[:n])
            size += n
            t += 1
        out += np.bincount(np.concatenate(owners), _log_p(w, np.concatenate(states), np.concatenate(targets)), len(out))
    return out


def _tokens(batch: pa.RecordBatch, known: np.ndarray, ids: np.ndarray, rare: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words with an end after each text: their hashes, their token numbers, and the tokens in each text."""
    words, counts = word_hashes(texts_of(batch.column("text")), lower=True)
    words = np.insert(np.where(words == END, np.uint64(1), words), np.cumsum(counts), END)
    at = np.minimum(np.searchsorted(known, words), len(known) - 1)
    return words, np.where(known[at] == words, ids[at], rare), counts + 1


def word_counts(texts: DataFrame) -> DataFrame:
    """``(word, n)``: how often each word, as a hash, and the end of a text occur."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, lengths = word_hashes(texts_of(batch.column("text")), lower=True)
            words, n = np.unique(np.where(words == END, np.uint64(1), words), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(np.append(words, END).view(np.int64)), pa.array(np.append(n, len(lengths)))], ["word", "n"])

    return texts.select("text").mapInArrow(count, "word bigint, n bigint").groupBy("word").agg(F.sum("n").alias("n")).where("n > 0")


def train(texts: DataFrame, weights: dict, known: np.ndarray, ids: np.ndarray, rare: int) -> dict:
    """Train a copy on each partition and average them; ``weights`` come back unchanged if there are no texts."""
    names = ["x", "u", "wc", "bc", "wo", "bo"]

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        w = {k: v.copy() if isinstance(v, np.ndarray) else v for k, v in weights.items()}
        memory = {k: np.full_like(w[k], 1e-8) for k in names}
        seen = 0
        for batch in batches:
            _, tokens, _ = _tokens(batch, known, ids, rare)
            seen += len(tokens)
            # The batch's texts are laid out in streams of equal length, filled up with ends.
            streams = max(1, min(STREAMS, len(tokens) // STEPS))
            length = -(-len(tokens) // streams)
            lanes = np.append(tokens, np.full(streams * length - len(tokens), w["end"])).reshape(streams, length).T
            before = np.vstack([np.full((1, streams), w["end"]), lanes[:-1]])
            h = np.zeros((streams, w["u"].shape[0]), np.float32)
            for t in range(0, length, STEPS):
                h = train_window(w, memory, lanes[t : t + STEPS], before[t : t + STEPS], h)
        if seen:
            parts = np.array_split(np.concatenate([w[k].ravel() for k in names]), PIECES)
            yield pa.RecordBatch.from_arrays([pa.array(range(PIECES), pa.int32()), pa.array([seen] * PIECES), pa.array([p.tobytes() for p in parts])], ["piece", "seen", "part"])

    def average(frame: pd.DataFrame) -> pd.DataFrame:
        total = sum(np.frombuffer(p, np.float32) * float(n) for p, n in zip(frame["part"], frame["seen"]))
        return pd.DataFrame({"piece": frame["piece"].iloc[:1], "part": [(total / frame["seen"].sum()).astype(np.float32).tobytes()]})

    copies = texts.select("text").mapInArrow(fit, "piece int, seen bigint, part binary")
    parts = {r.piece: r.part for r in copies.groupBy("piece").applyInPandas(average, "piece int, part binary").collect()}
    if not parts:
        return weights
    flat, at, out = np.frombuffer(b"".join(parts[i] for i in range(PIECES)), np.float32), 0, dict(weights)
    for k in names:
        out[k] = flat[at : at + weights[k].size].reshape(weights[k].shape).copy()
        at += weights[k].size
    return out


def score(docs: DataFrame, held_out: Column, vocabulary: int = VOCABULARY) -> DataFrame:
    """Scores of every row of ``docs`` under the network and under plain word frequencies, as base-10 logarithms."""
    rows = docs.select("doc_id", "text", F.coalesce(held_out, F.lit(False)).alias("held_out"), F.xxhash64(F.col("doc_id").isNull(), "doc_id", "text").alias("row_key"))
    counted = stored(word_counts(rows.where("not held_out")), "word-counts")
    n_all, v_all = counted.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("n")).first()
    top = counted.where("word != 0").orderBy(F.desc("n"), "word").limit(vocabulary).collect()
    n_end = (counted.where("word = 0").agg(F.sum("n")).first()[0] or 0)
    n_rare, v_rare = n_all - n_end - sum(r.n for r in top), v_all - len(top) - (n_end > 0)
    # Token numbers follow the counts, which the classes need.
    tokens = sorted([(r.n, r.word) for r in top] + [(n_end, 0), (n_rare, None)], key=lambda x: (-x[0], x[1] is None, x[1] or 0))
    rare = next(i for i, x in enumerate(tokens) if x[1] is None)
    known = np.array([0 if w is None else w for _, w in tokens], dtype=np.int64).view(np.uint64)
    numbers = np.delete(np.arange(len(tokens)), rare)
    by_hash = numbers[np.argsort(known[numbers])]
    known, counts = known[by_hash], np.array([max(n, 0.5) for n, _ in tokens])
    weights = start_weights(counts) | {"end": next(i for i, x in enumerate(tokens) if x[1] == 0)}
    weights = train(rows.where("not held_out"), weights, known, by_hash, rare)
    log_counts = np.log10(np.array([n for n, _ in tokens]) + 1.0)
    is_known = np.array([n > 0 for n, _ in tokens])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, numbers, lengths = _tokens(batch, known, by_hash, rare)
            owner = np.repeat(np.arange(len(lengths)), lengths)
            usual = numbers != rare
            base = np.bincount(owner[usual], log_counts[numbers[usual]], len(lengths))
            seen = np.bincount(owner[usual], is_known[numbers[usual]], len(lengths)).astype(np.int64)
            others = pa.ListArray.from_arrays(
                np.concatenate([[0], np.cumsum(np.bincount(owner[~usual], minlength=len(lengths)))]).astype(np.int32), words[~usual].view(np.int64)
            )
            yield pa.RecordBatch.from_arrays(
                [*[batch.column(c) for c in ("doc_id", "held_out", "row_key")], pa.array(lengths), pa.array(seen), pa.array(base),
                 pa.array(score_texts(weights, numbers, lengths) / np.log(10)), others],
                ["doc_id", "held_out", "row_key", "n_tokens", "n_usual", "base", "network", "rare_words"],
            )

    kind = rows.schema["doc_id"].dataType.simpleString()
    scored = stored(rows.mapInArrow(
        read, f"doc_id {kind}, held_out boolean, row_key bigint, n_tokens bigint, n_usual bigint, base double, network double, rare_words array<bigint>"
    ), "text-scores")
    # Rare words are looked up in the full counts; equal rows are looked up once.
    pairs = scored.dropDuplicates(["row_key"]).select("row_key", F.explode("rare_words").alias("word"))
    found = pairs.join(counted, "word").groupBy("row_key").agg(F.sum(F.log10(F.col("n") + 1)).alias("rare_base"), F.count(F.lit(1)).alias("n_found"))
    out = scored.withColumn("n_rare", F.size("rare_words")).drop("rare_words").join(found, "row_key", "left").na.fill(0, ["rare_base", "n_found"])
    return out.select(
        "doc_id", "held_out", "n_tokens", (F.col("n_usual") + F.col("n_found")).alias("n_known"), F.lit(n_all).cast("bigint").alias("train_tokens"),
        (F.col("base") + F.col("rare_base") - F.col("n_tokens") * float(np.log10(n_all + v_all + 1))).alias("base_score"),
        (F.col("network") + F.col("rare_base") - F.col("n_rare") * float(np.log10(n_rare + v_rare + 1))).alias("score"),
    )


def text_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely every document is under a model of the corpus; a seventh of the documents is held out by id."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    return score(read_table(spark, folder, "documents"), held_out)
