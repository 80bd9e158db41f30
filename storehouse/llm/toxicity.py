"""Toxicity scores from a small bidirectional recurrent network, trained in numpy.

Each word enters with two kinds of input learnt from labelled documents: how much
more often the word itself, and the letter sequences within it, occur in toxic
ones.  Letter sequences carry over to inflected and unseen words.  Gated recurrent
units read windows of 32 words in both directions, attention pools their states,
and a document scores as its most toxic window.  Windows overlap by a quarter and
cover the whole text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storehouse.llm import words

#: Labelled documents of each class that the model is fitted on, at most.
SAMPLE_PER_CLASS = 2_000
WINDOW, STRIDE = 32, 24
HIDDEN = 8
INPUTS = 4
BUCKET_BITS = 18
GRAMS = (3, 4, 5)
#: Labelled documents whose evidence a bucket needs to count half.
PRIOR_DOCUMENTS = 1.5
#: Share of training windows without the evidence of whole words.
LETTERS_ONLY = 0.4


def _buckets(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)


def distinct_words(piece: words.Piece) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Buckets of a piece's distinct words, and of their letter sequences with the word
    of each; last the distinct word of every word in the piece."""
    hashes, first, back = np.unique(piece.hashes, return_index=True, return_inverse=True)
    lengths = piece.lengths[first]
    ends = np.cumsum(lengths)
    owner = np.repeat(np.arange(len(hashes)), lengths)
    place = np.arange(len(owner)) - np.repeat(ends - lengths, lengths)
    letters = words.FOLDED[piece.text[np.repeat(piece.starts[first], lengths) + place]]
    grams, owners = [], []
    for size in GRAMS:
        if len(letters) < size:
            continue
        runs = sum(letters[k:len(letters) - size + 1 + k] * p for k, p in enumerate(words.powers(size)))
        # A sequence at the start of a word differs from the same one further on.
        runs = runs + (place[:len(runs)] == 0).astype(np.uint64)
        whole = place[:len(runs)] + size <= lengths[owner[:len(runs)]]
        grams.append(_buckets(words.mixed(runs[whole])))
        owners.append(owner[:len(runs)][whole])
    if not grams:
        return _buckets(hashes), np.empty(0, np.int64), np.empty(0, np.int64), back
    return _buckets(hashes), np.concatenate(grams), np.concatenate(owners), back


def _of_text(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    return distinct_words(next(words.pieces(pa.array([text], pa.binary()), words.ALPHANUMERIC)))


def _inputs(word_evidence: np.ndarray, gram_evidence: np.ndarray, owners: np.ndarray) -> np.ndarray:
    """Inputs of each distinct word: its own evidence, the strongest and the mean of its letters'."""
    count = len(word_evidence)
    strongest, total = np.zeros(count, np.float32), np.zeros(count)
    np.maximum.at(strongest, owners, gram_evidence)
    total = np.bincount(owners, gram_evidence, count) / np.maximum(np.bincount(owners, minlength=count), 1)
    return np.stack([word_evidence, np.maximum(word_evidence, 0) ** 2 / 4, strongest, total],
                    axis=1).astype(np.float32)


def _windows(count: int) -> np.ndarray:
    """First words of the windows that cover ``count`` words."""
    return np.append(np.arange(0, count - WINDOW, STRIDE), max(count - WINDOW, 0))


def _places(first: np.ndarray, ends: np.ndarray, nothing: int) -> np.ndarray:
    """The word at each step of each window; ``nothing`` past the end of a text."""
    at = first[:, None] + np.arange(WINDOW)
    return np.where(at < ends[:, None], at, nothing)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def _start(random: np.random.Generator) -> dict[str, np.ndarray]:
    def matrix(*shape):
        return random.normal(0, 1 / np.sqrt(shape[0]), shape).astype(np.float32)

    zeros = np.zeros
    return {"in_f": matrix(INPUTS, 3 * HIDDEN), "in_b": matrix(INPUTS, 3 * HIDDEN),
            "bias_f": zeros(3 * HIDDEN, np.float32), "bias_b": zeros(3 * HIDDEN, np.float32),
            "state_f": matrix(HIDDEN, 3 * HIDDEN), "state_b": matrix(HIDDEN, 3 * HIDDEN),
            "attend": matrix(2 * HIDDEN, 1)[:, 0], "out": matrix(2 * HIDDEN, 1)[:, 0],
            "out_bias": zeros(1, np.float32)}


def _read(gates_in, present, state_weights, steps, keep=None):
    """Run one direction; ``gates_in(t)`` gives the input part of the gates at a step."""
    state = np.zeros((present.shape[0], HIDDEN), np.float32)
    states = np.zeros((WINDOW, present.shape[0], HIDDEN), np.float32)
    for t in steps:
        a, u = gates_in(t), state @ state_weights
        gate = _sigmoid(a[:, :2 * HIDDEN] + u[:, :2 * HIDDEN])
        hold, reset = gate[:, :HIDDEN], gate[:, HIDDEN:]
        new = np.tanh(a[:, 2 * HIDDEN:] + reset * u[:, 2 * HIDDEN:])
        before = state
        state = new + hold * (state - new)
        if not present[:, t].all():
            state = np.where(present[:, t, None], state, before)
        states[t] = state
        if keep is not None:
            keep[t] = (before, hold, reset, new, u[:, 2 * HIDDEN:])
    return states


def _pool(p, states, present):
    scores = np.where(present.T, states @ p["attend"], -np.inf)
    weights = np.exp(scores - scores.max(axis=0))
    weights /= weights.sum(axis=0)
    pooled = (weights[:, :, None] * states).sum(axis=0)
    return weights, pooled, pooled @ p["out"] + p["out_bias"][0]


def window_logits(p: dict, inputs: np.ndarray, places: np.ndarray) -> np.ndarray:
    """The network's output for windows of words; ``places`` index ``inputs``, whose last row is padding."""
    present = places < len(inputs) - 1
    states = []
    for way, steps in (("f", range(WINDOW)), ("b", range(WINDOW - 1, -1, -1))):
        gates = inputs @ p[f"in_{way}"] + p[f"bias_{way}"]
        states.append(_read(lambda t, g=gates: g[places[:, t]], present, p[f"state_{way}"], steps))
    return _pool(p, np.concatenate(states, axis=2), present)[2]


def _gradients(p: dict, x: np.ndarray, present: np.ndarray, labels: np.ndarray) -> dict:
    """Gradients of the mean cross-entropy over windows ``x`` (windows, steps, inputs)."""
    kept, parts = {"f": {}, "b": {}}, []
    order = {"f": range(WINDOW), "b": range(WINDOW - 1, -1, -1)}
    for way, steps in order.items():
        gates = x @ p[f"in_{way}"] + p[f"bias_{way}"]
        parts.append(_read(lambda t, g=gates: g[:, t], present, p[f"state_{way}"], steps, kept[way]))
    states = np.concatenate(parts, axis=2)
    weights, pooled, logits = _pool(p, states, present)
    d_logit = (_sigmoid(logits) - labels) / len(labels)
    grads = {"out": d_logit @ pooled, "out_bias": np.array([d_logit.sum()])}
    d_pooled = d_logit[:, None] * p["out"]
    d_weight = (states * d_pooled).sum(axis=2)
    d_score = weights * (d_weight - (weights * d_weight).sum(axis=0))
    grads["attend"] = np.einsum("tb,tbh->h", d_score, states)
    d_states = weights[:, :, None] * d_pooled + d_score[:, :, None] * p["attend"]
    for way, own in (("f", d_states[:, :, :HIDDEN]), ("b", d_states[:, :, HIDDEN:])):
        d_in, d_bias, d_state = (np.zeros_like(p[f"{k}_{way}"]) for k in ("in", "bias", "state"))
        flow = np.zeros_like(own[0])
        for t in reversed(order[way]):
            before, hold, reset, new, u_new = kept[way][t]
            here = present[:, t, None]
            total = flow + own[t]
            live = total * here
            d_new = live * (1 - hold) * (1 - new * new)
            d_hold = live * (before - new) * hold * (1 - hold)
            d_reset = d_new * u_new * reset * (1 - reset)
            d_a = np.concatenate([d_hold, d_reset, d_new], axis=1)
            d_u = np.concatenate([d_hold, d_reset, d_new * reset], axis=1)
            d_in += x[:, t].T @ d_a
            d_bias += d_a.sum(axis=0)
            d_state += before.T @ d_u
            flow = d_u @ p[f"state_{way}"].T + live * hold + total * ~here
        grads |= {f"in_{way}": d_in, f"bias_{way}": d_bias, f"state_{way}": d_state}
    return grads


@dataclass
class Model:
    weights: dict[str, np.ndarray]
    word_evidence: np.ndarray
    gram_evidence: np.ndarray
    cut: float  #: network output at which a document counts as toxic

    def score(self, column: pa.Array) -> np.ndarray:
        """The score of each text in a binary column; 0 without words."""
        scores = np.zeros(len(column))
        for piece in words.pieces(column, words.ALPHANUMERIC):
            if not len(piece.hashes):
                continue
            buckets, grams, owners, back = distinct_words(piece)
            inputs = _inputs(self.word_evidence[buckets], self.gram_evidence[grams], owners)
            inputs = np.append(inputs, np.zeros((1, INPUTS), np.float32), axis=0)
            counts = np.diff(piece.word_bounds)
            rows = np.flatnonzero(counts)
            firsts = [_windows(n) for n in counts[rows]]
            of_row = np.repeat(rows, [len(f) for f in firsts])
            places = _places(np.concatenate(firsts) + piece.word_bounds[of_row],
                             piece.word_bounds[of_row + 1], len(back))
            logits = window_logits(self.weights, inputs, np.append(back, len(inputs) - 1)[places])
            best = np.full(len(counts), -np.inf)
            np.maximum.at(best, of_row, logits)
            scores[piece.first + rows] = _sigmoid(best[rows] - self.cut)
        return scores


def _evidence(toxic: np.ndarray, clean: np.ndarray, share: float) -> np.ndarray:
    """Log odds of buckets from the toxic and clean documents that have them."""
    return (np.log((toxic + PRIOR_DOCUMENTS * share) / (clean + PRIOR_DOCUMENTS * (1 - share)))
            - np.log(share / (1 - share))).astype(np.float32)


def train(texts: list[bytes], labels: list[int], steps: int = 300, batch: int = 384, seed: int = 5) -> Model:
    """Fit evidence and network to labelled texts.

    A document's own label is taken out of the evidence for its words, so the network
    learns how far to trust words it has not seen labelled.  Which window makes a
    document toxic is not labelled; the window with most evidence stands for it first,
    later the one the network rates highest.  Without both classes every text scores
    below 0.5.
    """
    random = np.random.default_rng(seed)
    size = 1 << BUCKET_BITS
    weights = _start(random)
    toxic = np.array(labels, bool)
    if toxic.all() or not toxic.any():
        return Model(weights, np.zeros(size, np.float32), np.zeros(size, np.float32), np.inf)
    share = float(toxic.mean())
    seen = np.zeros((2, 2, size), np.int32)
    for row, found in enumerate(map(_of_text, texts)):
        for kind in (0, 1):
            seen[kind, int(toxic[row]), np.unique(found[kind])] += 1
    x_parts, present_parts, owner_parts = [], [], []
    # Texts are read twice: the letter sequences of all of them would fill the memory.
    for row, (buckets, grams, owners, back) in enumerate(map(_of_text, texts)):
        if not len(back):
            continue
        own = np.array([not toxic[row], toxic[row]], np.int32)
        evidence = [_evidence(seen[k, 1, b] - own[1], seen[k, 0, b] - own[0], share)
                    for k, b in ((0, buckets), (1, grams))]
        inputs = np.append(_inputs(*evidence, owners), np.zeros((1, INPUTS), np.float32), axis=0)
        places = _places(_windows(len(back)), np.full(1, len(back)), len(back))
        x_parts.append(inputs[np.append(back, len(inputs) - 1)[places]].astype(np.float16))
        present_parts.append(places < len(back))
        owner_parts.append(np.full(len(places), row))
    x, present, owner = map(np.concatenate, (x_parts, present_parts, owner_parts))
    rating = np.sort(x[:, :, 0].astype(np.float32) + x[:, :, 2], axis=1)[:, -3:].sum(axis=1)
    moments: dict[str, list] = {k: [0.0, 0.0] for k in weights}
    for step in range(steps):
        if step % (steps // 2) == 0:
            if step:
                rating = _rated(weights, x, present)
            order = np.lexsort((-rating, owner))
            top = order[np.unique(owner[order], return_index=True)[1]]
            bad, good = top[toxic[owner[top]]], top[~toxic[owner[top]]]
            other = np.flatnonzero(~toxic[owner])
        chosen = np.concatenate([random.choice(s, batch // n) for s, n in ((bad, 2), (good, 4), (other, 4))])
        inputs = x[chosen].astype(np.float32)
        # Some windows show letters only, as text with unseen words does.
        inputs[random.random(len(inputs)) < LETTERS_ONLY, :, :2] = 0
        grads = _gradients(weights, inputs, present[chosen], toxic[owner[chosen]])
        for k, g in grads.items():
            m = moments[k]
            m[0], m[1] = 0.9 * m[0] + 0.1 * g, 0.99 * m[1] + 0.01 * g * g
            rate = 0.02 * (1 - step / steps) * np.sqrt(1 - 0.99 ** (step + 1)) / (1 - 0.9 ** (step + 1))
            weights[k] = (weights[k] - rate * m[0] / (np.sqrt(m[1]) + 1e-8)).astype(np.float32)
    best = np.full(len(texts), -np.inf)
    np.maximum.at(best, owner, _rated(weights, x, present))
    return Model(weights, _evidence(seen[0, 1], seen[0, 0], share), _evidence(seen[1, 1], seen[1, 0], share),
                 _cut(best[toxic], best[~toxic]))


def _rated(weights, x, present, at_once: int = 8192) -> np.ndarray:
    out = []
    for i in range(0, len(x), at_once):
        part = x[i:i + at_once].reshape(-1, INPUTS).astype(np.float32)
        places = np.arange(len(part)).reshape(-1, WINDOW)
        out.append(window_logits(weights, np.append(part, np.zeros((1, INPUTS), np.float32), axis=0),
                                 np.where(present[i:i + at_once], places, len(part))))
    return np.concatenate(out)


def _cut(toxic: np.ndarray, clean: np.ndarray) -> float:
    """The output between two documents that errs least; a clean one marked toxic counts thrice."""
    values = np.concatenate([toxic, clean])
    values = np.sort(values[np.isfinite(values)])
    between = (values[1:] + values[:-1]) / 2
    errors = (np.searchsorted(np.sort(toxic), between) / len(toxic)
              + 3 * (1 - np.searchsorted(np.sort(clean), between) / len(clean)))
    least = np.flatnonzero(errors <= errors.min() + 1e-12)
    return float(between[least[len(least) // 2]])


def is_held_out(doc_id: Column) -> Column:
    """A fixed fifth of the documents, whose labels are never learnt."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def fitted(docs: DataFrame, labels: DataFrame) -> Model:
    """A model trained on labelled documents outside the held-out fifth.

    ``labels`` has ``doc_id, toxic``.  Of each class ``SAMPLE_PER_CLASS`` ids at most,
    chosen by a hash, are read; that bounds what the driver holds.
    """
    usable = labels.filter("doc_id IS NOT NULL AND toxic IN (0, 1)").filter(~is_held_out(F.col("doc_id")))
    usable = usable.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    chosen = None
    for label in (0, 1):
        part = usable.filter(F.col("toxic") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_PER_CLASS)
        chosen = part if chosen is None else chosen.union(part)
    rows = (docs.select("doc_id", F.col("text").cast("binary").alias("text"))
            .join(F.broadcast(chosen), "doc_id").filter("text IS NOT NULL").toPandas())
    rows = rows.sort_values(["doc_id", "text"], kind="stable")
    return train([bytes(t) for t in rows["text"]], rows["toxic"].tolist())


def toxicity(docs: DataFrame, model: Model, text_col: str = "text", score_col: str = "toxicity") -> DataFrame:
    """``docs`` with the score of every whole text, 0 to 1; a text without words scores 0."""

    @F.arrow_udf("double")
    def score(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            yield pa.array(model.score(column), pa.float64())

    return docs.withColumn(score_col, score(F.col(text_col).cast("binary")))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document: ``doc_id, held_out, score, predicted``."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    scored = toxicity(docs, fitted(docs, spark.read.parquet(f"{root}/labels.parquet").select("doc_id", "toxic")))
    return scored.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), F.col("toxicity").alias("score"),
                         (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))
