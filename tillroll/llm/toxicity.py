"""Toxicity scores from a small recurrent network that is trained on labelled documents.

Each word enters as itself and as its beginnings of up to CHARS characters, so that inflected and
compounded forms of a known stem are recognised. A bidirectional gated recurrent network reads
windows of WINDOW words, attention pools its states, and a document is as toxic as its worst
window. Labels are for whole documents, so training, too, looks at each one's worst window.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from tillroll.llm.words import Words, slices

#: Documents of each label that the network is fitted on at most: toxic ones, others.
TOXIC_SAMPLE, CLEAN_SAMPLE = 1500, 2500
#: Longest text, in characters, that the network is fitted on; all texts are scored.
LONGEST_SAMPLE = 200_000
#: Words in a window, and from one window's start to the next one's.
WINDOW, STRIDE = 32, 16
#: Longest beginning of a word that is an input, in bytes, and inputs that the network knows.
CHARS, INPUTS = 8, 2048
#: How far from chance, in standard deviations, an input's share of toxic documents must be.
DEVIATIONS = 2
#: Numbers for each input and states of the network in each direction.
WIDTH, STATES = 8, 8
EPOCHS, BATCH, RATE = 12, 64, 0.01
#: Windows that are scored together.
SCORED = 2048


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


def inputs(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each text the number of its first word, and at the end that of all; the form of each
    word; and for each form the hashes of its inputs. Works on a slice of the texts at a time."""
    firsts, forms, all_grams, words_before, forms_before = [np.zeros(1, np.int64)], [], [], 0, 0
    for part in slices(pa.RecordBatch.from_arrays([texts], ["text"]), "text"):
        words = Words(part.column("text"), lower=True)
        _, one, form = np.unique(words.hash, return_index=True, return_inverse=True)
        start, end = words.start[one], words.end[one]
        # A final comma or stop is not part of the word.
        end = np.where((end - start > 1) & np.isin(words.data[end - 1], (44, 46)), end - 1, end)
        grams = [words.hashes(start, end)]
        grams += [words.hashes(start, np.minimum(start + n, end), 2) for n in range(3, CHARS + 1)]
        firsts.append(words.first[1:] + words_before)
        forms.append(form + forms_before)
        all_grams.append(np.stack(grams, 1))
        words_before, forms_before = words_before + len(form), forms_before + len(one)
    return np.concatenate(firsts), np.concatenate(forms), np.concatenate(all_grams)


def windows(first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first word of each window and the row it belongs to; a row without words has one."""
    counts = np.diff(first)
    many = np.maximum(1, -(-(counts - WINDOW) // STRIDE) + 1)
    row = np.repeat(np.arange(len(counts)), many)
    return first[row] + STRIDE * (np.arange(len(row)) - np.repeat(np.cumsum(many) - many, many)), row


def words_at(at: np.ndarray, end: np.ndarray, form: np.ndarray, empty: int) -> np.ndarray:
    """The forms of the words in each window; beyond the row's end, windows hold empty words."""
    place = at + np.arange(WINDOW)[:, None]
    inside = place < end
    return np.where(inside, form[np.where(inside, place, 0)] if len(form) else empty, empty)


def worst_windows(first: np.ndarray, form: np.ndarray, empty: int, score) -> tuple[np.ndarray, np.ndarray]:
    """Each row's highest score of a window, and where that window begins."""
    at, row = windows(first)
    found = [np.zeros(0)]
    for i in range(0, len(at), SCORED):
        part = slice(i, i + SCORED)
        found.append(score(words_at(at[part], first[row[part] + 1], form, empty)))
    found = np.concatenate(found)
    best = np.lexsort((-found, row))[np.searchsorted(row, np.arange(len(first) - 1))]
    return found[best], at[best]


class Network:
    """known: sorted hashes of the inputs that have numbers of their own; weights: all arrays."""

    def __init__(self, known: np.ndarray, weights: dict[str, np.ndarray]):
        self.known, self.weights = known, weights

    def numbers(self, grams: np.ndarray) -> np.ndarray:
        """The place of each input in the weights; inputs that are not known have the last, all zeros."""
        if not len(self.known):
            return np.zeros(grams.shape, np.int64)
        at = np.minimum(np.searchsorted(self.known, grams), len(self.known) - 1)
        return np.where(self.known[at] == grams, at, len(self.known))

    def forward(self, x: np.ndarray) -> tuple[np.ndarray, tuple]:
        """x: (word, window, number). Returns the logits and what `backward` needs."""
        w, steps, states = self.weights, [], []
        for way in ("ahead", "back"):
            order = x if way == "ahead" else x[::-1]
            given = order @ w[f"{way}_in"] + w[f"{way}_bias"]
            gate_w, new_w = w[f"{way}_gates"], w[f"{way}_new"]
            h, kept, out = np.zeros((x.shape[1], STATES), np.float32), [], []
            for g in given:
                gates = _sigmoid(g[:, : 2 * STATES] + h @ gate_w)
                update, reset = gates[:, :STATES], gates[:, STATES:]
                new = np.tanh(g[:, 2 * STATES :] + (reset * h) @ new_w)
                kept.append((h, update, reset, new))
                h = h + update * (new - h)
                out.append(h)
            steps.append(kept)
            states.append(np.stack(out if way == "ahead" else out[::-1]))
        h = np.concatenate(states, 2)
        weight = h @ w["attention"]
        weight = np.exp(weight - weight.max(0))
        weight /= weight.sum(0)
        pooled = (weight[:, :, None] * h).sum(0)
        return pooled @ w["out"] + w["out_bias"], (x, h, weight, pooled, steps)

    def backward(self, slope: np.ndarray, memory: tuple) -> tuple[dict[str, np.ndarray], np.ndarray]:
        """Slopes of all weights but the inputs', and those of x."""
        x, h, weight, pooled, steps = memory
        w, found, dx = self.weights, {}, np.zeros_like(x)
        found["out"], found["out_bias"] = pooled.T @ slope, slope.sum(keepdims=True)
        dpooled = slope[:, None] * w["out"]
        dweight = (h * dpooled).sum(2)
        dscore = weight * (dweight - (weight * dweight).sum(0))
        found["attention"] = (h * dscore[:, :, None]).sum((0, 1))
        dh_all = weight[:, :, None] * dpooled + dscore[:, :, None] * w["attention"]
        for way, kept, own in (("ahead", steps[0], slice(0, STATES)), ("back", steps[1], slice(STATES, None))):
            dout = dh_all[:, :, own] if way == "ahead" else dh_all[::-1, :, own]
            gate_w, new_w = w[f"{way}_gates"], w[f"{way}_new"]
            dgiven, dgate_w, dnew_w = [], np.zeros_like(gate_w), np.zeros_like(new_w)
            dh = np.zeros_like(kept[0][0])
            for d, (before, update, reset, new) in zip(dout[::-1], kept[::-1], strict=True):
                dh = dh + d
                dnew = dh * update * (1 - new * new)
                dreset = dnew @ new_w.T
                dgates = np.concatenate([dh * (new - before) * update * (1 - update), dreset * before * reset * (1 - reset)], 1)
                dgate_w += before.T @ dgates
                dnew_w += (reset * before).T @ dnew
                dgiven.append(np.concatenate([dgates, dnew], 1))
                dh = dh * (1 - update) + dreset * reset + dgates @ gate_w.T
            dgiven = np.stack(dgiven[::-1])
            order = x if way == "ahead" else x[::-1]
            found[f"{way}_in"] = np.einsum("twi,two->io", order, dgiven)
            found[f"{way}_bias"] = dgiven.sum((0, 1))
            found[f"{way}_gates"], found[f"{way}_new"] = dgate_w, dnew_w
            back = dgiven @ w[f"{way}_in"].T
            dx += back if way == "ahead" else back[::-1]
        return found, dx

    def worst(self, first: np.ndarray, form: np.ndarray, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The highest logit among each row's windows, and where that window begins."""
        vectors = self.weights["inputs"][numbers].sum(1)
        vectors = np.concatenate([vectors, np.zeros((1, WIDTH), np.float32)])
        return worst_windows(first, form, len(numbers), lambda held: self.forward(vectors[held])[0])

    def score(self, texts: pa.Array) -> np.ndarray:
        """The chance that each text is toxic."""
        first, form, grams = inputs(texts)
        return _sigmoid(self.worst(first, form, self.numbers(grams))[0].astype(np.float64))


def fit(texts: pa.Array, toxic: np.ndarray, share: float, seed: int = 0) -> Network:
    """Trains a network on labelled texts; share: how many of all texts are toxic."""
    chance = np.random.default_rng(seed)
    first, form, grams = inputs(texts)

    # Inputs whose documents are toxic much more or less often than others become known.
    pairs = np.unique(np.repeat(np.arange(len(toxic)), np.diff(first)) * len(grams) + form)
    row, held = pairs // len(grams), pairs % len(grams)
    hashes, number = np.unique(grams, return_inverse=True)
    number = number.reshape(grams.shape)
    in_docs, in_toxic = np.zeros(len(hashes)), np.zeros(len(hashes))
    for column in number.T:
        once = np.unique(row * len(hashes) + column[held])
        in_docs += np.bincount(once % len(hashes), minlength=len(hashes))
        in_toxic += np.bincount(once % len(hashes), toxic[once // len(hashes)], minlength=len(hashes))
    expected = in_docs * toxic.mean()
    strength = np.abs(in_toxic - expected) / np.sqrt(expected + 1)
    strong = np.argsort(-strength, kind="stable")[:INPUTS]
    strong = np.sort(strong[strength[strong] >= DEVIATIONS])
    lean = np.log((in_toxic + 0.5) / (in_docs - in_toxic + 0.5) * (1 - toxic.mean()) / toxic.mean())[strong]

    def draw(*shape: int) -> np.ndarray:
        return (chance.standard_normal(shape) / np.sqrt(shape[0])).astype(np.float32)

    weights = {"inputs": 0.1 * draw(len(strong) + 1, WIDTH), "attention": draw(2 * STATES), "out": draw(2 * STATES), "out_bias": np.zeros(1, np.float32)}
    weights["inputs"][:-1, 0] = lean / 4
    weights["inputs"][-1] = 0
    for way in ("ahead", "back"):
        weights |= {f"{way}_in": draw(WIDTH, 3 * STATES), f"{way}_bias": np.zeros(3 * STATES, np.float32)}
        weights |= {f"{way}_gates": draw(STATES, 2 * STATES), f"{way}_new": draw(STATES, STATES)}
    network = Network(hashes[strong], weights)

    numbers = network.numbers(grams)
    with_empty = np.concatenate([numbers, np.full((1, grams.shape[1]), len(strong))])
    moments = {name: (np.zeros_like(w), np.zeros_like(w)) for name, w in weights.items()}
    # The first windows are those whose words lean most to toxic documents.
    leans = np.append(lean, 0)[with_empty].sum(1)
    best = worst_windows(first, form, len(numbers), lambda held: leans[held].max(0))[1]
    step = 0
    for epoch in range(EPOCHS):
        if epoch > 2:
            best = network.worst(first, form, numbers)[1]
        order = chance.permutation(len(toxic))
        for i in range(0, len(order), BATCH):
            docs = order[i : i + BATCH]
            ids = with_empty[words_at(best[docs], first[docs + 1], form, len(numbers))]
            logits, memory = network.forward(weights["inputs"][ids].sum(2))
            slope = ((_sigmoid(logits) - toxic[docs]) / len(docs)).astype(np.float32)
            slopes, dx = network.backward(slope, memory)
            slopes["inputs"] = np.zeros_like(weights["inputs"])
            np.add.at(slopes["inputs"], ids, dx[:, :, None, :])
            slopes["inputs"][-1] = 0
            step += 1
            for name, g in slopes.items():
                mean, square = moments[name]
                mean += 0.1 * (g - mean)
                square += 0.01 * (g * g - square)
                weights[name] -= (RATE * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)).astype(np.float32)
    odds = lambda p: np.log(p / (1 - p))
    weights["out_bias"] += np.float32(odds(share) - odds(toxic.mean()))
    return network


def trained(docs: DataFrame, labels: DataFrame, toxic_sample: int = TOXIC_SAMPLE, clean_sample: int = CLEAN_SAMPLE) -> Network | float:
    """A network fitted on labelled documents, or the share of toxic ones if all have one label.

    labels: doc_id and toxic (0 or 1); rows with a null count for nothing. The sample is chosen by a
    hash of the id, bounded in rows and in the length of its texts, and gathered in one task that
    fits the network; the driver sees its ids and the finished weights.
    """
    labels = labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")).where("doc_id is not null and toxic in (0, 1)")
    known = {r["toxic"]: r["count"] for r in labels.groupBy("toxic").count().collect()}
    share = known.get(1, 0) / max(1, sum(known.values()))
    if not 0 < share < 1:
        return share
    sample = {}
    for label, most in ((1, toxic_sample), (0, clean_sample)):
        rows = labels.where(F.col("toxic") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
        sample |= {r["doc_id"]: label for r in rows.collect()}

    def fitted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(batches)
        toxic = np.array([sample[i] for i in rows["doc_id"].to_pylist()], np.float64)
        network = fit(rows["text"].combine_chunks(), toxic, share) if 0 < toxic.sum() < len(toxic) else share
        yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(network)])], ["network"])

    texts = docs.select("doc_id", "text").where(F.col("doc_id").isin(list(sample)) & (F.coalesce(F.char_length("text"), F.lit(0)) <= LONGEST_SAMPLE))
    # In one order, so that a rerun fits the same network.
    texts = texts.repartition(1).sortWithinPartitions("doc_id", "text")
    found = texts.mapInArrow(fitted, "network binary").first()
    return pickle.loads(found["network"]) if found else share


def scored(docs: DataFrame, network: Network | float) -> DataFrame:
    """Adds `score`, the chance that the text is toxic, to all rows; every window of the whole
    text counts. Empty and null texts are scored as a window without words."""
    docs = docs.drop("score")
    shared = docs.sparkSession.sparkContext.broadcast(network)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for b in batches for part in slices(b, "text")):
            network = shared.value
            if isinstance(network, float):
                found = np.full(batch.num_rows, network)
            else:
                found = network.score(batch.column("text"))
            yield batch.append_column("score", pa.array(found, pa.float64()))

    return docs.mapInArrow(score, StructType([*docs.schema, StructField("score", DoubleType())]))


def held_out(doc_id: Column) -> Column:
    """True for the fifth of all ids that no network is trained on."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0
