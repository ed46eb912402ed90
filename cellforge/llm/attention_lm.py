"""A small causal self-attention language model over subword ids, trained and run in numpy.

The probability of the next id is a mixture of three parts whose weights depend
on the id before it: what follows that id in the whole corpus, what the text's
own context suggests, and the corpus frequency.  The first part keeps a table for
each large language of the corpus; how well they predicted the text so far
decides how much each one counts.  The middle part is causal
self-attention: the current id asks which earlier ids stood before a similar
place, and votes for what came next there.  Corpus counts come from every
training text; the attention is trained on all of them from end to end, partition
by partition, and averaged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellforge.llm.frames import stored
from cellforge.llm.packing import encoder
from cellforge.llm.word_hashes import hashed_words, slices

CONTEXT = 64  # ids that a window holds; its second half is scored
STEP = CONTEXT // 2
WIDTH = 16
IDS = 1 << 16
END = 50_257  # closes every text
PARTS = 3
OWN = 1024  # ids with rows of their own


def token_ids(data: np.ndarray, starts: np.ndarray, ranks_file: str) -> list[np.ndarray]:
    """The ids of each text in ASCII lower case, with :data:`END` after it."""
    encode, whole = encoder(ranks_file).encode_to_numpy, data.tobytes().lower()
    texts = (whole[a:b].decode("utf-8", "replace") for a, b in zip(starts, starts[1:]))
    return [np.append(encode(t, allowed_special="all"), END).astype(np.int32) for t in texts]


def neighbours(texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Each id of all texts and the one before it; :data:`END` comes before the first."""
    after = np.concatenate(texts)
    before = np.roll(after, 1)
    before[np.cumsum([0, *map(len, texts[:-1])])] = END
    return before, after


def tally(values: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Sum the counts of equal values."""
    distinct, at = np.unique(np.concatenate(values), return_inverse=True)
    return distinct, np.bincount(at, np.concatenate(counts)).astype(np.int64)


def language_group(docs: DataFrame, most: int) -> Column:
    """The place of a text's ``lang`` among the ``most`` largest languages; the others share the next."""
    if "lang" not in {c.lower() for c in docs.columns}:
        return F.lit(0)
    sizes = docs.groupBy("lang").count().where("lang is not null")
    largest = [r.lang for r in sizes.orderBy(F.desc("count"), "lang").limit(most).collect()]
    place = F.lit(len(largest))
    for k, lang in enumerate(largest):
        place = F.when(F.col("lang") == lang, k).otherwise(place)
    return place


def corpus_counts(docs: DataFrame, ranks_file: str, languages: int = 4) -> DataFrame:
    """``kind, key, n, ids``: counts of words and of pairs of ids, and all ids of each text.

    A pair's key is ``(language * IDS + first) * IDS + second``.

    Counts are summed within a partition before they leave it.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[str, tuple[list, list]] = {"word": ([], []), "pair": ([], [])}

        def add(kind: str, values: np.ndarray) -> None:
            keys, n = found[kind]
            for x, y in zip(found[kind], np.unique(values, return_counts=True)):
                x.append(y)
            if sum(map(len, keys)) > 4_000_000:
                found[kind] = tuple([x] for x in tally(keys, n))

        for batch in batches:
            for begin, end, data, starts in slices(batch.column(0)):
                add("word", hashed_words(data, starts)[0].view(np.int64))
                ids = token_ids(data, starts, ranks_file)
                before, after = neighbours(ids)
                group = np.repeat(batch.column(1).to_numpy()[begin:end].astype(np.int64), [len(x) for x in ids])
                add("pair", (group * IDS + before) * IDS + after)
                size, texts = len(ids), pa.array([x.astype("<u2").tobytes() for x in ids], pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(["text"] * size), pa.nulls(size, pa.int64()), pa.nulls(size, pa.int64()), texts],
                    ["kind", "key", "n", "ids"],
                )
        for kind, (keys, n) in found.items():
            if keys:
                keys, n = tally(keys, n)
                for at in range(0, len(keys), 100_000):
                    part = slice(at, at + 100_000)
                    size = len(keys[part])
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([kind] * size), pa.array(keys[part]), pa.array(n[part]), pa.nulls(size, pa.binary())],
                        ["kind", "key", "n", "ids"],
                    )

    grouped = docs.select("text", language_group(docs, languages).alias("group"))
    return grouped.mapInArrow(count, "kind string, key bigint, n bigint, ids binary")


def most_frequent(single: np.ndarray, own: int) -> np.ndarray:
    """The ``own`` ids with the highest counts."""
    return np.argsort(-single, kind="stable")[:own]


def model_counts(pairs: DataFrame, own: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The count of every id over all ``pairs`` (``key, n``), and the pairs of the ``own`` most frequent ids."""
    ids = pairs.groupBy((F.col("key") % IDS).alias("id")).agg(F.sum("n").alias("n")).toArrow()
    single = np.zeros(IDS)
    single[ids["id"].to_numpy()] = ids["n"].to_numpy()
    top = pairs.sparkSession.createDataFrame([(int(x),) for x in most_frequent(single, own)], "_id bigint")
    for place in (F.col("key") % IDS, F.shiftright("key", 16) % IDS):
        pairs = pairs.join(F.broadcast(top), place == F.col("_id"), "left_semi")
    kept = pairs.toArrow()
    return kept["key"].to_numpy(), kept["n"].to_numpy(), single


class Model:
    """Corpus probabilities and the trained tables; ``own`` ids have rows of their own.

    ``single`` holds the count of every id; without it the pairs are taken for all there are.
    """

    def __init__(
        self, pairs: np.ndarray, counts: np.ndarray, single: np.ndarray | None = None, own: int = OWN, seed: int = 1
    ):
        group, before, after = pairs // IDS**2, pairs // IDS % IDS, pairs % IDS
        single = (np.bincount(after, counts, IDS) if single is None else single) + 0.01
        self.alone = (single / single[: END + 1].sum()).astype(np.float32)
        top = most_frequent(single, own)
        self.row = np.full(IDS, own, np.int32)  # all other ids share the last row
        self.row[top] = np.arange(own)
        both = (self.row[before] < own) & (self.row[after] < own)
        self.languages = int(group.max(initial=0)) + 1
        follow = np.zeros((self.languages, own + 1, own + 1), np.float32)
        follow[group[both], self.row[before[both]], self.row[after[both]]] = counts[both]
        total, smooth = follow.sum(2), np.float32(20.0)
        # What follows a row's id in each language, smoothed by the corpus frequency.
        self.base = smooth / (total + smooth)
        self.follow = follow / (total + smooth)[:, :, None]
        self.own = own
        rng = np.random.default_rng(seed)
        shapes = {"ask": (own + 1, WIDTH), "tell": (own + 1, WIDTH), "gate": (own + 1, PARTS), "near": (CONTEXT,)}
        self.weights = {k: (0.3 * rng.normal(size=s)).astype(np.float32) for k, s in shapes.items()}
        self.weights["gate"][:] = [2.0, 0.0, -1.0]
        self.weights["near"][:] = 0

    def corpus_part(self, texts: list[np.ndarray]) -> np.ndarray:
        """The probability of every id after the one before it, over all languages."""
        before, after = neighbours(texts)
        p = np.empty((self.languages, len(after)), np.float32)
        i, j, alone = self.row[before], self.row[after], self.alone[after]
        for k in range(self.languages):
            p[k] = self.follow[k][i, j] + self.base[k][i] * alone
        if self.languages == 1:
            return p[0]
        # How well each language predicted the text up to here, and not this id.
        past = np.cumsum(np.log(p), axis=1, dtype=np.float64)
        past = np.concatenate([np.zeros((self.languages, 1)), past[:, :-1]], axis=1)
        start = np.cumsum([0, *map(len, texts[:-1])])
        past -= np.repeat(past[:, start], [len(x) for x in texts], axis=1)
        past -= past.max(0)
        share = np.exp(np.maximum(past, -20)).astype(np.float32)
        return (share * p).sum(0) / share.sum(0)

    def windows(self, texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """All texts cut into overlapping windows, and the corpus part of the ids in their second halves.

        That part is 0 where a window reaches beyond its text.
        """
        steps = [-(-len(x) // STEP) for x in texts]
        out = np.full((sum(steps), CONTEXT + 1), -1, np.int32)
        corpus, known = self.corpus_part(texts), np.zeros((sum(steps), STEP), np.float32)
        at = begin = 0
        for x, n in zip(texts, steps):
            padded = np.full(STEP + 1 + n * STEP, -1, np.int32)
            padded[STEP] = END  # every text follows an end
            padded[STEP + 1 : STEP + 1 + len(x)] = x
            out[at : at + n] = np.lib.stride_tricks.sliding_window_view(padded, CONTEXT + 1)[::STEP]
            known[at : at + n].reshape(-1)[: len(x)] = corpus[begin : begin + len(x)]
            at, begin = at + n, begin + len(x)
        return out, known

    def forward(self, w: np.ndarray, known: np.ndarray) -> dict[str, np.ndarray]:
        """Probabilities of the ids in the second half of each window (rows of ``CONTEXT + 1`` ids)."""
        table, row = self.weights, np.where(w >= 0, self.row[w], self.own)
        last, target = row[:, STEP:-1], w[:, STEP + 1 :]
        # The id at j + 1 is a candidate; the one before it, at j, is its key.
        score = np.matmul(table["ask"][last], table["tell"][row[:, :-1]].transpose(0, 2, 1))
        score += np.where(CAUSAL, table["near"][DISTANCE], np.float32(-np.inf))
        weight = np.exp(score, out=score)
        short = np.flatnonzero(w[:, :-1].min(1) < 0)  # windows that reach beyond their text
        weight[short] *= (w[short, :-1] >= 0)[:, None, :]
        total = weight.sum(2) + 1  # an extra place that votes for the corpus frequency
        same = w[:, None, 1:] == target[:, :, None]
        alone = self.alone[target]
        voted = (np.einsum("bij,bij->bi", weight, same, dtype=np.float32) + alone) / total
        gate = np.exp(table["gate"])
        gate = (gate / gate.sum(1, keepdims=True))[last]
        parts = np.stack([known, voted, alone], 2)
        return {"p": (gate * parts).sum(2), "gate": gate, "parts": parts, "weight": weight, "total": total, "same": same, "row": row}

    def log10(self, texts: list[np.ndarray], batch: int = 512) -> np.ndarray:
        """The log10 probability of each text, every id scored once."""
        w, known = self.windows(texts)
        each = np.empty(len(w))
        for at in range(0, len(w), batch):
            part = slice(at, at + batch)
            p = np.where(known[part] > 0, self.forward(w[part], known[part])["p"], 1)
            each[part] = np.log10(p).sum(1)
        first = np.concatenate([[0], np.cumsum([-(-len(x) // STEP) for x in texts])[:-1]])
        return np.add.reduceat(each, first)

    def gradients(self, w: np.ndarray, known: np.ndarray) -> dict[str, np.ndarray]:
        """Of the mean negative log probability."""
        scored = known > 0
        f, grad = self.forward(w, known), {k: np.zeros_like(v) for k, v in self.weights.items()}
        last, keys = f["row"][:, STEP:-1], f["row"][:, :-1]
        share = scored / np.maximum(f["p"], 1e-12) / max(1, scored.sum())
        np.add.at(grad["gate"], last, -f["gate"] * (f["parts"] - f["p"][:, :, None]) * share[:, :, None])
        pull = -(share * f["gate"][:, :, 1] / f["total"])[:, :, None] * f["weight"] * (f["same"] - f["parts"][:, :, 1:2])
        pull = pull.astype(np.float32)
        np.add.at(grad["ask"], last, np.matmul(pull, self.weights["tell"][keys]))
        np.add.at(grad["tell"], keys, np.matmul(pull.transpose(0, 2, 1), self.weights["ask"][last]))
        np.add.at(grad["near"], DISTANCE, pull.sum(0))
        return grad

    def train(self, texts: list[np.ndarray], rate: float = 0.03, batch: int = 128) -> None:
        """One pass of Adam over the texts."""
        w, known = self.windows(texts)
        mean = {k: np.zeros_like(v) for k, v in self.weights.items()}
        square = {k: np.zeros_like(v) for k, v in self.weights.items()}
        for step, at in enumerate(range(0, len(w), batch), 1):
            for k, g in self.gradients(w[at : at + batch], known[at : at + batch]).items():
                mean[k] = 0.9 * mean[k] + 0.1 * g
                square[k] = 0.99 * square[k] + 0.01 * g * g
                scale = np.sqrt(square[k] / (1 - 0.99**step)) + 1e-8
                moved = self.weights[k] - rate * mean[k] / (1 - 0.9**step) / scale
                # Within this bound no attention weight leaves the range of 32-bit floats.
                self.weights[k] = np.clip(moved, -BOUND[k], BOUND[k]).astype(np.float32)


PLACES = np.arange(CONTEXT)
DISTANCE = np.clip(STEP + np.arange(STEP)[:, None] - PLACES, 0, CONTEXT - 1)
# A scored place may look at what came before it: keys up to the one before the last id.
CAUSAL = PLACES < STEP + np.arange(STEP)[:, None]
BOUND = {"ask": 2.0, "tell": 2.0, "near": 15.0, "gate": 15.0}


def trained(shared: Broadcast, learned: DataFrame, rounds: int = 2) -> dict[str, np.ndarray]:
    """The weights of a broadcast model after training on the ``ids`` of whole texts.

    Each partition trains on its own, then all take the mean of their weights, by turns.
    """
    weights = shared.value.weights
    for _ in range(rounds):

        def learn(batches: Iterator[pa.RecordBatch], weights=weights) -> Iterator[pa.RecordBatch]:
            own, n = shared.value, 0
            own.weights = {k: v.copy() for k, v in weights.items()}
            for batch in batches:
                texts = [np.frombuffer(x.as_buffer(), "<u2").astype(np.int32) for x in batch.column(0)]
                ends = np.cumsum([len(x) for x in texts])
                # Runs of about half a million ids bound the memory; no text is cut.
                edges = [0, *np.flatnonzero(np.diff(ends // 500_000)) + 1, len(texts)]
                for first, last in zip(edges, edges[1:]):
                    if last > first:
                        own.train(texts[first:last])
                n += sum(map(len, texts))
            if n:
                flat = np.concatenate([v.ravel() for v in own.weights.values()]).astype(float)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.arange(len(flat))), pa.array(flat * n), pa.array(np.full(len(flat), n))], ["at", "value", "n"]
                )

        sums = learned.select("ids").mapInArrow(learn, "at bigint, value double, n bigint").groupBy("at")
        mean = sums.agg((F.sum("value") / F.sum("n")).alias("value")).orderBy("at").toArrow()["value"].to_numpy()
        if len(mean):
            edges = np.cumsum([v.size for v in weights.values()])[:-1]
            parts = zip(weights.items(), np.split(mean.astype(np.float32), edges))
            weights = {k: part.reshape(v.shape) for (k, v), part in parts}
    return weights


def language_scores(docs: DataFrame, training: Column, ranks_file: str, frequent: int = 1 << 19) -> DataFrame:
    """Score every whole text by the attention model and by single words.

    Returns ``doc_id, n_tokens, n_known, train_tokens, base_score, score``.
    Tokens are words in ASCII lower case and one end for each text; the base
    score adds one to each count.  Null texts count as empty.  Only texts where
    ``training`` holds are learned from.  Counts of at most ``frequent`` words
    travel with the model; all other words are looked up by a join.
    """
    spark = docs.sparkSession
    learned = docs.where(training)
    gathered = stored(corpus_counts(learned, ranks_file))
    words = stored(gathered.where("kind = 'word'").groupBy("key").agg(F.sum("n").alias("n")))
    texts = learned.count()
    total, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    total, distinct = total + texts, distinct + (texts > 0)

    # The lowest count that at most ``frequent`` words reach.
    bound, reached = 1 << 62, 0
    for r in words.groupBy(F.least("n", F.lit(10_000)).alias("n")).count().orderBy(F.desc("n")).collect():
        reached += r["count"]
        if reached > frequent:
            break
        bound = r.n
    common = words.where(F.col("n") >= bound).orderBy("key").toArrow()
    keys, logs = common["key"].to_numpy(), np.log10(common["n"].to_numpy() + 1.0)

    pairs = stored(gathered.where("kind = 'pair'").groupBy("key").agg(F.sum("n").alias("n")))
    shared = spark.sparkContext.broadcast(Model(*model_counts(pairs, OWN)))
    weights = trained(shared, gathered.where("kind = 'text'"))
    frequent_words = spark.sparkContext.broadcast((keys, logs))
    kind = docs.schema["doc_id"].dataType.simpleString()

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, (keys, logs) = shared.value, frequent_words.value
        model.weights = weights
        for batch in batches:
            for first, last, data, starts in slices(batch.column(1)):
                hashes, at = hashed_words(data, starts)
                hashes = hashes.view(np.int64)
                place = np.minimum(np.searchsorted(keys, hashes), max(len(keys) - 1, 0))
                known = keys[place] == hashes if len(keys) else np.zeros(len(hashes), bool)
                value = np.concatenate([[0], np.cumsum(np.where(known, logs[place] if len(keys) else 0, 0))])
                n_known = np.concatenate([[0], np.cumsum(known)])
                rest = np.concatenate([[0], np.cumsum(~known)])[at]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(first, last - first),
                        pa.array(np.diff(at) + 1),
                        pa.array(np.diff(n_known[at])),
                        pa.array(np.diff(value[at])),
                        pa.array(model.log10(token_ids(data, starts, ranks_file))),
                        pa.ListArray.from_arrays(pa.array(rest, pa.int32()), pa.array(hashes[~known])),
                    ],
                    ["doc_id", "n_tokens", "known", "logs", "score", "rare"],
                )

    columns = f"doc_id {kind}, n_tokens bigint, known bigint, logs double, score double, rare array<bigint>"
    scored = stored(
        docs.select("doc_id", "text").mapInArrow(score, columns).withColumn("_row", F.monotonically_increasing_id())
    )
    rare = (
        scored.select("_row", F.explode("rare").alias("key"))
        .join(words.where(F.col("n") < bound), "key")
        .groupBy("_row")
        .agg(F.count("*").alias("_known"), F.sum(F.log10(F.col("n") + 1)).alias("_logs"))
    )
    every = F.lit(float(np.log10(total + distinct + 1)))
    return scored.join(rare, "_row", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("known") + F.coalesce("_known", F.lit(0)) + int(texts > 0)).alias("n_known"),
        F.lit(total).cast("bigint").alias("train_tokens"),
        (F.col("logs") + F.coalesce("_logs", F.lit(0.0)) + float(np.log10(texts + 1)) - F.col("n_tokens") * every).alias("base_score"),
        "score",
    )
