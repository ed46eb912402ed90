"""Toxicity scores from a lexicon that tolerates misspellings and reads the context of a hit.

The lexicon begins with common insults and learns more terms from labelled
documents: words, and beginnings of words for terms that take many endings.  All
words of a text run through one automaton that also accepts terms with a letter
or two wrong.  The words around a hit tell abuse from quotation: quotation marks
and verbs of saying make it weigh less, direct address makes it weigh more.  A
small logistic model over these sums gives the score.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellforge.llm.frames import stored
from cellforge.llm.fuzzy_terms import Lexicon, Term, read_words
from cellforge.llm.word_hashes import slices

# Common insults.
INSULTS = """
asshole bastard bitch clown coward creep disgusting dumb fool freak garbage idiot imbecile jerk loser moron
pathetic scum stupid trash ugly worthless
arschloch dummkopf idiotin schlampe trottel
connard imbécile salope stupide
cabrón estúpido gilipollas idiota imbécil
""".split()
# Verbs and nouns that introduce what someone else said.
SAYING = """
called calling said says saying wrote writes quote quoted word term
nannte sagte sagt schrieb wort
dit disait écrit mot
dijo dice escribió palabra
""".split()
# Words that address the reader.
ADDRESS = "you your you're youre u du dich dir tu te toi vous usted ustedes ti".split()
QUOTES = np.array([ord(c) for c in "\"“”„«»"], np.uint32)
WINDOW = 6  # words on either side that belong to a hit's context

FEATURES = ("abuse", "misspelled", "quoted", "density")
STEPS = 16
# Weights without any labels: the bias, then one for each feature.
USUAL = np.array([-4.0, 8.0, 5.0, 1.0, 2.0])
PRIOR_CHANCE = 0.7  # that a text with an insult never seen in labelled texts is toxic


def edits_for(word: str) -> int:
    return 0 if len(word) < 5 else 1 if len(word) < 8 else 2


def beginnings(words: set[str], shortest: int = 4, longest: int = 12) -> set[str]:
    """All beginnings of the words, and the whole words marked by a space at the end."""
    return {w[:k] for w in words for k in range(shortest, min(len(w), longest) + 1)} | {f"{w} " for w in words if len(w) > 2}


def labelled_sample(docs: DataFrame, labels: DataFrame, most: int) -> DataFrame:
    """``text, toxic``: about ``most`` texts of each label at most, chosen by a hash of their id."""
    sizes = {r.toxic: r["count"] for r in labels.groupBy("toxic").count().collect()}
    share = F.lit(0)
    for toxic, size in sizes.items():
        share = F.when(F.col("toxic") == toxic, int(min(1.0, most / size) * (1 << 30))).otherwise(share)
    chosen = labels.where(F.pmod(F.xxhash64(F.lit(3), "doc_id"), F.lit(1 << 30)) < share)
    return stored(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic"))


def word_sets(batch: pa.RecordBatch) -> Iterator[set[str]]:
    for _, _, data, starts in slices(batch.column(0)):
        words = read_words(data, starts)
        text = words.points.tobytes().decode("utf-32-le", "replace")
        edges = np.searchsorted(words.text, np.arange(len(starts)))
        for a, b in zip(edges, edges[1:]):
            yield {text[x:y] for x, y in zip(words.begin[a:b], words.end[a:b])}


def learned_terms(sample: DataFrame, toxic_share: float, least: float = 0.004, most: int = 5000) -> list[Term]:
    """Terms that tell the toxic texts of a bounded sample from the others.

    They are picked one by one, each for the toxic texts that it adds, until a
    text has several; words that merely stand beside them then add nothing.  Of a
    word and its beginnings only one is picked.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = Counter()
        for batch in batches:
            for words in word_sets(batch):
                found.update(beginnings(words))
        yield pa.RecordBatch.from_arrays([pa.array(list(found), pa.string()), pa.array(list(found.values()), pa.int64())], ["term", "n"])

    toxic = sample.where("toxic = 1")
    support = max(5, int(least * toxic.count()))
    sums = toxic.select("text").mapInArrow(count, "term string, n bigint").groupBy("term").agg(F.sum("n").alias("n"))
    terms = [r.term for r in sums.where(F.col("n") >= support).orderBy(F.desc("n"), "term").limit(most).collect()]
    if not terms:
        return []
    place = {t: i for i, t in enumerate(terms)}

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hits = [[place[t] for t in beginnings(words) if t in place] for words in word_sets(batch)]
            yield pa.RecordBatch.from_arrays([batch.column(1).cast(pa.int32()), pa.array(hits, pa.list_(pa.int32()))], ["toxic", "hits"])

    rows = sample.select("text", "toxic").mapInArrow(mark, "toxic int, hits array<int>").toArrow()
    has = np.zeros((len(rows), len(terms)), bool)
    for row, hits in zip(has, rows["hits"].to_pylist()):
        row[hits] = True
    bad = rows["toxic"].to_numpy() == 1
    among_good = (has[~bad].sum(0) + 0.5) / ((~bad).sum() + 1) * (1 - toxic_share)
    among_bad = has[bad].mean(0) * toxic_share
    chance = among_bad / (among_bad + among_good)
    # Where two add as much, the longer says more exactly what it is.
    length = np.array([len(t) for t in terms])
    has, covered, open_, chosen = has[bad], np.zeros(bad.sum()), chance > 0.6, []
    while len(chosen) < 300:
        gain = has[covered < 4].sum(0) * chance * open_
        best = np.lexsort((length, gain.round(1)))[-1]
        if gain[best] < support:
            break
        chosen.append(best)
        covered += has[:, best]
        word = terms[best].strip()
        open_ &= [not (t.startswith(word) or word.startswith(t.strip())) for t in terms]
    found = []
    for i in chosen:
        word = terms[i].strip()
        whole = terms[i] != word
        found.append(Term(word, "insult", float(chance[i]), not whole, edits_for(word) if whole else 0))
    return found


def full_lexicon(learned: list[Term]) -> Lexicon:
    known = {t.text for t in learned}
    usual = [Term(w, "insult", PRIOR_CHANCE, edits=edits_for(w)) for w in INSULTS if w not in known]
    context = [Term(w, kind) for kind, words in (("saying", SAYING), ("address", ADDRESS)) for w in words]
    return Lexicon([*learned, *usual, *(t for t in context if t.text not in known)])


def text_features(lexicon: Lexicon, data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """One row of :data:`FEATURES`, each from 0 to 1, for each text."""
    n, out = len(starts) - 1, np.zeros((len(starts) - 1, len(FEATURES)))
    words = read_words(data, starts)
    found, near = lexicon.match(words)
    kinds = np.array([t.kind for t in lexicon.terms])[found]
    hits = np.flatnonzero((found >= 0) & (kinds == "insult"))
    edges = np.searchsorted(words.text, np.arange(n + 1))
    if len(hits):
        text = words.text[hits]
        first, last = np.maximum(hits - WINDOW, edges[text]), np.minimum(hits + WINDOW + 1, edges[text + 1])

        def around(kind: str) -> np.ndarray:
            total = np.concatenate([[0], np.cumsum((found >= 0) & (kinds == kind))])
            return total[last] > total[first]

        quotes = np.concatenate([[0], np.cumsum(np.isin(words.points, QUOTES))])
        # Marks stand outside the words, so look as far as the next word or the end of the text.
        before = np.where(first > edges[text], words.end[first - 1], words.stop[text - 1] * (text > 0))
        after = np.where(last < edges[text + 1], words.begin[np.minimum(last, len(found) - 1)], words.stop[text])
        opened, closed = quotes[words.begin[hits]] > quotes[before], quotes[after] > quotes[words.end[hits]]
        quoted = (opened & closed) | (around("saying") & (opened | closed))
        weight = np.array([t.weight for t in lexicon.terms])[found[hits]] * np.where(around("address"), 1.25, 1.0)
        for k, use in enumerate((~near[hits] & ~quoted, near[hits] & ~quoted, quoted)):
            out[:, k] = 1 - np.exp(-np.bincount(text[use], weight[use], n))
        out[:, 3] = np.minimum(np.bincount(text[~quoted], minlength=n) / np.maximum(np.diff(edges), 1) * 20, 1)
    return np.round(out * STEPS) / STEPS


def fit(rows: np.ndarray, toxic: np.ndarray, n: np.ndarray, hold: float = 1.0) -> np.ndarray:
    """Logistic weights by Newton steps, held near :data:`USUAL` where the rows say little."""
    x, w = np.column_stack([np.ones(len(rows)), rows]), USUAL.copy()
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ w))
        slope = x.T @ (toxic - n * p) - hold * (w - USUAL)
        step = np.linalg.solve((x * (n * p * (1 - p))[:, None]).T @ x + hold * np.eye(len(w)), slope)
        w = w + step * 2 / max(np.abs(step).max(), 2)
        if np.abs(step).max() < 1e-6:
            break
    return w


def toxicity_scores(docs: DataFrame, labels: DataFrame, training: Column, most: int = 2500) -> DataFrame:
    """``doc_id, score``: how likely each document is toxic, from 0 to 1.

    ``labels`` has ``doc_id, toxic``; only documents where ``training`` (an
    expression of ``doc_id``) holds are learned from.  New terms are sought in at
    most about ``most`` texts of each label; the weights come from all of them.
    Without labels the insults known from the start and the usual weights decide.

    A null text is empty, and a text without any term gets the lowest score.  Of
    repeated rows each gets its own; a document with both labels is toxic.
    """
    known = labels.where(F.col("toxic").isNotNull()).where(training)
    known = stored(known.groupBy("doc_id").agg(F.max(F.col("toxic").cast("int")).alias("toxic")))
    share = known.agg(F.avg("toxic")).first()[0]
    learned = learned_terms(labelled_sample(docs, known, most), share) if share and share < 1 else []
    send = docs.sparkSession.sparkContext.broadcast(full_lexicon(learned))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, data, starts in slices(batch.column(1)):
                columns = text_features(send.value, data, starts).T
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, last - first), *map(pa.array, columns)], ["doc_id", *FEATURES]
                )

    kind = docs.schema["doc_id"].dataType.simpleString()
    columns = ", ".join(f"{name} double" for name in FEATURES)
    rows = stored(docs.select("doc_id", "text").mapInArrow(measure, f"doc_id {kind}, {columns}"))
    # Features come in sixteenths, so this table has few rows however many texts there are.
    seen = rows.join(known, "doc_id").groupBy(*FEATURES).agg(F.sum("toxic").alias("toxic"), F.count("*").alias("n"))
    table = np.array([tuple(r) for r in seen.collect()], float).reshape(-1, len(FEATURES) + 2)
    bias, *weights = fit(table[:, :-2], table[:, -2], table[:, -1]).tolist()
    value = sum((F.col(name) * w for name, w in zip(FEATURES, weights)), F.lit(bias))
    return rows.select("doc_id", (1 / (1 + F.exp(-value))).alias("score"), *FEATURES)
