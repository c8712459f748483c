"""Toxicity by the nearest labelled examples, with a block-max inverted index.

Texts are TF-IDF vectors over the terms that labelled examples show to go with
toxicity; document frequencies are counted over the whole corpus. For each text
the most similar examples by exact cosine vote on its score, near ones with more
weight, and are returned as evidence. The index holds, per term, the examples
that have it, in blocks with the highest weight in each. Blocks whose bound
cannot reach the best examples found so far are skipped without loss.

Texts without any of these terms are compared over all their words to the
examples that have none either, so that copies of a toxic text are found
whatever its words.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterflow.llm.sample import labelled_sample
from meterflow.llm.wording import WordingIndex, WordWeights, document_frequencies, places_of, word_keys
from meterflow.session import run_dir
from meterflow.sources.tables import materialize

# Labelled documents to learn from, and the most terms to tell them apart by.
SAMPLE_DOCUMENTS = 15_000
MAX_TERMS = 2_000
# A term must be in this share of the toxic examples, and this surprising (log-likelihood ratio):
# five toxic examples and no other are enough, so that less frequent languages keep their terms.
LEAST_SHARE = 0.003
LEAST_RATIO = 20.0
# It must also be so many times as frequent in toxic examples as in others: in a large sample,
# the common words of a language in which more texts are toxic are surprising too.
LEAST_LIFT = 3.0
NEIGHBOURS = 15
# Examples without telling terms count as neighbours from this cosine over all words. So many
# distinct words are kept of them altogether; where there are more, the longest texts are left out.
LEAST_COSINE = 0.5
EXAMPLE_WORDS = 8_000_000
TOXIC = 0.7

_BLOCK = 64
_WORD = re.compile(r"[^\W\d_]+")
_FOUND = "struct<score:double,evidence:array<struct<doc_id:bigint,similarity:double,toxic_share:double>>>"


def terms(text: str | None) -> list[str]:
    """Lower-cased runs of letters."""
    return _WORD.findall((text or "").lower())


def copy_key(words: list[str], size: int = 5) -> int:
    """The least hash of a text's word shingles: near-copies mostly share it."""
    shingles = (" ".join(words[k : k + size]) for k in range(max(1, len(words) - size + 1)))
    return min(zlib.crc32(s.encode()) for s in shingles)


class ExampleIndex:
    """Distinct example vectors, found by exact cosine through bounded blocks.

    ``vectors`` are term weights per example (unit length), ``counts`` and
    ``positives`` the labelled texts with that vector and how many are toxic.
    """

    def __init__(self, vectors: list[dict[int, float]], counts: np.ndarray, positives: np.ndarray, n_terms: int):
        # Examples with the same leading terms get into the same blocks, which keeps bounds tight.
        order = sorted(range(len(vectors)), key=lambda e: sorted(vectors[e].items(), key=lambda t: (-t[1], t[0])))
        self.order = np.array(order, dtype=np.int64)
        self.counts, self.positives = counts[self.order], positives[self.order]
        self.n_blocks = -(-len(vectors) // _BLOCK)
        self.bounds = np.zeros((n_terms, self.n_blocks))
        postings: dict[tuple[int, int], list[tuple[int, float]]] = {}
        for place, example in enumerate(order):
            for term, weight in vectors[example].items():
                block = place // _BLOCK
                postings.setdefault((term, block), []).append((place % _BLOCK, weight))
                self.bounds[term, block] = max(self.bounds[term, block], weight)
        self.postings = {
            key: (np.array([p for p, _ in found]), np.array([w for _, w in found])) for key, found in postings.items()
        }

    def nearest(self, query: dict[int, float], k: int, but: int = -1) -> tuple[np.ndarray, np.ndarray]:
        """Places and cosines of the ``k`` most similar examples that share a term, best first.

        Equal cosines go by place. The example ``but`` is left out.
        """
        bound = np.array(list(query.values())) @ self.bounds[list(query)]
        places, cosines = np.zeros(0, dtype=np.int64), np.zeros(0)
        for block in np.argsort(-bound, kind="stable"):
            if bound[block] <= 0 or len(cosines) == k and bound[block] < cosines[-1] - 1e-12:
                break
            sums = np.zeros(_BLOCK)
            for term, weight in query.items():
                if (found := self.postings.get((term, int(block)))) is not None:
                    sums[found[0]] += weight * found[1]
            hit = np.flatnonzero(sums)
            hit = hit[hit + block * _BLOCK != but]
            places, cosines = np.r_[places, hit + block * _BLOCK], np.r_[cosines, sums[hit]]
            best = np.lexsort((places, -cosines.round(12)))[:k]
            places, cosines = places[best], cosines[best]
        return places, cosines


@dataclass
class ToxicityModel:
    """Terms with their inverse document frequencies, the examples, and the calibration of votes.

    ``votes`` and ``scores`` are the steps of the calibration. ``ids`` are the
    documents behind the vectors of ``index``. ``wording`` holds the examples
    without any of the terms, with ``plain_ids`` and ``plain_labels``; ``base``
    is their toxic share.
    """

    places: dict[str, int]
    idf: np.ndarray
    index: ExampleIndex
    ids: np.ndarray
    votes: np.ndarray
    scores: np.ndarray
    base: float
    wording: WordingIndex
    plain_ids: np.ndarray
    plain_labels: np.ndarray

    def score(self, text: str | None) -> tuple[float, list[dict]]:
        words = Counter(terms(text))
        query = weighted(Counter({t: n for t, n in words.items() if t in self.places}), self.places, self.idf)
        if not query:
            return self._score_wording(words)
        near, cosines = self.index.nearest(query, NEIGHBOURS)
        if not len(near):
            return self.base, []
        share = self.index.positives[near] / self.index.counts[near]
        score = float(np.interp(vote(self.index, near, cosines), self.votes, self.scores))
        return score, _evidence(self.ids[self.index.order[near]], cosines, share)

    def _score_wording(self, words: Counter) -> tuple[float, list[dict]]:
        """The toxic share of similar examples by inverse distance, with the base rate as one distant neighbour."""
        near, cosines = self.wording.nearest(words, NEIGHBOURS)
        weight = 1 / (1.05 - cosines)
        labels = self.plain_labels[near]
        return float((weight @ labels + self.base) / (weight.sum() + 1)), _evidence(self.plain_ids[near], cosines, labels)


def _evidence(ids: np.ndarray, cosines: np.ndarray, shares: np.ndarray) -> list[dict]:
    return [{"doc_id": int(i), "similarity": float(c), "toxic_share": float(s)} for i, c, s in zip(ids, cosines, shares)]


def weighted(counts: Counter, places: dict[str, int], idf: np.ndarray) -> dict[int, float]:
    """A TF-IDF vector of unit length."""
    vector = {places[t]: (1 + np.log(n)) * idf[places[t]] for t, n in sorted(counts.items())}
    length = np.sqrt(sum(w * w for w in vector.values()))
    return {t: w / length for t, w in vector.items()}


def vote(index: ExampleIndex, near: np.ndarray, cosines: np.ndarray) -> float:
    """The toxic share of the nearest examples, weighted by the inverse of their distance."""
    weight = np.log1p(index.counts[near]) / (1.05 - cosines)
    return float((weight * index.positives[near] / index.counts[near]).sum() / weight.sum())


def rising_steps(votes: np.ndarray, labels: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The non-decreasing function of ``votes`` that fits ``labels`` best (pooled neighbours)."""
    order = np.argsort(votes, kind="stable")
    steps: list[list[float]] = []
    for v, y, w in zip(votes[order], labels[order], weights[order]):
        steps.append([v, v, y, w])
        while len(steps) > 1 and steps[-2][2] >= steps[-1][2]:
            _, high, y1, w1 = steps.pop()
            low, _, y0, w0 = steps.pop()
            steps.append([low, high, (y0 * w0 + y1 * w1) / (w0 + w1), w0 + w1])
    points = [(v, y) for low, high, y, _ in steps for v in (low, high)]
    return np.array([v for v, _ in points]), np.array([y for _, y in points])


def surprise(in_toxic: int, in_clean: int, toxic: int, clean: int) -> float:
    """Log-likelihood ratio of a term's frequency in toxic and clean examples; 0 if it is rarer in toxic ones."""
    if in_toxic * clean <= in_clean * toxic:
        return 0.0
    total = 0.0
    for seen, size in ((in_toxic, toxic), (in_clean, clean)):
        expected = size * (in_toxic + in_clean) / (toxic + clean)
        for observed, wanted in ((seen, expected), (size - seen, size - expected)):
            total += observed * np.log(observed / wanted) if observed else 0.0
    return 2 * total


def telling_terms(examples: DataFrame, limit: int = MAX_TERMS) -> list[str]:
    """The terms of ``examples`` (columns words and label) that go with toxicity, in order."""
    sizes = {r.label: r.n for r in examples.groupBy("label").agg(F.count(F.lit(1)).alias("n")).collect()}
    toxic, clean = sizes.get(1, 0), sizes.get(0, 0)
    counted = examples.select(F.explode("words").alias("term"), "label").groupBy("term")
    counted = counted.agg(F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("clean"))
    least = max(4, LEAST_SHARE * toxic)
    frequent = counted.where((F.col("toxic") >= least) & (F.col("toxic") * clean >= LEAST_LIFT * F.col("clean") * toxic))
    # A term is in at least the given share of the examples, so their number is bounded.
    ranked = [(surprise(r.toxic, r.clean, toxic, clean), r.term) for r in frequent.toLocalIterator()]
    best = sorted((x for x in ranked if x[0] >= LEAST_RATIO), key=lambda x: (-x[0], x[1]))[:limit]
    return sorted(term for _, term in best)


def learn(documents: DataFrame, labels: DataFrame, sample: int = SAMPLE_DOCUMENTS) -> ToxicityModel:
    """Learn from about ``sample`` documents whose toxicity (0 or 1) ``labels`` gives.

    Near-copies among them count as one example. Document frequencies come from
    all rows of ``documents``. Votes are calibrated on the examples themselves,
    each left out of its own vote.
    """

    def split(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            words = [terms(t) for t in batch["text"]]
            found = zip(map(copy_key, words), map(sorted, map(set, words)), batch["doc_id"], batch["text"], batch["label"])
            yield pd.DataFrame(found, columns=["copies", "words", "doc_id", "text", "label"], dtype=object)

    rows = labelled_sample(documents, labels, "toxic", sample)
    rows = rows.mapInPandas(split, "copies bigint, words array<string>, doc_id bigint, text string, label int")
    examples = materialize(rows, run_dir(rows.sparkSession, "toxic-examples"))
    first = examples.groupBy("copies", "label").agg(F.min(F.struct("text", "doc_id", "words")).alias("first"))
    first = materialize(first.select("first.*", "label"), run_dir(rows.sparkSession, "toxic-distinct"))
    vocabulary = telling_terms(first)
    wanted = frozenset(vocabulary)

    def known(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [" ".join(sorted(filter(wanted.__contains__, terms(t)))) for t in batch["text"]]
            yield pd.DataFrame({"found": found, "doc_id": batch["doc_id"], "label": batch["label"]}, dtype=object)

    vectors = first.select("doc_id", "text", "label").mapInPandas(known, "found string, doc_id bigint, label int").groupBy("found")
    vectors = vectors.agg(F.count(F.lit(1)).alias("n"), F.sum("label").alias("toxic"), F.min("doc_id").alias("doc_id"))
    plain = _plain_examples(first, vocabulary)
    keys = np.unique(np.r_[word_keys(vocabulary), _distinct_keys(plain)])
    n, frequency = document_frequencies(documents, keys, terms)
    known_words = WordWeights(keys, 1 + np.log((1 + n) / (1 + frequency)), 1 + np.log((1 + n) / 2))
    telling = known_words.idf[places_of(keys, word_keys(vocabulary))]
    found = _wording_vectors(plain, known_words)
    wording = WordingIndex(list(zip(found.pop("words"), found.pop("weights"))), known_words, LEAST_COSINE)
    return _model(vectors.toPandas().sort_values("found"), {t: k for k, t in enumerate(vocabulary)}, telling, wording, found)


def _plain_examples(examples: DataFrame, vocabulary: list[str], most: int = EXAMPLE_WORDS) -> DataFrame:
    """Examples with words but none of the ``vocabulary``, and at most ``most`` distinct words per text altogether."""
    telling = F.array(*map(F.lit, vocabulary)).cast("array<string>")
    plain = examples.where((F.size("words") > 0) & ~F.arrays_overlap("words", telling))
    sizes = plain.groupBy(F.size("words").alias("size")).count().orderBy("size").toPandas()
    fitting = sizes[(sizes["size"] * sizes["count"]).cumsum() <= most]["size"]
    return plain.where(F.size("words") <= int(fitting.max() if len(fitting) else 0))


def _distinct_keys(examples: DataFrame) -> np.ndarray:
    """The hashes of all words of the examples."""

    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"key": word_keys(batch["word"]).view(np.int64)})

    words = examples.select(F.explode("words").alias("word")).distinct().mapInPandas(hashed, "key bigint")
    return words.toPandas()["key"].to_numpy(np.int64).view(np.uint64)


def _wording_vectors(examples: DataFrame, known: WordWeights) -> pd.DataFrame:
    """Columns doc_id, label, words and weights (arrays) of the examples, in order of their ids."""

    def weighed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            vectors = [known.vector(Counter(terms(text))) for text in batch["text"]]
            packed = {"words": [at.tobytes() for at, _ in vectors], "weights": [w.tobytes() for _, w in vectors]}
            yield pd.DataFrame({"doc_id": batch["doc_id"], "label": batch["label"], **packed})

    kind = "doc_id bigint, label int, words binary, weights binary"
    found = examples.select("doc_id", "text", "label").mapInPandas(weighed, kind).toPandas()
    found = found.sort_values(["doc_id", "label"], ignore_index=True)
    found["words"] = [np.frombuffer(w, dtype=np.int32) for w in found["words"]]
    found["weights"] = [np.frombuffer(w, dtype=np.float32) for w in found["weights"]]
    return found


def _model(
    examples: pd.DataFrame, places: dict[str, int], idf: np.ndarray, wording: WordingIndex, plain: pd.DataFrame
) -> ToxicityModel:
    """Index and calibrate examples: columns found (terms, with repeats), n, toxic and doc_id."""
    without = examples[examples["found"] == ""]
    base = float((without["toxic"].sum() + 0.5) / (without["n"].sum() + 1)) if len(examples) else 0.5
    examples = examples[examples["found"] != ""]
    vectors = [weighted(Counter(found.split(" ")), places, idf) for found in examples["found"]]
    index = ExampleIndex(vectors, examples["n"].to_numpy(float), examples["toxic"].to_numpy(float), len(places))
    votes, labels, weights = [0.0, 1.0], [0.0, 1.0], [0.5, 0.5]
    for place, example in enumerate(index.order):
        near, cosines = index.nearest(vectors[example], NEIGHBOURS, but=place)
        if len(near):
            votes.append(vote(index, near, cosines))
            labels.append(index.positives[place] / index.counts[place])
            weights.append(index.counts[place])
    steps, scores = rising_steps(np.array(votes), np.array(labels), np.array(weights))
    ids, plain_ids = examples["doc_id"].to_numpy(np.int64), plain["doc_id"].to_numpy(np.int64)
    return ToxicityModel(places, idf, index, ids, steps, scores, base, wording, plain_ids, plain["label"].to_numpy(float))


def toxicity_of(documents: DataFrame, model: ToxicityModel) -> Column:
    """A column (score, evidence) for the column text of ``documents``.

    Texts without a telling term are scored by the examples without any that are
    like them as a whole. Where there are none, as for empty and null texts, they
    get the toxic share of those examples, and no evidence.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf(_FOUND)
    def score(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([shared.value.score(t) for t in texts], columns=["score", "evidence"])

    # Declared non-deterministic so that the optimizer never evaluates it twice.
    return score.asNondeterministic()("text")
