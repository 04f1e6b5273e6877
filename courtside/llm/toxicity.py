"""Toxicity scores from the nearest labelled examples by exact TF-IDF cosine.

A text's terms are its whole words (ASCII lower case) and, so that inflected
forms of a word meet, the first 4 and 6 letters of longer words. Terms are
numbered by a hash from 0 to 2^20 - 1, so that document frequencies, counted
over all texts, always fit into a short array. No term is chosen or left out.

Examples lie in blocks of similar ones. Rare terms have an inverted index; for
the terms that many examples share, each block keeps its largest weights. These
bound what a block can add to a cosine, and blocks that can't reach a text's
k-th neighbour are skipped. That changes no result.

Votes are weighted by cosine, and a monotone map fitted on left-out votes of
the examples turns them into probabilities.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.llm.common import WORD_BYTES, documents, stored

TERMS = 1 << 20
STEMS = (4, 6)
REMEMBERED_WORDS = 1 << 18
BATCH = 256
BLOCK = 64


class WordTerms(dict):
    """Words seen so far, each with the row of `table` that lists its terms (TERMS: none)."""

    def __init__(self) -> None:
        self.table = np.full((1024, 1 + len(STEMS)), TERMS, dtype=np.int32)

    def __missing__(self, word: bytes) -> int:
        row = self[word] = len(self)
        if row == len(self.table):
            self.table = np.concatenate([self.table, np.full_like(self.table, TERMS)])
        letters = word.decode()
        stems = [letters[:n] + "-" if len(letters) > n else None for n in STEMS]
        self.table[row] = [TERMS if t is None else zlib.crc32(t.encode()) % TERMS for t in (letters, *stems)]
        return row

    def counts(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        """The terms of a text in ascending order, and how often each occurs."""
        if len(self) > REMEMBERED_WORDS:
            self.clear()
        words = Counter((text or "").encode().translate(WORD_BYTES).split())
        rows = np.fromiter(map(self.__getitem__, words), np.int64, len(words))
        times = np.repeat(np.fromiter(words.values(), np.int64, len(words)), 1 + len(STEMS))
        terms, at = np.unique(self.table[rows].ravel(), return_inverse=True)
        times = np.bincount(at, times, len(terms))
        return terms[terms < TERMS], times[terms < TERMS]


def weigh(terms: np.ndarray, counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """The TF-IDF vector of a text, of length one (or zero)."""
    weights = (1 + np.log(counts)) * idf[terms]
    return weights / (np.sqrt(weights @ weights) or 1)


class ExampleIndex:
    """Block-max index of the examples' TF-IDF vectors."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: list[tuple[np.ndarray, np.ndarray]], idf: np.ndarray):
        self.idf, n = idf, len(ids)
        owner = np.repeat(np.arange(n), [len(t) for t, _ in vectors])
        term = np.concatenate([np.zeros(0, dtype=np.int64), *[t for t, _ in vectors]])
        weight = np.concatenate([np.zeros(0), *[weigh(t, c, idf) for t, c in vectors]])
        common = np.flatnonzero(np.bincount(term, minlength=TERMS) * 16 >= max(n, 1))
        self.column = np.full(TERMS, -1, dtype=np.int32)
        self.column[common] = np.arange(len(common))
        often = self.column[term] >= 0
        matrix = np.zeros((n, len(common)), dtype=np.float32)
        matrix[owner[often], self.column[term[often]]] = weight[often]
        # Each example goes beside others that are closest to the same one of a few leaders.
        order = np.argsort((matrix @ matrix[::BLOCK].T).argmax(axis=1), kind="stable") if n else np.arange(0)
        self.place = np.argsort(order)  # of the examples as given
        self.ids, self.labels = ids[order], labels[order].astype(float)
        self.blocks = [matrix[order[at:at + BLOCK]] for at in range(0, n, BLOCK)]
        self.largest = np.array([b.max(axis=0) for b in self.blocks]).reshape(len(self.blocks), len(common))
        posts = np.flatnonzero(~often)[np.argsort(term[~often], kind="stable")]
        self.owner, self.weight = self.place[owner[posts]].astype(np.int32), weight[posts].astype(np.float32)
        self.start = np.searchsorted(term[posts], np.arange(TERMS + 1)).astype(np.int64)

    def cosines(self, vectors: list[tuple[np.ndarray, np.ndarray]], k: int, leave_out: np.ndarray | None = None) -> np.ndarray:
        """A row per text: its cosines with its k nearest examples (more if tied), 0 for the others."""
        found = np.zeros((len(vectors), len(self.ids)))
        if not len(self.ids):
            return found
        often = np.zeros((len(vectors), self.largest.shape[1]), dtype=np.float32)
        for row, (terms, counts) in enumerate(vectors):
            weights, column = weigh(terms, counts, self.idf), self.column[terms]
            often[row, column[column >= 0]] = weights[column >= 0]
            rare, weights = terms[column < 0], weights[column < 0]
            sizes = self.start[rare + 1] - self.start[rare]
            posts = np.arange(sizes.sum()) + np.repeat(self.start[rare] - np.cumsum(sizes) + sizes, sizes)
            found[row] = np.bincount(self.owner[posts], self.weight[posts] * np.repeat(weights, sizes), len(self.ids))
        if leave_out is not None:
            found[np.arange(len(vectors)), self.place[leave_out]] = -np.inf
        k = min(k, len(self.ids))
        bounds = often @ self.largest.T + np.maximum.reduceat(found, np.arange(0, len(self.ids), BLOCK), axis=1) + 1e-5
        for step, block in enumerate(np.argsort(-bounds.sum(axis=0, where=bounds > 0))):
            if step % 8 == 0:  # what is summed so far can only grow
                least = np.partition(found, -k, axis=1)[:, -k]
            rows = np.flatnonzero(bounds[:, block] >= least)
            found[rows, block * BLOCK:(block + 1) * BLOCK] += often[rows] @ self.blocks[block].T
        found = found.round(6)
        least = np.partition(found, -k, axis=1)[:, -k:-k + 1 or None]
        return np.where((found >= least) & (found > 0), found, 0)


def votes(cosines: np.ndarray, labels: np.ndarray, base: float) -> np.ndarray:
    """Share of label 1 in the neighbours' summed cosines; the base rate counts as half a close neighbour."""
    return (cosines @ labels + 0.5 * base) / (cosines.sum(axis=1) + 0.5)


def monotone(votes: np.ndarray, labels: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Isotonic regression: votes and their probabilities, for interpolation."""
    pools: list[list[float]] = []  # first vote, last vote, weight, weighted labels
    for i in np.lexsort((-labels, votes)):
        pools.append([votes[i], votes[i], weights[i], weights[i] * labels[i]])
        while len(pools) > 1 and pools[-2][3] * pools[-1][2] >= pools[-1][3] * pools[-2][2]:
            _, last, w, wy = pools.pop()
            pools[-1] = [pools[-1][0], last, pools[-1][2] + w, pools[-1][3] + wy]
    ends = [(x, wy / w) for first, last, w, wy in pools for x in (first, last)]
    return np.array([x for x, _ in ends] or [0.0]), np.array([y for _, y in ends] or [0.0])


def document_frequencies(docs: DataFrame) -> tuple[int, np.ndarray]:
    """The number of texts, and in how many of them each term occurs."""

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, seen = WordTerms(), np.zeros(TERMS + 1, dtype=np.int64)
        for batch in batches:
            seen[TERMS] += batch.num_rows
            for text in batch.column("text"):
                seen[known.counts(text.as_py())[0]] += 1
        found = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(seen[found])], ["term", "n"])

    total = docs.select("text").mapInArrow(tally, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toArrow()
    seen = np.zeros(TERMS + 1, dtype=np.int64)
    seen[total["term"].to_numpy()] = total["n"].to_numpy()
    return int(seen[TERMS]), seen[:TERMS]


def example_vectors(docs: DataFrame, sample: DataFrame) -> tuple[np.ndarray, np.ndarray, list[tuple[np.ndarray, np.ndarray]]]:
    """Ids, labels and term counts of the sampled texts, by id."""

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = WordTerms()
        for batch in batches:
            terms, counts = zip(*[known.counts(text.as_py()) for text in batch.column("text")]) if batch.num_rows else ((), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("toxic"), *[pa.array([list(v) for v in c], pa.list_(pa.int64())) for c in
                 (terms, [c.astype(np.int64) for c in counts])]], ["doc_id", "toxic", "terms", "counts"])

    rows = (docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("doc_id", "text", "toxic")
            .mapInArrow(spell, "doc_id long, toxic int, terms array<long>, counts array<long>")
            .groupBy("doc_id").agg(F.min(F.struct("terms", "counts", "toxic")).alias("x"))
            .select("doc_id", "x.*").orderBy("doc_id").toArrow())
    vectors = [(t.values.to_numpy(), c.values.to_numpy()) for t, c in zip(rows["terms"], rows["counts"])]
    return rows["doc_id"].to_numpy(), rows["toxic"].to_numpy(), vectors


def toxicity_scores(docs: DataFrame, labels: DataFrame, max_examples: int = 1000, k: int = 50) -> DataFrame:
    """Score from 0 to 1 per row of (doc_id, text), with the nearest labelled examples as evidence.

    `labels` holds (doc_id, toxic) of the rows to learn from; up to
    `max_examples` of each label are used, chosen by a hash of their id.
    Neither ids nor other columns enter a score.

    Null and empty texts, and those that share no word with an example, score
    as examples without a neighbour do. Without labels every score is 0. Labels
    other than 0 and 1 are ignored. Repeated rows are each returned; of rows
    that share the id of an example, one is the example. Examples that tie for
    the k-th place all vote.
    """
    spark = docs.sparkSession
    known = labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")).where(
        "toxic in (0, 1) and doc_id is not null").distinct()
    known = stored(known, "known-labels")
    totals = {r.toxic: r["count"] for r in known.groupBy("toxic").count().collect()}
    picked = [known.where(F.col("toxic") == y).orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_examples) for y in (0, 1)]
    sample = stored(picked[0].unionAll(picked[1]), "examples")  # at most 2 * max_examples short rows

    n_docs, seen = document_frequencies(docs)
    ids, truth, vectors = example_vectors(docs, sample)
    index = ExampleIndex(ids, truth, vectors, np.log((1 + n_docs) / (1 + seen)).astype(np.float32))
    share = np.array([totals[y] / min(totals[y], max_examples) for y in truth.tolist()])
    base = float(truth @ share / share.sum()) if len(ids) else 0.0
    own = [votes(index.cosines(vectors[at:at + BATCH], k, np.arange(len(ids))[at:at + BATCH]), index.labels, base)
           for at in range(0, len(ids), BATCH)]
    voted, chances = monotone(np.concatenate([np.zeros(0), *own]), truth, share)
    model = spark.sparkContext.broadcast(index)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index, known = model.value, WordTerms()
        for batch in batches:
            for at in range(0, batch.num_rows, BATCH):
                some = batch.slice(at, BATCH)
                cosines = index.cosines([known.counts(text.as_py()) for text in some.column("text")], k)
                near = np.argsort(-cosines, axis=1, kind="stable")[:, :3]
                evidence = [index.ids[best[row[best] > 0]].tolist() for row, best in zip(cosines, near)]
                yield pa.RecordBatch.from_arrays(
                    [some.column("doc_id"), pa.array(np.interp(votes(cosines, index.labels, base), voted, chances)),
                     pa.array(evidence, pa.list_(pa.int64()))], ["doc_id", "score", "evidence"])

    return docs.select("doc_id", "text").mapInArrow(score, "doc_id long, score double, evidence array<long>")


def held_out(doc_id: str = "doc_id"):
    """True for the third of ids whose labels are kept for evaluation."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def toxicity_job(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from the labels that aren't held out."""
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(~held_out())
    return toxicity_scores(documents(spark, folder), labels).select(
        "doc_id", held_out().alias("held_out"), "score",
        F.when(F.col("score") >= 0.7, 1).otherwise(0).alias("predicted"), "evidence")
