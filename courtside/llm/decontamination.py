"""Benchmark passages in training texts, found with an FM-index per shard of texts.

Each task turns its texts into shards of bounded size and builds an FM-index
over the words of each: the Burrows-Wheeler transform in a wavelet matrix, and
suffix positions sampled every few words. All benchmark phrases are searched
backwards at once; occurrences are located by walking to the next sampled
position, and their spans are merged per document.

Words that no phrase has can't be part of an occurrence, so each stretch of
them is one separator in the index. Texts never leave their task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.llm.common import as_numbers, as_text, WORD_BYTES, documents, stored


def words_of(text: str | None) -> list[bytes]:
    """Words of a text: runs of ASCII letters and digits and of all other characters, A-Z in lower case."""
    return (text or "").encode().translate(WORD_BYTES).split()


class Phrases:
    """The distinct windows of a set of items, as rows of word numbers (from 1), by length."""

    def __init__(self, items: list[tuple[str, str | None]], window: int):
        self.words: dict[bytes, int] = {}
        owners: dict[tuple[int, ...], set[str]] = {}
        for item, text in items:
            ids = [self.words.setdefault(w, len(self.words) + 1) for w in words_of(text)]
            for i in range(max(1, len(ids) - window + 1) if ids else 0):
                owners.setdefault(tuple(ids[i:i + window]), set()).add(item)
        self.windows = sorted(owners, key=lambda w: (len(w), w))
        self.owners = [sorted(owners[w]) for w in self.windows]
        self.shortest = min(map(len, self.windows), default=0)

    def numbers(self, text: str | None) -> np.ndarray:
        """The words of a text as numbers, 0 for those that no item has."""
        number = self.words.get
        return np.array([number(w, 0) for w in words_of(text)], dtype=np.int32)


class FMIndex:
    """FM-index of stretches of word numbers from 1 to `top`, each stretch ended by a separator 0."""

    def __init__(self, symbols: np.ndarray, top: int, step: int = 8):
        n = len(symbols)
        ends = symbols == 0
        # Separators sort before words and among themselves by place, so comparisons end at them.
        rank = np.where(ends, np.cumsum(ends) - 1, symbols + int(ends.sum()))
        order, width = np.argsort(rank, kind="stable"), 1
        while True:
            change = np.r_[True, rank[order][1:] != rank[order][:-1]]
            if width > 1:
                ahead = np.where(order + half < n, rank[np.minimum(order + half, n - 1)], -1)
                change[1:] |= ahead[1:] != ahead[:-1]
            fresh = np.empty(n, dtype=np.int64)
            fresh[order] = np.cumsum(change) - 1
            rank = fresh
            if change.all():
                break
            half = width
            ahead = np.where(np.arange(n) + half < n, rank[np.minimum(np.arange(n) + half, n - 1)], -1)
            order = np.argsort(rank * (n + 1) + ahead + 1, kind="stable")
            width *= 2
        self.last = symbols[order - 1]  # the symbol before each suffix; before the first comes the final separator
        self.before = np.r_[0, np.cumsum(np.bincount(symbols, minlength=top + 1))]
        self.levels = []
        rows = self.last
        for bit in reversed(range(int(top).bit_length())):
            ones = (rows >> bit & 1).astype(bool)
            self.levels.append((bit, np.r_[0, np.cumsum(ones)], int(n - ones.sum())))
            rows = np.concatenate([rows[~ones], rows[ones]])
        starts = np.maximum.accumulate(np.where(np.r_[True, ends[:-1]], np.arange(n), 0))
        sampled = (order - starts[order]) % step == 0
        self.sampled, self.place, self.positions = sampled, np.cumsum(sampled) - 1, order[sampled]

    def rank(self, symbols: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """How often each symbol precedes the suffixes before a row."""
        start = np.zeros_like(rows)
        for bit, ones, zeros in self.levels:
            high = (symbols >> bit & 1).astype(bool)
            rows = np.where(high, zeros + ones[rows], rows - ones[rows])
            start = np.where(high, zeros + ones[start], start - ones[start])
        return rows - start

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First and last-plus-one row of the suffixes that start with each phrase."""
        low, high = self.before[phrases[:, -1]], self.before[phrases[:, -1] + 1]
        for symbol in phrases[:, -2::-1].T:
            low, high = self.before[symbol] + self.rank(symbol, low), self.before[symbol] + self.rank(symbol, high)
        return low, high

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Positions of suffixes; every stretch's first word is sampled, so no walk meets a separator."""
        rows, walked, todo = rows.copy(), np.zeros(len(rows), dtype=np.int64), np.arange(len(rows))
        while len(todo := todo[~self.sampled[rows[todo]]]):
            symbol = self.last[rows[todo]]
            rows[todo] = self.before[symbol] + self.rank(symbol, rows[todo])
            walked[todo] += 1
        return self.positions[self.place[rows]] + walked


def find_phrases(texts: list[np.ndarray], phrases: Phrases) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Occurrences in a shard of numbered texts: arrays (document, first word, end, phrase)."""
    ids = np.concatenate([part for words in texts for part in (words, np.zeros(1, dtype=np.int32))])
    starts = np.cumsum([0, *(len(words) + 1 for words in texts)])
    known = np.r_[0, (ids > 0).astype(np.int8), 0]
    begin, end = np.flatnonzero(np.diff(known) == 1), np.flatnonzero(np.diff(known) == -1)
    long = end - begin >= max(1, phrases.shortest)
    begin, end = begin[long], end[long]
    if not len(begin) or not phrases.windows:
        return
    sizes = end - begin + 1  # with a separator after each stretch
    where = np.repeat(begin - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())
    symbols = ids[np.minimum(where, len(ids) - 1)].astype(np.int64)
    symbols[np.cumsum(sizes) - 1] = 0
    index = FMIndex(symbols, len(phrases.words))
    lengths = np.array([len(w) for w in phrases.windows])
    for length in np.unique(lengths):
        which = np.flatnonzero(lengths == length)
        low, high = index.search(np.array([phrases.windows[i] for i in which], dtype=np.int64))
        hits = high - low
        rows = np.repeat(low - (np.cumsum(hits) - hits), hits) + np.arange(hits.sum())
        at = where[index.locate(rows)]
        doc = np.searchsorted(starts, at, side="right") - 1
        yield doc, at - starts[doc], at - starts[doc] + length, np.repeat(which, hits)


def merge_spans(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Union of half-open spans, in order."""
    merged: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(end, merged[-1][1])
        else:
            merged.append((start, end))
    return merged


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, window: int = 10, shard_words: int = 1_000_000,
                   block_bytes: int = 16_000_000) -> DataFrame:
    """Add n_words, `spans` (merged word positions of benchmark passages) and `items` (ids as strings) to documents.

    A window is `window` consecutive words of an item of (item_id, text); an
    item of fewer words is one window. `docs` needs `text`; its other columns
    stay, but ones with the added names are replaced. The benchmark is sent to
    the tasks in blocks of about `block_bytes`; documents are gone through once
    for each block.

    Null texts on either side have no words. Repeated rows are each returned;
    repeated items count once. An empty benchmark hits nothing.
    """
    own = [c for c in docs.columns if c not in ("n_words", "spans", "items")]
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text").where("item_id is not null")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, -(-size // block_bytes))
    found = docs.select(*own).withColumns({
        "n_words": F.lit(0).cast("long"), "spans": F.expr("cast(array() as array<struct<first:int,end:int>>)"),
        "items": F.expr("cast(array() as array<string>)")})

    whole = [f.name for f in docs.select(*own).schema if f.dataType.typeName() == "long"]

    def search(phrases):
        def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for rows in batches:
                spans = [[(s["first"], s["end"]) for s in x] for x in rows["spans"]]
                items = [set(x) for x in rows["items"]]
                n_words: list[int] = []
                shard: list[np.ndarray] = []
                first = size = 0
                for i, text in enumerate(rows["text"]):
                    shard.append(phrases.value.numbers(text))
                    n_words.append(len(shard[-1]))
                    size += n_words[-1]
                    if size >= shard_words or i == len(rows) - 1:
                        for doc, start, end, which in find_phrases(shard, phrases.value):
                            for d, s, e, w in zip(doc.tolist(), start.tolist(), end.tolist(), which.tolist()):
                                spans[first + d].append((s, e))
                                items[first + d].update(phrases.value.owners[w])
                        first, size, shard = i + 1, 0, []
                yield rows.assign(
                    n_words=n_words, items=[sorted(x) for x in items],
                    spans=[[{"first": s, "end": e} for s, e in merge_spans(x)] for x in spans])
        return run

    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block)
        phrases = docs.sparkSession.sparkContext.broadcast(Phrases([tuple(r) for r in part.collect()], window))
        found = as_numbers(as_text(found, whole).mapInPandas(search(phrases), as_text(found, whole).schema), whole)
        if block < blocks - 1:
            found = stored(found, "searched")
    return found


def decontamination_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its words, those within benchmark passages, and which items they come from."""
    found = benchmark_hits(documents(spark, folder).select("doc_id", "text"), spark.read.parquet(f"{folder}/benchmark.parquet"))
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["first"])
    return found.select("doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
                        (n_hit > 0).alias("contaminated"))
