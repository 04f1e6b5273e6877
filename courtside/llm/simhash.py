"""Near-duplicate texts by SimHash, with a covering hash family that misses no pair.

For a radius r, every bit position gets a random vector of r + 1 bits, and each
of the 2^(r+1) - 1 non-zero vectors v gives a mask: the positions whose vector
has an odd product with v. At most r differing positions span at most r
dimensions, so some v is orthogonal to all of them, and under its mask the two
fingerprints are equal. Hence every pair within the radius meets in some table.

Equal fingerprints are one node. Inside a bucket, links are found by comparing
fingerprints in numpy and only those of a spanning forest leave the task.
Buckets over `bucket_rows` are cut into blocks, and pairs of blocks go to
different tasks, so large buckets stay exact with bounded memory.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.llm.common import as_numbers, as_text, documents, stored
from courtside.llm.components import connected_components

BITS = 64
BYTE_BITS = ((np.arange(256)[:, None] >> np.arange(8)) & 1).astype(np.int64)


def fingerprint(text: str | None, shingle_words: int, seed: int = 42) -> int:
    """SimHash of the word shingles of a text, repeats included; 0 without words.

    Words are split at ASCII white space and A-Z lower-cased; a text of fewer
    words than a shingle is one shingle. A bit is set if over half the
    shingles' XXH64 values have it.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    digest, n = xxhash.xxh64_intdigest, shingle_words
    if len(words) <= n:
        return digest(b" ".join(words), seed)
    shingles = map(b" ".join, zip(*(words[i:] for i in range(n))))
    hashes = np.array([digest(s, seed) for s in shingles], dtype="<u8")
    if len(hashes) > 512:
        columns = hashes.view(np.uint8).reshape(-1, 8)
        ones = np.concatenate([np.bincount(columns[:, i], minlength=256) @ BYTE_BITS for i in range(8)])
    else:
        ones = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def covering_masks(radius: int, seed: int = 7) -> list[int]:
    """Masks of which at least one hides any `radius` bit positions."""
    vectors = np.random.default_rng(seed).integers(0, 2 ** (radius + 1), BITS)
    return [sum(1 << i for i, m in enumerate(vectors) if bin(int(m) & v).count("1") % 2)
            for v in range(1, 2 ** (radius + 1))]


def forest(left: np.ndarray, right: np.ndarray, radius: int) -> list[tuple[int, int]]:
    """Links of a spanning forest of the fingerprints, for pairs within the radius.

    With two different blocks, only pairs across them count; `right` is then the
    other block, else `left` itself. Grows one tree after another; a fingerprint
    that has been reached is never compared as a target again.
    """
    links, both = [], right is not left
    free = [np.arange(len(left)), np.arange(len(right))] if both else [np.arange(len(left))]
    sides = [left, right] if both else [left]
    while len(free[0]):
        start, free[0] = free[0][0], free[0][1:]
        todo = [(0, int(start))]
        while todo:
            side, at = todo.pop()
            other = 1 - side if both else 0
            rest = free[other]
            if len(rest):
                close = np.bitwise_count(sides[other][rest] ^ sides[side][at]) <= radius
                hits = rest[close]
                free[other] = rest[~close] if len(hits) else rest
                links.extend((int(sides[side][at]), int(sides[other][h])) for h in hits)
                todo.extend((other, int(h)) for h in hits)
    return links


def _bucket_links(radius: int):
    """A function for mapInPandas over rows sorted by bucket: the links within each bucket."""

    def links_of(rows: pd.DataFrame) -> Iterator[tuple[int, int]]:
        keys = rows[["mask", "masked", "low", "high"]].to_numpy()
        cuts = np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1
        starts, ends = np.r_[0, cuts], np.r_[cuts, len(rows)]
        prints, blocks = rows["print"].to_numpy().view(np.uint64), rows["block"].to_numpy()
        for i in np.flatnonzero(ends - starts > 1):
            part, of = prints[starts[i]:ends[i]], blocks[starts[i]:ends[i]]
            low, high = keys[starts[i], 2:]
            if low == high:
                yield from forest(part, part, radius)
            else:
                yield from forest(part[of == low], part[of == high], radius)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def out(rows):
            pairs = np.array(list(links_of(rows)), dtype=np.uint64).reshape(-1, 2).view(np.int64)
            return pd.DataFrame({"a": pairs[:, 0], "b": pairs[:, 1]})

        held = []
        for rows in batches:
            if not len(rows):
                continue
            last = (rows[["mask", "masked", "low", "high"]] == rows[["mask", "masked", "low", "high"]].iloc[-1]).all(axis=1)
            if last.all() and held and (held[-1][["mask", "masked", "low", "high"]].iloc[-1]
                                        == rows[["mask", "masked", "low", "high"]].iloc[0]).all():
                held.append(rows)
                continue
            yield out(pd.concat([*held, rows[~last]]))
            held = [rows[last]]
        if held:
            yield out(pd.concat(held))

    return run


def near_duplicates(docs: DataFrame, shingle_words: int = 3, radius: int = 3, bucket_rows: int = 8192) -> DataFrame:
    """(doc_id, fingerprint, component_id) per row of (doc_id, text).

    Fingerprints link if at most `radius` bits differ; component_id is the
    smallest doc_id that can be reached. Texts without words (null, empty,
    white space) have fingerprint 0 and are linked like others. Rows that
    repeat are each returned. Rows without doc_id get the component of their
    fingerprint but add no links of their own. Other columns are ignored.
    """

    def prints(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            values = np.array([fingerprint(t, shingle_words) for t in rows["text"]], dtype=np.uint64)
            yield pd.DataFrame({"doc_id": rows["doc_id"], "print": values.view(np.int64)})

    found = as_text(docs.select("doc_id", "text"), ["doc_id"]).mapInPandas(prints, "doc_id string, print long")
    found = stored(as_numbers(found, ["doc_id"]), "fingerprints")
    nodes = stored(found.groupBy("print").agg(F.min("doc_id").alias("first_doc")), "distinct-fingerprints")

    masks = covering_masks(radius)
    signed = [m - (1 << BITS) if m >> (BITS - 1) else m for m in masks]
    tables = nodes.select("print", F.posexplode(F.array(*[F.lit(m).cast("long") for m in signed])).alias("mask", "keep"))
    tables = tables.select("mask", F.col("print").bitwiseAND(F.col("keep")).alias("masked"), "print")
    sizes = tables.groupBy("mask", "masked").agg(F.count("*").alias("size")).where("size > 1")
    blocks = F.ceil(F.col("size") / bucket_rows).cast("int")
    block = F.pmod(F.xxhash64("print"), blocks).cast("int")
    pairs = (tables.join(sizes, ["mask", "masked"]).withColumn("block", block)
             .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
             .select("mask", "masked", F.least("block", "other").alias("low"),
                     F.greatest("block", "other").alias("high"), "block", "print"))
    bucket = ["mask", "masked", "low", "high"]
    links = pairs.repartition(*bucket).sortWithinPartitions(*bucket).mapInPandas(_bucket_links(radius), "a long, b long")

    # Nodes of the graph are the smallest doc_ids of the fingerprints, so the smallest node names the component.
    first = nodes.where("first_doc is not null")
    ends = (links.distinct().join(first.select(F.col("print").alias("a"), F.col("first_doc").alias("doc_a")), "a")
            .join(first.select(F.col("print").alias("b"), F.col("first_doc").alias("doc_b")), "b")
            .select(F.col("doc_a").alias("a"), F.col("doc_b").alias("b")))
    groups = connected_components(ends).withColumnRenamed("node", "first_doc")
    named = nodes.join(groups, "first_doc", "left").select(
        "print", F.coalesce("component", "first_doc").alias("component_id"))
    return found.join(named, "print").select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def simhash_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its SimHash fingerprint and the smallest id among its near duplicates."""
    return near_duplicates(documents(spark, folder))
