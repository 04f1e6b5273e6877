"""Licences of files, from texts and notices in them or from the licence file of the nearest directory above.

Licence texts and notices are templates. A template's rarest words mark the
places in a file where it may stand; the words around each such place, as many
as the template has, are compared with it by TF-IDF cosine. So many of its words
are marks that words without any of them can't be similar enough. Line breaks, comment marks and the length of a file thus don't matter,
and a notice is found inside a longer line too.

A file without a match of its own takes the licence of the closest directory on
its path that has a licence file. Directories are joined, not single files.
"""

from __future__ import annotations

import re
from collections import Counter
from math import log, sqrt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.llm.common import documents, stored
from courtside.llm.license_texts import NOTICES, TEXTS

PARTS = 32  # of a directory's files, when they meet its licence


def words_of(text: Column) -> Column:
    """Lower-case runs of letters and digits."""
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+", -1), "")


def template_words(text: str) -> list[str]:
    """The same words of a template."""
    return re.findall(r"[^\W_]+", text.lower())


def _windows(words: Column, anchors: list[tuple[str, int, int, int]], terms: list[str]) -> Column:
    """Places of templates in a file: (template, start, size, known), with the words that some template has.

    An anchor is (word, template, its position there, the template's length).
    """
    places = F.array(*[F.struct(F.lit(w).alias("word"), F.lit(t).alias("template"), F.lit(at).alias("at"), F.lit(n).alias("n"))
                       for w, t, at, n in anchors])
    marks = sorted({w for w, *_ in anchors})
    hits = F.filter(F.transform(words, lambda w, i: F.struct(w.alias("word"), i.alias("i"))), lambda h: h["word"].isin(marks))
    # Anchors of one template that stand as they do there name the same place.
    starts = F.array_distinct(F.flatten(F.transform(hits, lambda h: F.transform(
        F.filter(places, lambda p: p["word"] == h["word"]),
        lambda p: F.struct(p["template"].alias("template"), (h["i"] - p["at"]).alias("start"), p["n"].alias("n"))))))

    def window(s: Column) -> Column:
        found = F.slice(words, F.greatest(s["start"], F.lit(0)) + 1, s["n"] + F.least(s["start"], F.lit(0)))
        return F.struct(s["template"].alias("template"), s["start"].alias("start"), F.size(found).alias("size"),
                        F.filter(found, lambda w: w.isin(terms)).alias("known"))

    return F.when(F.arrays_overlap(words, F.array(*[F.lit(w) for w in marks])), F.transform(starts, window))


def file_licenses(files: DataFrame, texts: list[tuple[str, str]] = TEXTS, notices: list[tuple[str, str]] = NOTICES,
                  least: float = 0.75, license_file: str = r"(?i)^(licen[cs]e|copying|notice)") -> DataFrame:
    """(path, license, score, found_in) for every row of (path, text).

    found_in is `file` for a file's own text or notice, else the directory
    whose licence file covers it (empty for the top), else null. The best match
    of at least `least` wins; ties go to the later name. Licence files are those
    that hold a licence text, and those with a notice whose name matches
    `license_file`. If those of a directory disagree, it gives no licence, and
    none from further above. Document frequencies are counted over all files;
    words that no template has weigh as much as the rarest.

    Null or empty texts have no licence of their own; a null path has no
    directory above it. Repeated rows are each returned, other columns are ignored.
    """
    spark = files.sparkSession
    templates = [(name, template_words(text)) for name, text in [*texts, *notices]]
    terms = sorted({w for _, words in templates for w in words})
    # The empty word stands for every file.
    held = files.select(F.explode(F.array_append(F.array_intersect(
        words_of(F.col("text")), F.array(*[F.lit(t) for t in terms])), "")).alias("word"))
    seen = {r.word: r["count"] for r in held.groupBy("word").count().collect()}  # one row per template word at most
    total = seen.pop("", 0)
    idf = {t: log((1 + total) / (1 + seen.get(t, 0))) + 1 for t in terms}

    anchors, weights = [], []
    for number, (_, words) in enumerate(templates):
        counts = Counter(words)
        length = sqrt(sum((n * idf[w]) ** 2 for w, n in counts.items()))
        rest = length ** 2
        for word in sorted(counts, key=lambda w: (-idf[w], w)):
            if rest < (least * length) ** 2:  # the cosine of all words from here on stays below `least`
                break
            rest -= (counts[word] * idf[word]) ** 2
            if word in seen:
                anchors.append((word, number, words.index(word), len(words)))
        weights += [(number, w, n * idf[w] ** 2 / length) for w, n in counts.items()]
    windows = _windows(F.col("words"), anchors, terms) if anchors else F.lit(None).cast(
        "array<struct<template:int,start:int,size:int,known:array<string>>>")
    rows = stored(files.select("path", words_of(F.col("text")).alias("words")).select(
        F.monotonically_increasing_id().alias("row"), "path", windows.alias("windows")), "license-places")

    weight = spark.createDataFrame(weights, "template int, word string, weight double")
    rarity = spark.createDataFrame(list(idf.items()), "word string, idf double")
    name = spark.createDataFrame([(i, n, i < len(texts)) for i, (n, _) in enumerate(templates)], "template int, license string, whole boolean")
    place = ["row", "template", "start", "size"]
    own = (rows.select("row", F.explode("windows").alias("x")).select("row", "x.*").repartition("row")
           .select(*place, F.explode("known").alias("word")).groupBy(*place, "word").agg(F.count("*").alias("n"))
           .join(F.broadcast(rarity), "word").join(F.broadcast(weight), ["template", "word"], "left")
           .groupBy(*place).agg(F.sum(F.col("n") * F.col("weight")).alias("dot"), F.sum("n").alias("known"),
                                F.sum((F.col("n") * F.col("idf")) ** 2).alias("square"))
           .withColumn("score", F.round(F.col("dot") / F.sqrt(
               F.col("square") + (F.col("size") - F.col("known")) * (log(1 + total) + 1) ** 2), 6))
           .where(F.col("score") >= least).join(F.broadcast(name), "template")
           .groupBy("row").agg(F.max(F.struct("score", "license", "whole")).alias("own")))
    folder, base = F.regexp_extract("path", r"(?s)^(.*)/[^/]*$", 1), F.element_at(F.split("path", "/"), -1)
    # Three branches read the matches below, so they are worked out once.
    found = stored(rows.select("row", "path", folder.alias("folder"), base.alias("base")).join(own, "row", "left"), "own-licenses")

    one = F.min("own.license") == F.max("own.license")
    covered = (found.where(F.col("own").isNotNull() & F.col("folder").isNotNull() & (F.col("own.whole") | F.col("base").rlike(license_file)))
               .groupBy(F.col("folder").alias("above"))
               .agg(F.when(one, F.struct(F.max("own.license").alias("license"), F.max("own.score").alias("score"))).alias("given")))
    steps = F.split("folder", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(steps)), lambda n: F.array_join(F.slice(steps, 1, n), "/"))
    nearest = (found.where("own is null and folder is not null").select("folder").distinct()
               .select("folder", F.explode(F.array_distinct(above)).alias("above"))
               .join(covered, "above").groupBy("folder")
               .agg(F.max_by(F.struct("above", "given"), F.length("above")).alias("cover")))
    # A directory may hold a large share of all files, so they meet its licence in parts.
    nearest = nearest.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))))
    return found.withColumn("part", F.pmod(F.xxhash64("row"), F.lit(PARTS)).cast("int")).join(nearest, ["folder", "part"], "left").select(
        "path", F.when(F.col("own").isNotNull(), F.col("own.license")).otherwise(F.col("cover.given.license")).alias("license"),
        F.when(F.col("own").isNotNull(), F.col("own.score")).otherwise(F.col("cover.given.score")).alias("score"),
        F.when(F.col("own").isNotNull(), "file").when(F.col("cover.given").isNotNull(), F.col("cover.above")).alias("found_in"))


def license_scan_job(spark: SparkSession, folder: str) -> DataFrame:
    """Licences of all documents; a document that is itself a licence text speaks for its source."""
    source = F.coalesce("source", F.concat(F.lit("none-"), F.col("doc_id")))
    files = documents(spark, folder).select(F.concat_ws("/", source, F.col("doc_id")).alias("path"), "text")
    return file_licenses(files).select(
        F.regexp_extract("path", "(-?[0-9]+)$", 1).try_cast("long").alias("doc_id"), "path", "license", "score", "found_in")
