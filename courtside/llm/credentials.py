"""Secrets in texts: single strong finds, and weak ones that their neighbours confirm.

A credential often has several parts: an access identifier, a secret and the
endpoint it opens. Strong patterns count on their own. Weak candidates (short
passwords, bare 40-character keys, user names, addresses) are everywhere, so
each is reported only if a complementary part lies within `reach` characters
of it in the same text.

The interval join of parts is one sorted pass per text in either direction,
which carries the nearest part seen so far; no pairs are formed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtside.llm.common import documents

VALUE = r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""

# kind, pattern, group whose length counts, its least length; in order of report
STRONG = [
    ("assign", r"((?i:password|passwd|secret|token|api_?key))" + VALUE, 2, 12),
    ("access", r"AKIA[A-Z0-9]+", 0, 18),
    ("hex", r"(?<![0-9a-f])[0-9a-f]{16,}", 0, 16),
]
WEAK = [
    ("short", r"((?i:password|passwd|secret|token|api_?key|pwd|passphrase))" + VALUE, 2, 4),
    ("key40", r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/]{0,39}[0-9])[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/=_-])", 0, 40),
    ("user", r"((?i:user|username|login|account|client_?id|access_?key_?id))" + VALUE, 2, 3),
    ("endpoint", r"""(?:https?|ftp|jdbc:[a-z]+|postgres|mysql|mongodb|redis|amqp)://[^\s"'<>]+""", 0, 10),
]
SECRETS, PARTNERS = ("assign", "hex", "short", "key40"), ("access", "user", "endpoint")
KINDS = [kind for kind, *_ in STRONG + WEAK]


def _finds(text: Column, number: int, kind: str, pattern: str, group: int, least: int) -> Column:
    """Matches of one pattern, with the length of the text between each and the one before it."""
    regex = F.lit(pattern)
    pairs = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, regex, F.lit(0)).alias("hit"))
    value = (lambda hit: F.regexp_extract(hit, pattern, group)) if group else (lambda hit: hit)
    finds = F.transform(pairs, lambda x, i: F.struct(
        F.lit(number).alias("kind"), i.alias("nth"), F.char_length(x["gap"]).alias("gap"),
        F.char_length(x["hit"]).alias("size"), (F.char_length(value(x["hit"])) >= least).alias("fits")))
    none = F.expr("cast(array() as array<struct<kind:int,nth:int,gap:int,size:int,fits:boolean>>)")
    return F.when(text.rlike(pattern), finds).otherwise(none)


def linked_credentials(docs: DataFrame, reach: int = 200) -> DataFrame:
    """Spans of secrets per row of (doc_id, text): strong ones, and weak ones with a complementary part near.

    Returns doc_id and `spans`, an array of (start, kind, end, strong) by start
    and then by the order of KINDS; positions are code points, end exclusive.
    Each pattern matches leftmost and without overlaps; matches that are too
    short are dropped after matching, and weak ones that lie within a strong one.

    A null text counts as empty and has an empty array. Repeated rows are
    returned as often as they come; other columns are ignored.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    finds = F.flatten(F.array(*[_finds(F.col("text"), n, *spec) for n, spec in enumerate(STRONG + WEAK)]))
    rows = (docs.select("doc_id", text.alias("text"))
            .select("doc_id", F.xxhash64("text").alias("text_hash"), F.explode_outer(finds).alias("x"))
            .select("doc_id", "text_hash", "x.*")
            .repartition("doc_id", "text_hash"))
    key = ["doc_id", "text_hash"]
    # Repeated rows have the same finds; they are told apart by a number within equal finds.
    rows = rows.withColumn("copy", F.row_number().over(Window.partitionBy(*key, "kind", "nth").orderBy("gap")))
    key.append("copy")
    so_far = Window.partitionBy(*key, "kind").orderBy("nth").rowsBetween(Window.unboundedPreceding, 0)
    rows = (rows.withColumn("end", F.sum(F.col("gap") + F.coalesce("size", F.lit(0))).over(so_far))
            .withColumn("start", F.col("end") - F.col("size")))

    number = {kind: n for n, kind in enumerate(KINDS)}
    fits = F.coalesce("fits", F.lit(False))
    strong = fits & (F.col("kind") < len(STRONG))
    secret = fits & F.col("kind").isin([number[k] for k in SECRETS])
    partner = fits & F.col("kind").isin([number[k] for k in PARTNERS])
    before = Window.partitionBy(*key).orderBy("start", "kind").rowsBetween(Window.unboundedPreceding, -1)
    after = Window.partitionBy(*key).orderBy(F.desc("start"), F.desc("kind")).rowsBetween(Window.unboundedPreceding, -1)

    def near(other: Column) -> Column:
        return F.coalesce(F.col("start") - F.max(F.when(other, F.col("end"))).over(before) <= reach, F.lit(False)) | \
            F.coalesce(F.min(F.when(other, F.col("start"))).over(after) - F.col("end") <= reach, F.lit(False))

    names = F.array(*[F.lit(k) for k in KINDS])
    # A short password that is part of a strong find says nothing new.
    inside = F.coalesce(F.max(F.when(strong, F.col("end"))).over(before) >= F.col("end"), F.lit(False))
    reported = strong | (~inside & ((secret & near(partner)) | (partner & near(secret))))
    return (rows.withColumn("strong", strong).withColumn("reported", reported)
            .groupBy(*key).agg(F.array_sort(F.collect_list(F.when(F.col("reported"), F.struct(
                "start", "kind", "end", "strong")))).alias("spans"))
            .select("doc_id", F.transform("spans", lambda s: F.struct(
                s["start"].alias("start"), F.get(names, s["kind"]).alias("kind"), s["end"].alias("end"),
                s["strong"].alias("strong"))).alias("spans")))


def credential_scan_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: counts of strong secrets, a digest of their spans, and all spans with the linked weak ones."""
    found = linked_credentials(documents(spark, folder))
    strong = F.filter("spans", lambda s: s["strong"])

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["strong"] & (s["kind"] == kind))).cast("long").alias(f"n_{kind}")

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    return found.select("doc_id", count("assign"), count("access"), count("hex"),
                        F.sha2(listed(strong).cast("binary"), 256).alias("base_sha256"),
                        listed(F.col("spans")).alias("spans"),
                        (F.size("spans") - F.size(strong)).cast("long").alias("n_linked"))
