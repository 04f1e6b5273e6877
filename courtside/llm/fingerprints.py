"""Document fingerprints by consistent weighted sampling.

A text is a set of different words, each weighted by its number of letters. A
sample draws one word and a rounded weight of it, from gamma-distributed
variates that only depend on the word and the sample's number. Two texts draw
the same with a probability equal to their generalised Jaccard similarity: the
weight of the words in both over the weight of the words in either.

Words are dealt by hash into bins, and each bin has samples of its own. So a
word is weighed for 8 samples instead of all 64; the mean over the bins is
close to the similarity of the whole texts. The share of equal samples estimates it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtside.llm.common import ascii_lower

BINS, SAMPLES = 8, 8
DIGITS = 4
EMPTY = "-" * DIGITS * SAMPLES
# Runs of ASCII characters that are neither letters nor digits separate words.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
BITS = 24


def uniform(bits: Column, at: int, width: int = BITS) -> Column:
    """A number between 0 and 1, both excluded, from some of 64 random bits."""
    return (F.shiftrightunsigned(bits, at).bitwiseAND((1 << width) - 1) + F.lit(0.5)) * F.lit(1 / (1 << width))


def sample_value(word: Column, log_weight: Column, sample: int) -> Column:
    """What a weighted word offers in a sample; the smallest offer of a text is drawn.

    Equal offers come from the same word and the same rounded weight. The value is the logarithm of
    c / (y exp(r)), with y = exp(r (t - b)) and t = floor(log weight / r + b), for r and c of shape 2 and a uniform b.
    """
    first, second = F.xxhash64(word, F.lit(2 * sample)), F.xxhash64(word, F.lit(2 * sample + 1))
    r = -F.log(uniform(first, 0) * uniform(first, BITS))
    log_c = F.log(-F.log(uniform(second, 0) * uniform(second, BITS)))
    b = uniform(first, 2 * BITS, 16)
    return log_c - r * (F.floor(log_weight / r + b) - b + 1)


def fingerprints(docs: DataFrame, keys: list[str]) -> DataFrame:
    """The columns `keys` and the fingerprint of `text`: four digits for each of 64 samples.

    The digits are hexadecimal; a bin without words has dashes. Equal texts have equal fingerprints, as have texts of the
    same words in another order. Null texts are empty, and texts without a word have dashes only.
    Rows that are equal in all keys count as one document with the words of all of them.
    """
    held = [f"key{i}" for i in range(len(keys))]
    words = F.explode(F.array_distinct(F.split(ascii_lower(F.coalesce("text", F.lit(""))), BETWEEN_WORDS)))
    words = docs.select(*[F.col(k).alias(h) for k, h in zip(keys, held)], words.alias("word"))
    # The empty word, which stands beside separators at either end of a text, offers nothing.
    words = words.select(*held, F.xxhash64("word").alias("word"), F.log(F.nullif(F.char_length("word"), F.lit(0))).alias("log_weight"))
    drawn = words.groupBy(*held, F.pmod("word", F.lit(BINS)).cast("int").alias("bin")).agg(
        *[F.min(sample_value(F.col("word"), F.col("log_weight"), i).cast("float")).alias(f"s{i}") for i in range(SAMPLES)])
    digits = [F.lpad(F.hex(F.xxhash64(f"s{i}").bitwiseAND((1 << 4 * DIGITS) - 1)), DIGITS, "0") for i in range(SAMPLES)]
    bins = drawn.select(*held, "bin", F.when(F.col("s0").isNotNull(), F.lower(F.concat(*digits))).otherwise(EMPTY).alias("digits"))
    found = F.map_from_entries(F.collect_list(F.struct("bin", "digits")))
    whole = F.concat(*[F.coalesce(F.try_element_at("found", F.lit(i)), F.lit(EMPTY)) for i in range(BINS)])
    return bins.groupBy(*held).agg(found.alias("found")).select(*[F.col(h).alias(k) for k, h in zip(keys, held)], whole.alias("fingerprint"))


def likeness(a: Column, b: Column) -> Column:
    """Estimated similarity of the texts of two fingerprints, from 0 to 1; texts without words are alike."""
    part = lambda text, i: F.substring(text, i * DIGITS + 1, F.lit(DIGITS))
    places = F.sequence(F.lit(0), F.lit(BINS * SAMPLES - 1))
    used = F.filter(places, lambda i: (part(a, i) != "-" * DIGITS) | (part(b, i) != "-" * DIGITS))
    same = F.filter(used, lambda i: part(a, i) == part(b, i))
    return F.coalesce(F.try_divide(F.size(same).cast("double"), F.size(used)), F.when(a.isNotNull() & b.isNotNull(), 1.0))
