"""Packing of tokenised documents into training sequences by bin completion.

Only lengths matter for packing, so texts become narrow rows of pieces first.
Pieces are dealt into groups of bounded size, and each group is packed on its
own; at most the last sequence of a group is badly filled.

Bin completion fills one sequence at a time around the largest piece left. It
enumerates fillings of the remaining room that no other filling dominates, goes
back when the waste so far can't beat the best packing known, and starts from a
best-fit-decreasing packing as that incumbent.
"""

from __future__ import annotations

import functools
import os
import unicodedata
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.llm.common import as_numbers, as_text, documents, stored

END = np.array([1], dtype="<u4").tobytes()


class WordIds:
    """Token ids of texts, remembering those of words.

    For a tokenizer that drops white space and never joins what it separates,
    the ids of a text are those of its space-separated parts in order.
    """

    def __init__(self, path: str, most_words: int = 1_000_000):
        from tokenizers import Tokenizer

        self.tokenizer, self.most_words = Tokenizer.from_file(path), most_words
        self.known: dict[str, bytes] = {"": b""}

    def _ids(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()

    def _learn_letters(self, words: list[str]) -> None:
        """Words of letters only, encoded together; each is one unit of the tokenizer."""
        if not words:
            return
        encoded = self.tokenizer.encode(" ".join(words), add_special_tokens=False)
        units = np.array(encoded.word_ids, dtype=np.int64)
        cuts = np.flatnonzero(np.diff(units)) + 1
        if len(cuts) + 1 != len(words):
            self.known.update((w, self._ids(w)) for w in words)
            return
        ids = np.array(encoded.ids, dtype="<u4").tobytes()
        ends = [0, *(4 * cuts).tolist(), len(ids)]
        self.known.update(zip(words, map(ids.__getitem__, map(slice, ends, ends[1:]))))

    def encode(self, text: str) -> bytes:
        """The ids of a text as little-endian unsigned 32-bit integers."""
        words, known = text.replace("\n", " ").split(" "), self.known
        new = set(words).difference(known)
        if new:
            if len(known) > self.most_words:
                known.clear()
                known[""] = b""
                new = set(words).difference(known)
            bare = {}
            for w in new:
                core, mark = (w[:-1], w[-1]) if w[-1] in ".," else (w, "")
                # Some letters become a letter and a mark, which the tokenizer joins with what follows.
                if core.isalpha() and (core.isascii() or unicodedata.normalize("NFC", core.lower()).isalpha()):
                    bare[w] = (core.lower() if core.isascii() else core), mark
            self._learn_letters(list({core for core, _ in bare.values()}.difference(known)))
            marks = {mark: self._ids(mark) if mark else b"" for mark in ("", ".", ",")}
            for w in new:
                known[w] = known[bare[w][0]] + marks[bare[w][1]] if w in bare else self._ids(w)
        return b"".join(map(known.__getitem__, words))


@functools.cache
def word_ids(path: str) -> WordIds:
    """One encoder per worker process and tokenizer file."""
    return WordIds(path)


def token_pieces(docs: DataFrame, tokenizer: str, room: int = 4096, end: bytes = END) -> DataFrame:
    """Pieces of at most `room` tokens: (doc_id, piece, start, length, ids_crc32, ids as binary).

    A document is its ids followed by the end token; null texts count as empty
    and so are one piece with the end token alone. Only documents longer than
    `room` are cut. Drop the column `ids` if it isn't needed. `tokenizer` is a
    file that every machine has. Repeated rows are each returned.
    """

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = word_ids(tokenizer)
        for rows in batches:
            out = []
            for doc, text in zip(rows["doc_id"], rows["text"]):
                ids = encoder.encode(text or "") + end
                for piece, at in enumerate(range(0, len(ids), 4 * room)):
                    part = ids[at:at + 4 * room]
                    out.append((doc, piece, at // 4, len(part) // 4, zlib.crc32(part), part))
            yield pd.DataFrame(out, columns=["doc_id", "piece", "start", "length", "ids_crc32", "ids"])

    return as_numbers(as_text(docs.select("doc_id", "text"), ["doc_id"]).mapInPandas(
        cut, "doc_id string, piece int, start long, length long, ids_crc32 long, ids binary"), ["doc_id"])


class Lengths:
    """The lengths still to be packed, with a bit mask to find the largest one below a limit."""

    def __init__(self, lengths: np.ndarray, room: int):
        self.left = np.bincount(lengths, minlength=room + 1).tolist()
        self.mask = sum(1 << n for n, count in enumerate(self.left) if count)

    def largest(self, limit: int) -> int:
        return (self.mask & ((2 << limit) - 1)).bit_length() - 1 if limit > 0 else -1

    def take(self, n: int) -> None:
        self.left[n] -= 1
        if not self.left[n]:
            self.mask ^= 1 << n

    def give(self, n: int) -> None:
        if not self.left[n]:
            self.mask ^= 1 << n
        self.left[n] += 1


def best_fit(lengths: np.ndarray, room: int) -> list[list[int]]:
    """Best-fit-decreasing packing: each length goes where it leaves the least room."""
    bins, by_room = [], [[] for _ in range(room + 1)]
    open_rooms = 0
    for n in np.sort(lengths)[::-1].tolist():
        fitting = open_rooms >> n
        if fitting:
            space = n + (fitting & -fitting).bit_length() - 1
            at = by_room[space].pop()
            if not by_room[space]:
                open_rooms ^= 1 << space
        else:
            space, at = room, len(bins)
            bins.append([])
        bins[at].append(n)
        rest = space - n
        if rest:
            if not by_room[rest]:
                open_rooms |= 1 << rest
            by_room[rest].append(at)
    return bins


def fillings(lengths: Lengths, room: int, tries: int = 64) -> list[tuple[int, list[int]]]:
    """Undominated fillings (waste, lengths) of some room, least waste first.

    A filling is dominated if a length left over fits into its waste, or fits in
    place of a smaller length that it uses. At most `tries` fillings are made;
    an exact one ends the search.
    """
    found: list[tuple[int, list[int]]] = []
    made = 0

    def fill(space: int, top: int, used: list[int]) -> bool:
        nonlocal made
        n = lengths.largest(min(space, top))
        if n <= 0:
            made += 1
            if lengths.largest(space) <= 0 and not any(lengths.largest(u + space) > u for u in set(used)):
                found.append((space, used))
            return space == 0 or made >= tries
        while n > 0:
            lengths.take(n)
            done = fill(space - n, n, [*used, n])
            lengths.give(n)
            if done:
                return True
            n = lengths.largest(n - 1)
        return False

    fill(room, room, [])
    return sorted(found, key=lambda f: (f[0], [-n for n in f[1]])) or [(room, [])]


def bin_completion(lengths: np.ndarray, room: int, extra_steps: int = 2000) -> list[list[int]]:
    """Pack lengths into few bins: the best found by branch and bound within its steps, or best fit."""
    best = best_fit(lengths, room)
    total, least = int(lengths.sum()), -(-int(lengths.sum()) // room)
    if len(best) == least:
        return best
    left, path, waste, steps = Lengths(lengths, room), [], 0, len(best) + extra_steps
    while steps and len(best) > least:
        steps -= 1
        top = left.largest(room)
        if top <= 0:
            best = [used for _, used, _ in path]
        else:
            left.take(top)
            choices = [(w, [top, *used]) for w, used in fillings(left, room - top)]
            left.give(top)
            path.append((0, [], iter(choices)))
        # Take the next choice whose waste can still beat the best packing; go back where none is left.
        while path:
            lost, used, choices = path.pop()
            waste -= lost
            for n in used:
                left.give(n)
            lost, used = next(choices, (None, None))
            if used is not None and waste + lost <= (len(best) - 1) * room - total:
                for n in used:
                    left.take(n)
                waste += lost
                path.append((lost, used, choices))
                break
        if not path:
            break
    return best


def pack_pieces(pieces: DataFrame, room: int = 4096, group_rows: int = 50_000) -> DataFrame:
    """Add sequence_id and offset to rows of (doc_id, piece, length, ...).

    No sequence holds more than `room` tokens, and offsets have no gaps. Groups
    of about `group_rows` pieces, dealt by hash, are packed separately. Lengths
    must be from 1 to `room`. An empty table stays empty.
    """
    groups = max(1, -(-pieces.count() // group_rows))
    out = [c for c in pieces.columns if c not in ("sequence_id", "offset", "_group")]

    def pack(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["length", "doc_id", "piece"], ascending=[False, True, True], ignore_index=True)
        lengths = rows["length"].to_numpy()
        bins = bin_completion(lengths, room)
        sizes = np.array([len(b) for b in bins])
        flat = np.concatenate([np.array(b) for b in bins])
        sequence = np.repeat(np.arange(len(bins)), sizes)
        end = np.cumsum(flat)
        offset = end - flat - np.repeat((end - flat)[np.cumsum(sizes) - sizes], sizes)
        order = np.argsort(-flat, kind="stable")  # the k-th largest length is the k-th row
        return rows.assign(sequence_id=sequence[order] + (int(rows["_group"].iloc[0]) << 32),
                           offset=offset[order])[[*out, "sequence_id", "offset"]]

    dealt = pieces.select(*out, F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups)).alias("_group"))
    dealt = as_text(dealt, ["doc_id"])
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in dealt.drop("_group").schema)
    return as_numbers(dealt.groupBy("_group").applyInPandas(pack, f"{schema}, sequence_id long, offset long"), ["doc_id"])


def packed_documents(docs: DataFrame, tokenizer: str, room: int = 4096) -> DataFrame:
    """Pieces of documents with their places in sequences; ids are dropped after their checksum is taken."""
    return pack_pieces(stored(token_pieces(docs, tokenizer, room).drop("ids"), "pieces"), room)


def default_tokenizer() -> str:
    """The lower-casing word tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packing_job(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into sequences of up to 4096 tokens."""
    return packed_documents(documents(spark, folder), default_tokenizer())
