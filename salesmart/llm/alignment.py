"""Alignment of two tokenizers: which tokens of the one cover the same bytes as which of the other."""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.shared import SharedTables, most_frequent, packed, sum_keys, text_slices, unpacked

# How byte-level vocabularies of this kind part a text before they merge bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Most frequent pairs of ids whose counts every task holds.
HELD_PAIRS = 500_000
# Steps from the middle of an interval before all of its ends are looked up at once.
NEAR = 12


@dataclass
class BytePairs:
    """A byte-level vocabulary, read from a file of the ``tokenizers`` library; strings of special tokens are plain text."""

    ranks: dict[bytes, int]

    @classmethod
    def load(cls, path: str) -> BytePairs:
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        # printable stand-ins for all bytes, as such files spell them: the others follow from 256 on
        plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
        letters = {chr(byte): byte for byte in plain}
        letters |= {chr(256 + i): byte for i, byte in enumerate(sorted(set(range(256)) - set(plain)))}
        special = {token["content"] for token in content["added_tokens"]}
        return cls({bytes(letters[letter] for letter in token): i for token, i in content["model"]["vocab"].items()
                    if token not in special})

    @cached_property
    def encoding(self):
        import tiktoken

        return tiktoken.Encoding("byte pairs", pat_str=SPLIT, mergeable_ranks=self.ranks, special_tokens={})

    @cached_property
    def tokens(self) -> list[bytes]:
        out = [b""] * (max(self.ranks.values()) + 1)
        for token, i in self.ranks.items():
            out[i] = token
        return out

    def encode(self, texts: list[str]) -> list[list[int]]:
        """Ids of each text behind a blank."""
        return [self.encoding.encode_ordinary(" " + text) for text in texts]

    def __getstate__(self):
        return {"ranks": self.ranks}


@dataclass
class Pieces:
    """A vocabulary of the ``sentencepiece`` library, as the content of its file."""

    content: bytes

    @classmethod
    def load(cls, path: str) -> Pieces:
        with open(path, "rb") as file:
            return cls(file.read())

    @cached_property
    def model(self):
        from sentencepiece import SentencePieceProcessor

        return SentencePieceProcessor(model_proto=self.content)

    @cached_property
    def tokens(self) -> list[bytes]:
        return [bytes([int(self.model.id_to_piece(i)[3:5], 16)]) if self.model.is_byte(i)
                else self.model.id_to_piece(i).replace("▁", " ").encode() for i in range(self.model.get_piece_size())]

    def encode(self, texts: list[str]) -> list[list[int]]:
        """Ids of each text; the vocabulary adds the blank itself."""
        return self.model.encode(texts, num_threads=1)

    def __getstate__(self):
        return {"content": self.content}


def common_cuts(first: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How many tokens of either side lie before each offset at which tokens of both end.

    ``first`` and ``second`` are the ends of the tokens and have the last one in common. Divide and conquer: each
    interval is cut at the common end nearest to its middle, which bisection finds, and both halves go on. An interval
    without a common end inside is a group. All intervals of one depth are worked on at once.
    """
    a0, a1, b0, b1 = (np.array([x]) for x in (0, len(first), 0, len(second)))
    cuts = [(a1, b1)]

    def look(at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        place = np.searchsorted(second, first[at])
        return second[place] == first[at], place

    while len(a0):
        divisible = (a1 - a0 > 1) & (b1 - b0 > 1)
        a0, a1, b0, b1 = a0[divisible], a1[divisible], b0[divisible], b1[divisible]
        a_cut, b_cut = np.zeros(len(a0), np.int64), np.zeros(len(a0), np.int64)
        left = np.arange(len(a0))
        for step in range(2 * NEAR):
            at = (a0[left] + a1[left]) // 2 - 1 + (step + 1) // 2 * (1 if step % 2 else -1)
            inside = (at >= a0[left]) & (at < a1[left] - 1)
            hit, place = look(np.where(inside, at, 0))
            hit &= inside
            a_cut[left[hit]], b_cut[left[hit]] = at[hit] + 1, place[hit] + 1
            left = left[~hit & (a1[left] - a0[left] > step)]
            if not len(left):
                break
        for i in left:  # long intervals with no common end near the middle
            hit, place = look(np.arange(a0[i], a1[i] - 1))
            if hit.any():
                found = np.nonzero(hit)[0]
                best = found[np.abs(found - len(hit) // 2).argmin()]
                a_cut[i], b_cut[i] = a0[i] + best + 1, place[best] + 1
        cut = a_cut > 0
        a0, a1, b0, b1, a_cut, b_cut = (x[cut] for x in (a0, a1, b0, b1, a_cut, b_cut))
        cuts.append((a_cut, b_cut))
        a0, a1 = np.concatenate([a0, a_cut]), np.concatenate([a_cut, a1])
        b0, b1 = np.concatenate([b0, b_cut]), np.concatenate([b_cut, b1])
    return np.sort(np.concatenate([a for a, _ in cuts])), np.sort(np.concatenate([b for _, b in cuts]))


@dataclass
class Aligned:
    """Ids of several texts on both sides and their common cuts; texts without tokens have none."""

    ids: tuple[np.ndarray, np.ndarray]
    ends: tuple[np.ndarray, np.ndarray]  # of the tokens, in bytes from the first text on
    cuts: tuple[np.ndarray, np.ndarray]
    bounds: tuple[np.ndarray, np.ndarray]  # tokens before each text, and all

    def links(self) -> tuple[np.ndarray, np.ndarray]:
        """Places of the tokens of each overlapping pair: one pair ends wherever a token of either side does."""
        ends = np.union1d(*self.ends)
        return np.searchsorted(self.ends[0], ends), np.searchsorted(self.ends[1], ends)


def align(texts: list[str | None], first, second) -> Aligned:
    """Align texts that both vocabularies restore to the text behind a blank; others get no tokens."""
    given = [text or "" for text in texts]
    found = []
    for text, a, b in zip(given, first.encode(given), second.encode(given)):
        whole = (" " + text).encode("utf-8", "replace")
        same = text and (b"".join(map(first.tokens.__getitem__, a)) == whole == b"".join(map(second.tokens.__getitem__, b)))
        found.append((a, b) if same else ((), ()))
    ids = tuple(np.array([i for pair in found for i in pair[side]], np.int64) for side in (0, 1))
    size = [np.array([len(token) for token in side.tokens]) for side in (first, second)]
    ends = tuple(np.cumsum(size[side][ids[side]]) for side in (0, 1))
    bounds = tuple(np.cumsum([0, *(len(pair[side]) for pair in found)]) for side in (0, 1))
    cuts = common_cuts(*ends) if len(ids[0]) else (np.empty(0, np.int64),) * 2
    return Aligned(ids, ends, cuts, bounds)


def aligned_groups(docs: DataFrame, first, second) -> DataFrame:
    """``doc_id, groups``: for each of ``docs(doc_id, text)`` the ids of both sides, group by group.

    A group is the smallest stretch of bytes that whole tokens of both vocabularies cover. Null and empty texts
    and texts that a vocabulary doesn't restore have no groups.
    """

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in text_slices(frames):
            found = align(part["text"].tolist(), first, second)
            sides = [np.split(ids, cuts[:-1]) for ids, cuts in zip(found.ids, found.cuts)]
            end = np.searchsorted(found.cuts[0], found.bounds[0], "right")
            groups = [{"first": a, "second": b} for a, b in zip(*sides)]
            yield pd.DataFrame({"doc_id": part["doc_id"].astype("Int64"), "groups": [groups[a:b] for a, b in zip(end, end[1:])]})

    return docs.select("doc_id", "text").mapInPandas(
        run, "doc_id long, groups array<struct<first: array<long>, second: array<long>>>")


def alignment_counts(docs: DataFrame, first, second, held_pairs: int = HELD_PAIRS) -> DataFrame:
    """How well the tokens of each of ``docs(doc_id, text)`` match between two vocabularies, as seen over all texts.

    Two tokens are linked if they overlap. Returns one row per input row: ``doc_id, n_a, n_b, n_groups, n_links, n_best,
    count_sum, groups_sha256``. ``count_sum`` adds up how often each link's pair of ids is linked in all texts; ``n_best`` counts the links whose
    pair is the most frequent one of its second id. The digest is that of the groups as
    ``a1,a2|b1;a3|b2,b3``. Texts without groups have zeros and an empty digest. Repeated rows each count; very long
    texts are read whole by one task; other columns are ignored. ``held_pairs`` bounds what tasks hold and changes no result.
    """
    tables = SharedTables(docs.sparkSession)

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        size = len(first.tokens)
        # each id with what follows it: ',' or '|' behind one of the first side, ',' or ';' behind one of the second
        spelled = [b"%d%b" % (i, end) for ends, side in ((b",|", first), (b",;", second))
                   for i in range(len(side.tokens)) for end in (ends[:1], ends[1:])]
        for part in text_slices(frames, 500_000):
            found = align(part["text"].tolist(), first, second)
            (ids_a, ids_b), (cuts_a, cuts_b), (from_a, from_b) = found.ids, found.cuts, found.bounds
            code = np.empty(len(ids_a) + len(ids_b), np.int64)
            last_a, last_b = np.zeros(len(ids_a), np.int64), np.zeros(len(ids_b), np.int64)
            last_a[cuts_a - 1] = last_b[cuts_b - 1] = 1
            group_a, group_b = np.cumsum(last_a) - last_a, np.cumsum(last_b) - last_b
            code[np.arange(len(ids_a)) + np.append(0, cuts_b)[group_a]] = 2 * ids_a + last_a
            code[np.arange(len(ids_b)) + (cuts_a[group_b] if len(ids_b) else 0)] = 2 * (size + ids_b) + last_b
            code = code.tolist()
            a, b = found.links()
            pairs = ids_a[a] * len(second.tokens) + ids_b[b]
            from_link = np.searchsorted(a, from_a)
            groups = np.searchsorted(cuts_a, from_a, "right")
            out = []
            for i in range(len(part)):
                start, end = from_a[i] + from_b[i], from_a[i + 1] + from_b[i + 1]
                text = b"".join(map(spelled.__getitem__, code[start:end]))[:-1]
                pair, times = np.unique(pairs[from_link[i]:from_link[i + 1]], return_counts=True)
                out.append((hashlib.sha256(text).hexdigest() if text else "", packed(np.diff(pair, prepend=0)), packed(times)))
            yield pd.DataFrame(out, columns=["groups_sha256", "pairs", "times"]).assign(
                doc_id=part["doc_id"].astype("Int64").array, n_a=np.diff(from_a), n_b=np.diff(from_b), n_groups=np.diff(groups),
                n_links=np.diff(from_link))

    texts = tables.keep(docs.select("doc_id", "text").mapInPandas(
        run, "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, pairs binary, times binary")
        .withColumn("row", F.monotonically_increasing_id()))

    def pairs_of(frames: Iterator[pd.DataFrame]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for frame in frames:
            for start in range(0, len(frame), 200):
                rows = frame.iloc[start:start + 200]
                yield np.concatenate([np.cumsum(unpacked([p])) for p in rows["pairs"]]), unpacked(rows["times"])

    width = len(second.tokens)
    counts = tables.keep(sum_keys(texts.select("pairs", "times"), pairs_of))
    top = counts.groupBy((F.col("key") % width).alias("second")).agg(F.max("n").alias("top"))  # one row per id
    counts = tables.keep(counts.withColumn("second", F.col("key") % width).join(F.broadcast(top), "second")
                         .select("key", "n", (F.col("n") == F.col("top")).alias("best")))
    held = most_frequent(counts, held_pairs).toArrow().sort_by("key")
    keys, n, best = (np.append(held[name].to_numpy(), extra) for name, extra in (("key", 2 ** 62), ("n", 0), ("best", False)))

    def add_up(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            out = []
            for row, pairs, times in zip(frame["row"], frame["pairs"], frame["times"]):
                pairs, times = np.cumsum(unpacked([pairs])), unpacked([times])
                place = np.searchsorted(keys, pairs)
                known = keys[place] == pairs
                place, seen = place[known], times[known]
                out.append((row, int((n[place] * seen).sum()), int(seen[best[place].astype(bool)].sum()), pairs[~known], times[~known]))
            yield pd.DataFrame(out, columns=["row", "count_sum", "n_best", "keys", "times"])

    sums = tables.keep(texts.select("row", "pairs", "times").mapInPandas(
        add_up, "row long, count_sum long, n_best long, keys array<long>, times array<long>"))
    rest = (sums.select("row", F.explode(F.arrays_zip("keys", "times")).alias("pair")).select("row", "pair.times", F.col("pair.keys").alias("key"))
            .join(counts, "key").select("row", (F.col("n") * F.col("times")).alias("count_sum"),
                                        F.when(F.col("best"), F.col("times")).otherwise(0).alias("n_best")))
    sums = sums.select("row", "count_sum", "n_best").union(rest).groupBy("row").agg(
        F.sum("count_sum").alias("count_sum"), F.sum("n_best").alias("n_best"))
    return tables.finish(texts.join(sums, "row").select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum",
                                                        "groups_sha256"))
