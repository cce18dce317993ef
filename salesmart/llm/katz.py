"""Log probabilities of texts under a word bigram model with Katz backoff.

Every word and every pair of words of the training texts is counted. Pairs are dealt by their first
word to parts of bounded size; the task that owns a part counts them and answers every text that holds one.
Counts and backoff weights stay in partitioned tables that grow with the corpus; tasks hold only those of the most frequent words.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.llm.shared import SharedTables, by_group, count_keys, most_frequent, packed, text_slices, unpacked

# Most frequent words, which are numbered and whose counts every task holds; those of all others are joined.
CODE_BITS = 18
# Pairs of words that each make up more than this share of the tokens are counted ahead: a million at most.
HOT_SHARE = 0.001
# Pairs of words in one part, about.
PART_PAIRS = 1_000_000
# Counts up to this one are discounted.
DISCOUNTED = 5

END = np.array([0], np.int64)  # stands for the end of a text; words have negative hashes
_SIGN = np.int64(-2 ** 63)


def tokens(text: bytes | None) -> np.ndarray:
    """Hashes of a UTF-8 text's words, A-Z in lower case, and one end."""
    words = (text or b"").lower().split()
    if not words:
        return END
    hashes = pd.util.hash_array(np.array(words, dtype=object), categorize=False).view(np.int64)
    return np.concatenate([hashes | _SIGN, END])


def before(keys: np.ndarray) -> np.ndarray:
    """What precedes each token; a text begins as after an end."""
    return np.concatenate([keys[-1:], keys[:-1]])


def pair_keys(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """One key for each pair of codes: both numbers side by side, or a negative hash if either has none."""
    mixed = (first.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) ^ second.view(np.uint64)) * np.uint64(0xD6E8FEB86659FD93)
    mixed ^= mixed >> np.uint64(32)
    return np.where((first >= 0) & (second >= 0), first << CODE_BITS | second, mixed.view(np.int64) | _SIGN)


def good_turing(of_counts: dict[int, int]) -> np.ndarray:
    """What to multiply the counts 0 to ``DISCOUNTED`` with, from how many n-grams have each count.

    Katz's formula, which leaves higher counts alone. Where too few n-grams
    have a count for it to give a share between 0 and 1, half a count is taken off.
    """
    n = [of_counts.get(r, 0) for r in range(DISCOUNTED + 2)]
    share = np.ones(DISCOUNTED + 1)
    rest = (DISCOUNTED + 1) * n[-1] / n[1] if n[1] else 1.0
    for r in range(1, DISCOUNTED + 1):
        d = ((r + 1) * n[r + 1] / (r * n[r]) - rest) / (1 - rest) if n[r] and rest < 1 else 0.0
        share[r] = d if 0 < d < 1 else (r - 0.5) / r
    return share


def _discounted(counts: DataFrame) -> Column:
    """The discounted count of each row of a table of counts ``n``."""
    few = counts.where(F.col("n") <= DISCOUNTED + 1).groupBy("n").count().collect()
    share = good_turing({r["n"]: r["count"] for r in few})
    of_low = F.array(*map(F.lit, share.tolist()))[F.least("n", F.lit(DISCOUNTED)).cast("int")]
    return F.col("n") * F.when(F.col("n") <= DISCOUNTED, of_low).otherwise(1.0)


@dataclass
class Numbered:
    """The most frequent words, numbered by falling count, and what tasks need to know of them."""

    keys: np.ndarray  # sorted
    number: np.ndarray  # of each key
    n: np.ndarray  # by number
    low: np.ndarray  # probability without a word before, by number

    def codes(self, keys: np.ndarray) -> np.ndarray:
        """The numbers of frequent words and of the end; other words keep their hash."""
        place = np.searchsorted(self.keys, keys)
        return np.where(self.keys[place] == keys, self.number[place], keys)


def _numbered(words: DataFrame, most: int) -> Numbered:
    """The ``most`` frequent of ``words(key, n, low)``, the end always among them."""
    often = most_frequent(words.where("key != 0"), most - 1).union(words.where("key = 0")).toPandas()
    if not (often["key"] == 0).any():
        often = pd.concat([often, pd.DataFrame({"key": [0], "n": [0], "low": [0.0]})])
    often = often.sort_values(["n", "key"], ascending=[False, True]).reset_index(drop=True)
    order = np.argsort(often["key"].to_numpy(np.int64))
    return Numbered(often["key"].to_numpy(np.int64)[order], order, often["n"].to_numpy(np.int64), often["low"].to_numpy(float))


_LOW_COUNTS = [f"n{r}" for r in range(1, DISCOUNTED + 2)]
# What tasks hand on: a text's own sums, its pairs (doc, n, first, second), or what is known of a word as the first of pairs.
_MIXED = ("group long, block long, row long, doc_id long, held_out boolean, n_tokens long, n_known long, base double, "
          "score double, doc binary, n binary, first binary, second binary, code long, follower long, low double, "
          + ", ".join(f"{name} long" for name in _LOW_COUNTS))
_NAMES = [column.split()[0] for column in _MIXED.split(", ")]


def _rows(size: int, **columns) -> pd.DataFrame:
    """A frame of ``_MIXED`` rows with only the given columns filled."""
    return pd.DataFrame({name: columns.get(name, np.full(size, None)) for name in _NAMES}, index=range(size))


def _answer(first: np.ndarray, second: np.ndarray, n: np.ndarray) -> dict[str, bytes]:
    """Counts of pairs for the texts that hold them, with the words that are still needed to score the pair."""
    used = (first < 0) | (n == 0) | (n > DISCOUNTED)
    return {"n": packed(n), "first": packed(np.where(used, first, 0)), "second": packed(np.where(n == 0, second, 0))}


def _after(first: np.ndarray, second: np.ndarray, n: np.ndarray, words: Numbered) -> Iterator[pd.DataFrame]:
    """For each first word of distinct seen pairs: how many have each low count, and how likely their second words are alone."""
    code, place = np.unique(first, return_inverse=True)
    rare = second < 0
    low = np.bincount(place, np.where(rare, 0.0, words.low[np.where(rare, 0, second)]), len(code))
    yield _rows(len(code), code=code, low=low, **{
        name: np.bincount(place, n == r, len(code)).astype(np.int64) for r, name in enumerate(_LOW_COUNTS, 1)})
    yield _rows(int(rare.sum()), code=first[rare], follower=second[rare])


def _dealer(words: Numbered, between_hot: np.ndarray, parts: int, part_pairs: int) -> Callable:
    """Turns texts into their own sums and their pairs, each sent to the part that owns it.

    A frequent first word is spread over several parts by its second word.
    """
    hot = len(between_hot)
    spread = np.maximum(1, -(-4 * words.n // part_pairs))
    known, log_n, base = words.n > 0, np.log10(np.maximum(words.n, 1)), np.log10(words.n + 0.1)

    def part_of(first: np.ndarray, second: np.ndarray) -> np.ndarray:
        mixed = [(x.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(33)).astype(np.int64) for x in (first, second)]
        return (mixed[0] + mixed[1] % np.where(first < 0, 1, spread[np.maximum(first, 0)])) % parts

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        block = TaskContext.get().partitionId() << 32
        for texts in text_slices(frames):
            block += 1
            found = [words.codes(tokens(text)) for text in texts["text"]]
            length = np.array([len(codes) for codes in found])
            first, second = np.concatenate([before(codes) for codes in found]), np.concatenate(found)
            doc = np.repeat(np.arange(len(texts)), length)
            at, mine = second[second >= 0], doc[second >= 0]
            total = lambda values: np.bincount(mine, values[at], len(texts))
            yield _rows(len(texts), group=block % parts, block=block, row=np.arange(len(texts)), doc_id=texts["doc_id"].astype("Int64").array,
                        held_out=texts["held_out"].array, n_tokens=length, n_known=total(known).astype(np.int64),
                        base=total(base), score=-total(log_n))
            both = (first >= 0) & (first < hot) & (second >= 0) & (second < hot)
            if both.any():
                n = between_hot[first[both], second[both]]
                yield _rows(1, group=block % parts, block=block, doc=[packed(doc[both])],
                            **{name: [blob] for name, blob in _answer(first[both], second[both], n).items()})
            doc = 2 * doc + np.repeat([held is False for held in texts["held_out"].astype(object)], length)
            first, second, doc = first[~both], second[~both], doc[~both]
            part = part_of(first, second)
            order = np.argsort(part, kind="stable")
            owners, start = np.unique(part[order], return_index=True)
            cuts = [order[a:b] for a, b in zip(start, [*start[1:], len(order)])]
            yield _rows(len(owners), group=owners, block=block, **{
                name: [packed(values[cut]) for cut in cuts] for name, values in (("doc", doc), ("first", first), ("second", second))})

    return run


def _counter(words: Numbered) -> Callable:
    """Counts the pairs of whole parts and answers the texts; what is answered already passes through."""

    def run(frame: pd.DataFrame) -> Iterator[pd.DataFrame]:
        asked = frame["row"].isna() & frame["n"].isna()
        yield frame[~asked]
        for _, part in frame[asked].groupby("group", sort=False):
            first, second, doc = (unpacked(part[name]) for name in ("first", "second", "doc"))
            keys, index, place = np.unique(pair_keys(first, second), return_index=True, return_inverse=True)
            n = np.bincount(place, doc & 1, len(keys)).astype(np.int64)
            seen = index[n > 0]
            yield from _after(first[seen], second[seen], n[n > 0], words)
            n, doc = n[place], doc >> 1
            end = np.cumsum([int.from_bytes(blob[:8], "big") for blob in part["doc"]])
            answers = [{"doc": packed(doc[a:b]), **_answer(first[a:b], second[a:b], n[a:b])} for a, b in zip([0, *end], end)]
            yield _rows(len(part), block=part["block"].array, **{name: [a[name] for a in answers] for name in answers[0]})

    return run


def score(docs: DataFrame, numbers: int = 2 ** CODE_BITS, hot_share: float = HOT_SHARE, part_pairs: int = PART_PAIRS) -> DataFrame:
    """Log10 probabilities of ``docs(doc_id, text, held_out)``, learned from those not held out.

    A pair seen in training has its discounted share of the first word's count.
    What the discounts free goes to the words never seen after it, in
    proportion to their own discounted counts; one share of these is that of all unknown
    words. After each word, all probabilities sum to 1.

    Returns one row per input row: ``doc_id, held_out, n_tokens, n_known,
    train_tokens, base_score, score``. ``base_score`` is that of a smoothed
    unigram model. Null and blank texts have one token, their end. Rows whose ``held_out``
    is null are scored like held-out ones. Repeated rows each count and are each scored; a very long text is
    read whole, by one task; other columns are ignored. Without training texts, nothing is known and every
    score is 0. ``numbers`` (of words), ``hot_share`` and ``part_pairs`` bound what tasks hold and change no result.
    A task that runs again must get its rows in the same order, as it does from stored tables.
    """
    tables = SharedTables(docs.sparkSession)
    docs = docs.select("doc_id", F.col("text").cast("binary").alias("text"), "held_out")
    training = docs.where("not held_out")
    counts = tables.keep(count_keys(training, tokens))
    total, types = (x or 0 for x in counts.agg(F.sum("n"), F.count("*")).first())
    kept = _discounted(counts)
    freed = counts.agg(F.sum(F.col("n") - kept)).first()[0] or 0.0
    size = total + (freed == 0)  # something must be left for unknown words
    unknown = float(np.log10((freed or 1.0) / size))
    words = _numbered(counts.withColumn("low", kept / size), numbers)

    hot = int((words.n > hot_share * total).sum())

    def hot_pairs(text: bytes | None) -> np.ndarray:
        second = words.codes(tokens(text))
        first = before(second)
        both = (first >= 0) & (first < hot) & (second >= 0) & (second < hot)
        return first[both] * hot + second[both]

    between_hot = np.zeros((hot, hot), np.int64)
    if hot:
        found = count_keys(training, hot_pairs).toArrow()  # a million at most
        between_hot.ravel()[found["key"].to_numpy()] = found["n"].to_numpy()

    dealt = docs.mapInPandas(_dealer(words, between_hot, int(total // part_pairs) + 1, part_pairs), _MIXED)
    counted = tables.keep(by_group(dealt, _counter(words), _MIXED).drop("group"))
    first, second = np.nonzero(between_hot)
    of_hot = next(_after(first, second, between_hot[first, second], words))[["code", "low", *_LOW_COUNTS]]  # all are numbered
    after = counted.where("code is not null and follower is null").select("code", "low", *_LOW_COUNTS).union(
        docs.sparkSession.createDataFrame(of_hot.astype(object).values.tolist(), "code long, low double, " + ", ".join(
            f"{name} long" for name in _LOW_COUNTS)))
    few = after.agg(*[F.sum(name) for name in _LOW_COUNTS]).first()
    share = good_turing({r: n or 0 for r, n in enumerate(few, 1)})

    code = F.pandas_udf(lambda keys: pd.Series(words.codes(keys.to_numpy(np.int64))), "long")
    lower = tables.keep(counts.select(code("key").alias("code"), "n", (kept / size).alias("low")))
    rare = (counted.where("follower is not null").select("code", F.col("follower"))
            .join(lower.select(F.col("code").alias("follower"), "low"), "follower"))
    freed = sum(F.col(name) * float(r * (1 - share[r])) for r, name in enumerate(_LOW_COUNTS[:DISCOUNTED], 1))
    after = (after.select("code", freed.alias("freed"), "low").union(rare.select("code", F.lit(0.0), "low"))
             .groupBy("code").agg(F.sum("freed").alias("freed"), F.sum("low").alias("seen")))
    # a word's size divides the counts of pairs it begins; ``open``, over that size, is its backoff weight
    model = tables.keep(lower.join(after, "code").select(
        "code", "n", F.log10("low").alias("low"),
        F.log10(F.col("n") + F.when(F.col("freed") == 0, 1).otherwise(0)).alias("size"),
        F.log10(F.when(F.col("freed") == 0, 1.0).otherwise(F.col("freed")) / (1 - F.col("seen"))).alias("open")))

    held = model.where("code >= 0").toPandas()
    closing, opening, low = np.zeros(len(words.n)), np.zeros(len(words.n)), np.full(len(words.n), unknown)
    closing[held["code"]] = np.log10(held["n"]) - held["size"]
    opening[held["code"]], low[held["code"]] = held["open"], held["low"]
    of_low = np.log10(np.maximum(share * np.arange(DISCOUNTED + 1), 1e-300))

    def add_up(frame: pd.DataFrame) -> Iterator[pd.DataFrame]:
        for _, block in frame.groupby("group", sort=False):
            texts = block[block["row"].notna()].sort_values("row")
            doc, n, first, second = (unpacked(block["doc"].dropna() if name == "doc" else block[name].dropna())
                                     for name in ("doc", "n", "first", "second"))
            unseen, numbered = n == 0, first >= 0
            value = np.where(n > DISCOUNTED, np.log10(np.maximum(n, 1)), of_low[np.minimum(n, DISCOUNTED)])
            value[unseen] = np.where(second[unseen] >= 0, low[np.maximum(second[unseen], 0)], 0.0)
            value += np.where(numbered & (unseen | (n > DISCOUNTED)), closing[np.maximum(first, 0)], 0.0)
            value += np.where(numbered & unseen, opening[np.maximum(first, 0)], 0.0)
            texts = texts[["doc_id", "held_out", "n_tokens", "n_known", "base", "score"]].assign(
                score=texts["score"] + np.bincount(doc, value, len(texts)))
            for name, which, codes in (("firsts", ~numbered, first), ("openers", ~numbered & unseen, first),
                                       ("seconds", unseen & (second < 0), second)):
                order = np.argsort(doc[which], kind="stable")
                ends = np.cumsum(np.bincount(doc[which], minlength=len(texts)))
                texts[name] = np.split(codes[which][order], ends[:-1])
            yield texts

    answers = counted.where("block is not null").select(F.col("block").alias("group"), *_NAMES[2:13])
    parts = tables.keep(by_group(answers, add_up, "doc_id long, held_out boolean, n_tokens long, n_known long, base double, "
                                 "score double, firsts array<long>, openers array<long>, seconds array<long>")
                        .withColumn("row", F.monotonically_increasing_id()))
    kinds = [parts.select("row", F.explode(name).alias("code"), F.lit(kind).alias("kind"))
             for kind, name in enumerate(("firsts", "openers", "seconds"))]
    joined = kinds[0].union(kinds[1]).union(kinds[2]).join(model.where("code < 0"), "code", "left")
    is_first = F.col("kind") == 0
    others = joined.groupBy("row").agg(
        F.count_if(is_first & F.col("n").isNotNull()).alias("known"),
        F.sum(F.when(is_first, F.log10(F.coalesce("n", F.lit(0)) + 0.1))).alias("more_base"),
        F.sum(F.when(is_first, -F.coalesce("size", F.lit(0.0))).when(F.col("kind") == 1, F.coalesce("open", F.lit(0.0)))
              .otherwise(F.coalesce("low", F.lit(unknown)))).alias("more"))
    zero = lambda name: F.coalesce(name, F.lit(0))
    spread = float(np.log10(total + 0.1 * (types + 1)))
    return tables.finish(parts.join(others, "row", "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("n_known") + zero("known")).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("base") + zero("more_base") - F.col("n_tokens") * spread).alias("base_score"),
        (F.col("score") + zero("more")).alias("score")))
