"""Exact deduplication by grouping hashes; an extendible-hash directory lays out the table of distinct texts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.llm.shared import SPACES, SharedTables, may_be_among

# Distinct texts that one bucket of the index holds before it is split.
BUCKET_TEXTS = 500_000
# Leading bits of the hash that the directory can use: at most 65,536 entries.
MAX_DEPTH = 16


def without_spaces(text: Column) -> Column:
    """The text without blanks, tabs and line ends; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), f"[{SPACES}]+", "")


def split_directory(counts: dict[int, int], capacity: int, max_depth: int = MAX_DEPTH) -> list[tuple[int, int]]:
    """``(slot, bucket)`` for each of the directory's slots.

    ``counts`` has the number of texts by the leading ``max_depth`` bits of
    their hash. The directory starts with one bucket. While a bucket is
    overfull, it is split by the next bit, and the directory doubles when the
    bucket already used all of its bits.
    """
    totals = [counts.get(i, 0) for i in range(2 ** max_depth)]
    for i in range(1, len(totals)):
        totals[i] += totals[i - 1]
    depth, buckets, waiting = 0, [], [(0, 0)]
    while waiting:
        local, prefix = waiting.pop()
        width = max_depth - local
        first, end = prefix << width, (prefix + 1) << width
        size = totals[end - 1] - (totals[first - 1] if first else 0)
        if size > capacity and local < max_depth:
            depth = max(depth, local + 1)
            waiting += [(local + 1, 2 * prefix), (local + 1, 2 * prefix + 1)]
        else:
            buckets.append((local, prefix))
    return [(slot, prefix << (max_depth - local))
            for local, prefix in sorted(buckets, key=lambda b: b[1] << (max_depth - b[0]))
            for slot in range(prefix << (depth - local), (prefix + 1) << (depth - local))]


def exact_duplicates(docs: DataFrame, capacity: int = BUCKET_TEXTS, hash_bits: int = 64) -> DataFrame:
    """Groups of ``docs(doc_id, text)`` whose texts are equal but for white space.

    Every row is hashed once; rows of one text are counted before they are
    shuffled, so a text that holds a third of all rows adds one index record a
    task. Key and digest make the groups, and rows find theirs by a join on
    both. The directory only sets which task writes which range of keys of the
    table of distinct texts. Bytes are then compared: a row leaves only if its
    text equals that of the row that stays.

    Returns one row per input row: ``doc_id, keep_id, group_size, kept,
    text_sha256``. The longest original text stays, then the smallest doc_id, null last.
    Null and blank texts are equal. Repeated rows each count in the group size
    and share one ``kept``. Other columns are ignored.
    """
    spark, tables = docs.sparkSession, SharedTables(docs.sparkSession)
    docs = docs.select("doc_id", "text")
    plain = without_spaces(F.col("text"))
    rows = tables.keep(
        docs.select("doc_id", F.length(F.coalesce("text", F.lit(""))).alias("chars"), plain.alias("plain"))
        .select("doc_id", "chars", F.xxhash64("plain").alias("hash"), F.unhex(F.sha2("plain", 256)).alias("digest"))
        .withColumn("key", F.shiftrightunsigned("hash", 64 - hash_bits) if hash_bits < 64 else F.col("hash"))
        .drop("hash"))
    texts = tables.keep(rows.groupBy("key", "digest").agg(
        F.min(F.struct((-F.col("chars")).alias("longest"), F.col("doc_id").isNull().alias("unnamed"), "doc_id"))
        .alias("best"), F.count("*").alias("group_size")))
    slot = F.shiftrightunsigned("key", min(hash_bits, 64) - MAX_DEPTH) if hash_bits > MAX_DEPTH else F.col("key")
    counts = {r["slot"]: r["count"] for r in texts.groupBy(slot.alias("slot")).count().collect()}  # 65,536 at most
    directory = split_directory(counts, capacity)
    depth = len(directory).bit_length() - 1
    bits = min(hash_bits, 64) if hash_bits > MAX_DEPTH else MAX_DEPTH
    entry = F.shiftrightunsigned("key", bits - depth) if depth else F.lit(0).cast("long")
    buckets = spark.createDataFrame(directory, "entry long, bucket long")
    index = tables.keep(
        texts.withColumn("entry", entry).join(F.broadcast(buckets), "entry")  # bounded by the directory's depth
        .repartition("bucket").sortWithinPartitions("bucket", "key", "digest")
        .select("bucket", "key", "digest", F.col("best.doc_id").alias("keep_id"), "group_size"))
    found = tables.keep(rows.join(index, ["key", "digest"])
                        .select("doc_id", "keep_id", "group_size", F.lower(F.hex("digest")).alias("text_sha256")))
    return tables.finish(_compare_bytes(docs, found, tables))


def _compare_bytes(docs: DataFrame, found: DataFrame, tables: SharedTables) -> DataFrame:
    """``found`` with ``kept``; rows whose text differs from the kept one's after all stay too."""
    alone = found.where("group_size = 1 or doc_id <=> keep_id")
    copies = found.where("group_size > 1 and not doc_id <=> keep_id")
    pairs = copies.select("doc_id", "keep_id").distinct()
    members = tables.keep(pairs.union(pairs.select("keep_id", "keep_id").distinct()))
    # only texts of groups are shuffled, not the whole corpus: once to their group, and once to the text that stays
    texts = tables.keep(may_be_among(docs, "doc_id", members).where("among").join(members, "doc_id")
                        .select("doc_id", "keep_id", without_spaces(F.col("text")).alias("plain")).distinct())
    kept = texts.where("doc_id = keep_id").select("keep_id", F.col("plain").alias("kept_plain"))
    same = F.max(F.col("plain") == F.col("kept_plain"))
    # grouped by a pair, so that the rows of a large group needn't stay together after the join
    checked = (texts.where("doc_id != keep_id").join(kept, "keep_id")
               .groupBy(F.struct("doc_id", "keep_id").alias("pair")).agg(same.alias("same"))
               .select("pair.doc_id", "pair.keep_id", "same"))
    copies = copies.join(checked, ["doc_id", "keep_id"], "left")
    differs = ~F.coalesce("same", F.lit(True))
    copies = copies.select("doc_id", F.when(differs, F.col("doc_id")).otherwise(F.col("keep_id")).alias("keep_id"),
                           F.when(differs, 1).otherwise(F.col("group_size")).alias("group_size"), "text_sha256")
    return alone.select("doc_id", "keep_id", "group_size", "text_sha256").union(copies).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")
