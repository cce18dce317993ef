"""URL verdicts, shards, the mix of sources and the whole pipeline."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from salesmart.llm import mixing, queries, sharding, url_filter


def test_rules_and_parts_of_urls(spark):
    urls = ["https://WWW.Example.org/es/1?x#y", "http://example.org/en/12", "http://a.example.org/en/2", "//org/", None, "",
            "http://x.com/de/#top", "http://badexample.org/es/1", "http://org", "ftp://u@h.net:80?q://b/", "a\nb://x.com/fr/1"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = {r["page_id"]: r for r in url_filter.judge_urls(pages, queries.URL_RULES).collect()}
    assert [found[i]["rule"] for i in range(11)] == [
        "example.org/es/", "example.org/en/1", "org/", None, None, None, "com/de/", "org/", None, None, "com/fr/"]
    assert [(found[i]["host"], found[i]["path"]) for i in (0, 4, 9)] == [
        ("www.example.org", "/es/1"), ("", ""), ("u@h.net:80", "")]
    assert all(found[i]["verdict"] in ("allow", "block") for i in found)
    assert found[0]["verdict"] == "block" and found[2]["verdict"] == "allow"
    assert url_filter.judge_urls(pages.limit(0), queries.URL_RULES).count() == 0


def test_the_classifier_learns_from_ruled_urls(spark):
    rows = [(i, f"http://{'casino' if i % 2 else 'school'}{i}.{'net' if i > 300 else 'com' if i % 2 else 'org'}/p{i}")
            for i in range(400)]
    found = url_filter.judge_urls(spark.createDataFrame(rows, "page_id long, url string"),
                                  [("block", "com", "/"), ("allow", "org", "/")]).where("rule is null").collect()
    assert len(found) == 99
    assert sum((r["verdict"] == "block") == (r["page_id"] % 2 == 1) for r in found) > 90


def test_shards(spark):
    keys = spark.range(20_000).withColumnRenamed("id", "doc_id")
    found = sharding.assign_shards(keys, "doc_id", [1, 1, 2]).withColumn(
        "grown", sharding.rendezvous_shard(F.col("doc_id"), [1, 1, 2, 1])).collect()
    places = defaultdict(list)
    for row in found:
        places[row["shard"]].append(row["slot"])
        assert row["grown"] in (row["shard"], 3)
    assert all(sorted(slots) == list(range(len(slots))) for slots in places.values())
    assert abs(len(places[2]) - 10_000) < 400 and abs(sum(r["grown"] == 3 for r in found) - 4000) < 300


def test_shards_of_odd_rows(odd_docs, make_docs):
    found = sharding.assign_shards(odd_docs.withColumn("slot", F.lit("x")), "doc_id", [1.0] * 3).collect()
    assert len(found) == 11 and len({(r["shard"], r["slot"]) for r in found}) == 11
    assert sharding.assign_shards(make_docs([]), "doc_id", [1.0]).count() == 0
    with pytest.raises(ValueError):
        sharding.rendezvous_shard(F.col("doc_id"), [1.0, 0.0])


def test_water_fill_matches_a_hand_computed_case(spark):
    sources = spark.createDataFrame([("a", 5, 100), ("b", 2, 1000), ("c", 1, 300), (None, 5, 0)],
                                    "source string, weight int, source_size long")
    found = {r["source"]: r["target"] for r in mixing.water_fill(sources, F.col("size") * 1.5, 2.0).collect()}
    # 2100 words to share: a is full at 200; of the other 1900, c is full at 600, and b gets the rest
    assert found == {"a": 200.0, "b": pytest.approx(1300.0), "c": 600.0, None: 0.0}


def test_mix_comes_near_its_targets_and_repeats_itself(spark, small_dir):
    found = queries.mixed_documents(spark, small_dir)
    rows = {r["doc_id"]: r for r in found.collect()}
    docs = {r["doc_id"]: r for r in queries.read(spark, small_dir, "documents").collect()}
    taken, target = Counter(), {}
    for i, row in rows.items():
        assert row["size"] == len(docs[i]["text"].encode().split()) and row["taken"] <= 2 * row["size"]
        taken[docs[i]["source"]] += row["taken"]
        target[docs[i]["source"]] = row["target"]
    assert len(rows) == len(docs)
    assert sum(target.values()) == pytest.approx(1.5 * sum(r["size"] for r in rows.values()))
    assert all(abs(taken[s] - target[s]) <= 0.01 * target[s] for s in target)
    assert {tuple(r) for r in queries.mixed_documents(spark, small_dir).collect()} == {tuple(r) for r in rows.values()}


def test_small_sources_reach_their_targets_by_exchange(spark):
    """Sizes of which the first ones in any order leave a large gap."""
    rows = [(i, source, size) for source in "abcd" for i, size in enumerate(
        (900, 700, 510, 430, 320, 260, 130, 90, 40, 20), 100 * ord(source))] + [(1, "e", 50_000), (2, None, 0)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, size long")
    weights = spark.createDataFrame([("a", 1), ("b", 2), ("c", 3), ("d", 2), ("e", 15), (None, 1)], "source string, weight int")
    found = mixing.mix_sources(docs, weights, share=0.2).collect()
    for source in "abcd":
        mine = [r for r in found if r["source"] == source]
        target = mine[0]["target"]
        gap = target - sum(r["size"] * r["repeats"] for r in mine)
        least = min(r["repeats"] for r in mine)
        picked = [r["size"] for r in mine if r["repeats"] > least] + [0]
        others = [r["size"] for r in mine if r["repeats"] == least] + [0]
        assert abs(gap) <= 0.03 * target
        # near enough, or no exchange of one document for another would come nearer
        assert abs(gap) <= 0.005 * target or all(abs(gap - b + a) >= abs(gap) - 0.5 for a in picked for b in others)


def test_mix_of_odd_rows(odd_docs, make_docs):
    for docs, n in ((odd_docs, 11), (make_docs([]), 0)):
        sizes = docs.withColumn("size", queries.word_count(F.col("text")))
        found = mixing.mix_sources(sizes, queries.source_weights(sizes)).collect()
        assert len(found) == n and all(0 <= r["repeats"] <= 2 for r in found)


def test_stages_take_effect_and_bear_odd_rows(spark, odd_docs, make_docs, small_dir, tmp_path):
    base = " ".join(f"the house{i} and" for i in range(60))
    rows = [(i, f"the river and the hill of number {i} are in the north of town {i * 7}", "en", "a") for i in range(20)]
    docs = make_docs([*rows, (100, base, "en", "b"), (101, base + " ", "en", "b"), (102, base + " more", "en", "b"),
                      (103, "12345", "en", "b"), (104, None, "en", "b")])
    seen = {}
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, small_dir)
        docs.write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
        seen[name] = {r["doc_id"] for r in docs.select("doc_id").collect()} - set(range(20))
    assert seen["language"] == {100, 101, 102} and seen["exact copies"] == {101, 102}
    assert len(seen["near copies"]) == 1 and set(docs.columns) >= {"doc_id", "piece_ids"}
    for name, stage in corpus_pipeline.STAGES:
        for odd in (odd_docs, make_docs([])):
            found = stage(spark, odd, small_dir)
            assert name == "pieces" or found.columns == odd.columns
            found.count()


def test_stages_lose_no_text_to_odd_doc_ids(spark, make_docs, small_dir):
    one, two, three = (" ".join(f"{word}{i} and the" for i in range(40)) for word in ("river", "hill", "town"))
    docs = make_docs([(1, one, "en", "a"), (1, two, "en", "a"), (None, three + " ", "en", "a"), (2, three, "en", "b"),
                      (3, one, "en", "b"), (3, one, "en", "b")])
    for name, stage in corpus_pipeline.STAGES[1:3]:
        found = {r["text"].strip() for r in stage(spark, docs, small_dir).collect()}
        assert found == {one, two, three}, name


def test_a_near_copy_leaves_without_the_other_text_of_its_doc_id(spark, make_docs, small_dir):
    one, two, three = (" ".join(f"{word}{i} and the" for i in range(40)) for word in ("river", "hill", "town"))
    docs = make_docs([(1, one, "en", "a"), (2, one + " more", "en", "a"), (2, two, "en", "a"),
                      (3, three, "en", "b"), (3, three + " more", "en", "b")])
    found = [r["text"] for r in dict(corpus_pipeline.STAGES)["near copies"](spark, docs, small_dir).collect()]
    assert len(found) == 3 and {one, two} < set(found)
