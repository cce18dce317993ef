"""Near-duplicate texts and vectors, exact copies: against brute force over all pairs."""

from __future__ import annotations

import hashlib
import random
import tracemalloc
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa

from salesmart.llm import language, near_text, near_vectors, shared
from salesmart.llm.exact_dedup import exact_duplicates, split_directory


def components(ids, links):
    root = {i: i for i in ids}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a, b in links:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {i: find(i) for i in ids}


def test_components_of_a_path_a_ring_and_a_star(spark):
    links = [(i, i + 1) for i in range(100, 140)] + [(i, 5 + i % 9) for i in range(5, 14)] + [(1, i) for i in range(50, 99)]
    random.Random(2).shuffle(links)
    expected = components({i for link in links for i in link}, links)
    for centre in (shared.CENTRE_LINKS, 8):
        found = shared.connected_components(spark.createDataFrame(links, "a long, b long"), centre)
        assert {r["id"]: r["component"] for r in found.collect()} == {i: c for i, c in expected.items() if i != c}


def test_rounds_join_the_same_rows_as_all_pairs_of_a_key(spark):
    """One key whose rows are nearly all alike, one with many parts, and small ones; blocks hold four rows."""
    draw = random.Random(12)
    rows = [(1, i, 7 if i % 9 else draw.randrange(20)) for i in range(120)]
    rows += [(2, 200 + i, draw.randrange(12)) for i in range(60)] + [(3, 300, 1), (3, 301, 1), (4, 302, 1)]

    def equal(frame):
        links = []
        for _, group in frame.groupby("group"):
            assert len(group) <= 40
            for (a, x), (b, y) in combinations(zip(group["id"], group["value"]), 2):
                links += [(max(a, b), min(a, b))] if x == y and a != b else []
        return pd.DataFrame(links, columns=["a", "b"], dtype="int64")

    found = shared.linked_by_rounds(spark.createDataFrame(rows, "key long, id long, value long"), "key", "id", 4, equal)
    links = [(a, b) for (k, a, x), (j, b, y) in combinations(rows, 2) if (k, x) == (j, y)]
    ids = [i for _, i, _ in rows]
    assert components(ids, [tuple(r) for r in found.collect()]) == components(ids, links)


def test_the_filter_passes_all_listed_rows_and_few_others(spark):
    rows = spark.range(20_000).selectExpr("if(id = 0, null, id) as id", "'x' as value")
    found = shared.may_be_among(rows, "id", spark.range(0, 20_000, 50)).collect()
    assert len(found) == 20_000
    passed = {r["id"] for r in found if r["among"]}
    assert passed >= set(range(50, 20_000, 50)) and len(passed) < 420 and None not in passed
    assert shared.may_be_among(rows, "id", spark.range(0)).where("among").count() == 0


def test_near_texts_match_brute_force(spark, make_docs, words):
    draw = random.Random(3)
    texts = []
    for _ in range(40):
        base = [draw.choice(words) for _ in range(draw.randrange(3, 250))]
        for _ in range(draw.choice((1, 3, 12))):
            copy = [draw.choice(words) if draw.random() < draw.choice((0, 0.004, 0.02)) else w for w in base]
            texts.append(" ".join(copy).title() if draw.random() < 0.3 else "\n".join(copy))
    shingle = lambda w: {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()
    sets = [shingle(t.lower().split()) for t in texts]
    links = [(a, b) for a, b in combinations(range(len(sets)), 2)
             if 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
    assert len(links) > 100
    found = near_text.near_duplicates(make_docs([(i, t, None, None) for i, t in enumerate(texts)]), 85).collect()
    expected = components(range(len(sets)), links)
    assert {r["doc_id"]: r["component_id"] for r in found} == expected
    assert {r["doc_id"]: r["n_shingles"] for r in found} == {i: len(s) for i, s in enumerate(sets)}
    assert all(r["kept"] == (r["doc_id"] == r["component_id"]) for r in found)


def test_a_group_larger_than_a_block_stays_whole(spark, make_docs, words):
    base = words[:200]
    rows = [(i, " ".join(base[:i % 190] + [f"new{i}"] + base[i % 190:]), None, None) for i in range(300)]
    found = near_text.near_duplicates(make_docs(rows), 85).collect()
    assert {r["component_id"] for r in found} == {0}


def test_near_texts_of_odd_rows(odd_docs, make_docs):
    found = near_text.near_duplicates(odd_docs).collect()
    assert len(found) == 11
    by_id = {r["doc_id"]: r for r in found}
    assert [by_id[i]["component_id"] for i in (1, 2, 3, 4, 5, 6, 7, 8)] == [1, 2, 3, 4, 4, 6, 6, 8]
    assert by_id[1]["n_shingles"] == by_id[3]["n_shingles"] == 0
    assert near_text.near_duplicates(make_docs([])).count() == 0


def test_likelihood_keeps_similar_and_drops_unlike_sets():
    draw = np.random.default_rng(4)
    pool = draw.integers(0, 2 ** 64, 3000, dtype=np.uint64)
    sets = [pool[:1000], pool[60:1060], pool[500:1500], pool[:100]]
    near = near_text.plausible(np.stack([near_text.sketch(s) for s in sets]), np.array([len(s) for s in sets]), 0.85)
    assert near[0, 1] and not near[0, 2] and not near[0, 3]
    union = near_text.sketch(np.concatenate(sets[:2]))
    assert (union == np.maximum(*map(near_text.sketch, sets[:2]))).all()


def test_a_set_in_another_at_the_threshold_is_compared():
    words = [f"w{i}".encode() for i in range(504)]
    for k in (1, 2, 7, 100):  # 4k of 5k shingles
        sets = [near_text.shingles(b" ".join(words[:n * k + 4])) for n in (4, 5)]
        sizes = np.array([len(s) for s in sets])
        assert list(sizes) == [4 * k, 5 * k] and near_text.overlapping(sets, 80)[0, 1]
        assert near_text.plausible(np.stack([near_text.sketch(s) for s in sets]), sizes, 0.8)[0, 1]


def test_exact_copies_match_a_direct_grouping(odd_docs, make_docs):
    for bits in (64, 17, 3):  # few bits make different texts collide
        found = exact_duplicates(odd_docs, capacity=2, hash_bits=bits).collect()
        groups = {}
        for row in odd_docs.collect():
            text = row["text"] or ""
            groups.setdefault("".join(c for c in text if c not in " \t\n\v\f\r"), []).append((-len(text), row["doc_id"]))
        assert len(found) == 11
        for plain, rows in groups.items():
            digest = hashlib.sha256(plain.encode()).hexdigest()
            mine = [r for r in found if r["text_sha256"] == digest]
            assert len(mine) == len(rows) and {r["group_size"] for r in mine} == {len(rows)}
            if None not in [i for _, i in rows]:
                assert {r["keep_id"] for r in mine} == {min(rows)[1]}
            assert all(r["kept"] == (r["doc_id"] == r["keep_id"]) for r in mine)
    assert exact_duplicates(make_docs([])).count() == 0


def test_directory_splits_only_overfull_buckets():
    directory = split_directory({0: 5, 1: 5, 2: 1, 7: 1}, capacity=5, max_depth=3)
    assert [slot for slot, _ in directory] == list(range(8))
    assert [bucket for _, bucket in directory] == [0, 1, 2, 2, 4, 4, 4, 4]
    assert split_directory({}, capacity=5) == [(0, 0)]


def test_near_vectors_match_brute_force(spark):
    draw = np.random.default_rng(7)
    rows, i = [], 0
    for label in (0, 1, None):
        for _ in range(150):
            base = draw.normal(size=32)
            for _ in range(draw.choice((1, 2, 5))):
                noise = draw.normal(size=32) * draw.choice((0, 0.1, 0.2))
                rows.append((i, [float(x) for x in (base + noise).astype(np.float32)], label))
                i += 1
    odd = [(9001, None, 1), (9002, [0.0] * 32, 1), (9003, [None] * 32, 1), (9004, [float("nan")] * 32, 1),
           (9005, [1.0, 2.0], 1), (9006, [2.0, 4.0], 1)]
    found = near_vectors.near_duplicates(spark.createDataFrame(
        rows + odd, "vec_id long, embedding array<float>, label int")).collect()
    unit = np.array([v for _, v, _ in rows])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    label = np.array([-1 if x is None else x for *_, x in rows])
    near = (unit @ unit.T >= 0.98) & (label[:, None] == label) & (label >= 0)
    np.fill_diagonal(near, False)
    links = {r["vec_id"]: r["n_links"] for r in found}
    assert len(found) == len(rows) + 6
    assert all(links[i] <= n for i, n in enumerate(near.sum(axis=1)))
    assert sum(links[i] for i in range(len(rows))) >= 0.98 * near.sum() > 200
    assert [links[i] for i in range(9001, 9007)] == [0, 0, 0, 0, 1, 1]
    empty = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert near_vectors.near_duplicates(empty).count() == 0


def test_only_texts_with_copies_are_shuffled(make_docs, monkeypatch):
    plans, keep = [], shared.SharedTables.keep

    def noted(tables, df):
        plans.append((df.columns, df._jdf.queryExecution().optimizedPlan().toString()))
        return keep(tables, df)

    monkeypatch.setattr(shared.SharedTables, "keep", noted)
    found = exact_duplicates(make_docs([(i, text, "en", "a") for i, text in enumerate(("one two", "onetwo", "three", "four"), 1)]))
    assert {r["doc_id"]: r["keep_id"] for r in found.collect()} == {1: 1, 2: 1, 3: 3, 4: 4}
    texts = [plan for columns, plan in plans if "plain" in columns]
    assert len(texts) == 1 and "getbit" in texts[0]  # rows are filtered before the join


def test_parts_of_a_column_hold_every_text_once():
    texts = ["a" * 40, None, "é" * 30, "b" * 500, "", "c" * 10]
    for kind in (pa.string(), pa.large_string()):
        parts = list(shared.text_parts(pa.array(["skipped", *texts], kind).slice(1), 100))
        assert [i for start, length in parts for i in range(start, start + length)] == list(range(len(texts)))
        assert len(parts) == 3
    assert not list(shared.text_parts(pa.array([], pa.string())))


def test_a_large_batch_of_texts_becomes_python_objects_in_parts(spark):
    texts = [f"one two three four five {i} ".encode() + b"x" * 100_000 for i in range(400)]
    numbers = pa.array(range(len(texts)), pa.int64())
    batch = pa.RecordBatch.from_arrays([numbers, numbers, pa.array(texts)], ["doc_id", "text_hash", "text"])
    model = language.Model(np.ones(language.FEATURES, np.float32), language.unit(np.ones((1, language.FEATURES), np.float32)),
                           ["en"], np.zeros(1))
    column, size = pa.array([text.decode() for text in texts]), sum(map(len, texts))
    for run in (lambda: sum(part.num_rows for part in near_text._signatures(iter([batch]))),
                lambda: len(language.classifier(model).func(column))):
        tracemalloc.start()
        assert run() == len(texts)
        most = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        assert most < size / 2
