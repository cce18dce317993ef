"""Filter audit, exact vector search and tokenizer alignment: against brute force."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter
from itertools import permutations

import numpy as np
from pyspark.sql import functions as F

from salesmart.llm import alignment, filter_audit, queries, vector_search


def failed(rows):
    """The filters that each of ``(doc_id, text, ...)`` fails."""
    first = {}
    for i, text, *_ in rows:
        if i is not None:
            first[text or ""] = min(i, first.get(text or "", i))
    for i, text, *_ in rows:
        text = text or ""
        words = [w for w in text.translate(dict.fromkeys(map(ord, "\t\n\v\f\r"), " ")).split(" ") if w]
        yield {name for name, fails in {
            "A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * sum("A" <= c <= "Z" for c in text) > 3 * len(text), "D": any(c in "#$%&*|" for c in text),
            "E": text in first and (i is None or first[text] < i)}.items() if fails}


def audited(rows, labels):
    fails, out = list(failed(rows)), {}
    for part in {lang or "" for _, _, lang, _ in rows}:
        mine = [(f, labels.get(i, (0, 0))) for f, (i, _, lang, _) in zip(fails, rows) if (lang or "") == part]
        total = Counter()
        for order in permutations("ABCDE"):
            for step, name in enumerate(order):
                earlier = set(order[:step])
                removed = [marks for f, marks in mine if name in f and not f & earlier]
                out[part, "".join(order), step + 1] = [
                    sum(not f & (earlier | {name}) for f, _ in mine), len(removed),
                    sum(name in f and bool(f & earlier) for f, _ in mine), sum(f == {name} for f, _ in mine),
                    sum(good == 1 for good, _ in removed), sum(toxic == 1 for _, toxic in removed)]
                total[name] += len(removed)
        for (p, order, step), row in out.items():
            if p == part:
                row.append(total[order[step - 1]])
    return {key: tuple(row) for key, row in out.items()}


def as_dict(table):
    return {(r["part"], r["filter_order"], r["step"]): tuple(r[name] for name in (
        "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")) for r in table.collect()}


def test_filter_audit_matches_brute_force(spark, make_docs, odd_docs, words):
    draw = random.Random(5)
    rows = []
    for i in range(300):
        text = " ".join(draw.choice(words[:draw.choice((30, 3000))]) for _ in range(draw.choice((20, 199, 200, 260))))
        text = text.upper() if draw.random() < 0.1 else text.replace(" ", draw.choice((" ", "\n ", " # ", " ", " É ")), 9)
        rows.append((i, text if i % 7 or not rows else rows[draw.randrange(len(rows))][1], draw.choice(("en", "de", None)), None))
    labels = {i: (draw.choice((0, 1, None)), draw.choice((0, 1))) for i in range(0, 300, 2)}
    marks = spark.createDataFrame([(i, *m) for i, m in labels.items()] + [(None, 1, 1)], "doc_id long, quality int, toxic int")
    for docs in (make_docs(rows), odd_docs):
        given = [tuple(r)[:4] for r in docs.collect()]
        found = filter_audit.audit(docs, marks)
        assert as_dict(found) == audited(given, labels)
    assert filter_audit.audit(make_docs([]), marks).count() == 0


def test_words_that_share_a_code_stay_apart():
    texts = [b"a b b c", b"", b"c a"]
    codes = filter_audit._hashes(np.array([b"a"], object))
    for shared_codes in (np.empty(0, np.int64), codes):
        starts, code, counts = filter_audit.term_matrix(texts, shared_codes)
        assert starts.tolist() == [0, 3, 3, 5] and sorted(counts[:3]) == [1, 1, 2]
        assert (codes[0] in code) == (not len(shared_codes))


def test_filter_audit_of_all_documents(spark, odd_dir):
    docs = queries.read(spark, odd_dir, "documents").select("doc_id", "text", "lang", "source")
    labels = {r["doc_id"]: (r["quality"], r["toxic"]) for r in queries.read(spark, odd_dir, "labels").collect()}
    found = as_dict(queries.filter_interactions(spark, odd_dir))
    assert found == audited([tuple(r) for r in docs.collect()], labels)


def highest(rows, asked, k=5):
    whole = {i: np.floor(np.array(v, float) * 256).astype(int) for i, v in rows
             if i is not None and v and all(x is not None and np.isfinite(x) for x in v)}
    out = set()
    for i in asked & whole.keys():
        scores = sorted((-int(whole[i] @ v), j) for j, v in whole.items() if j != i and len(v) == len(whole[i]))
        out |= {(i, rank, j, -score) for rank, (score, j) in enumerate(scores[:k], 1)}
    return out


def test_vector_search_matches_brute_force(spark):
    draw = np.random.default_rng(8)
    base = draw.normal(size=(12, 16))
    rows = [(i, [float(x) for x in base[i % 12] * draw.choice((0.1, 1)) + draw.normal(size=16) * 0.2]) for i in range(700)]
    rows += [(700 + i, rows[i][1]) for i in range(40)]  # ties
    rows += [(900, None), (901, [None] * 16), (902, [float("nan")] * 16), (903, [0.0] * 16), (904, [1.0, 2.0]),
             (905, [-1.0, 0.5]), (906, []), (950, [1e5] * 16), (None, [1.0] * 16)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>").withColumn("rank", F.lit("x"))
    found = vector_search.top_k(table, F.col("vec_id") % 50 == 0)
    assert {tuple(r) for r in found.collect()} == highest(rows, {i for i, _ in rows if i is not None and i % 50 == 0})
    assert vector_search.top_k(table.limit(0), F.lit(True)).count() == 0


def test_vector_search_over_many_groups(spark, small_dir, monkeypatch):
    for name, size in (("GROUP_ROWS", 300), ("QUERIES", 7), ("BLOCK", 50)):
        monkeypatch.setattr(vector_search, name, size)
    rows = [(r["vec_id"], r["embedding"]) for r in queries.read(spark, small_dir, "embeddings").collect()]
    found = queries.nearest_vectors(spark, small_dir)
    assert {tuple(r) for r in found.collect()} == highest(rows, {i for i, _ in rows if i % 50 == 0})


def test_bounds_save_reading_most_vectors():
    draw = np.random.default_rng(9)
    vectors = (draw.normal(size=(2000, 32)) * 40).astype(np.int64)
    best = vector_search.Best(20, 5)
    read = vector_search.search_block(vectors[:20], np.arange(20), vectors, np.arange(2000), best)
    assert read < 20 * 2000 / 10


def by_hand(text, first, second):
    """Groups and links of one text, from the bytes that each token covers."""
    spans = []
    for model in (first, second):
        at, mine = 0, []
        for i in model.encode([text])[0]:
            mine.append((at, at + len(model.tokens[i]), i))
            at = mine[-1][1]
        spans.append(mine)
    cuts = sorted({e for _, e, _ in spans[0]} & {e for _, e, _ in spans[1]})
    groups = [[[i for a, b, i in side if start <= a and b <= end] for side in spans] for start, end in zip([0, *cuts], cuts)]
    links = [(i, j) for a, b, i in spans[0] for c, d, j in spans[1] if a < d and c < b]
    return ";".join("|".join(",".join(map(str, ids)) for ids in group) for group in groups), links


def test_alignment_matches_brute_force(spark, make_docs, odd_docs, words):
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    first = alignment.BytePairs.load(os.path.join(folder, queries.BYTE_PAIR_MODEL))
    second = alignment.Pieces.load(os.path.join(folder, queries.PIECE_MODEL))
    own = Tokenizer.from_file(os.path.join(folder, queries.BYTE_PAIR_MODEL))
    own.encode_special_tokens = True
    draw = random.Random(13)
    texts = [" ".join(draw.choice(words) for _ in range(draw.randrange(1, 60))) for _ in range(60)] + [
        "", None, "日本語の文章です 🙂🙂", "<|endoftext|> and </s>", "  two  blanks\n\n\tand\r\nends  ", "▁ mark", "x" * 300,
        "0123456789" * 20, "naïve Größe…", " "]
    hand = {}
    for i, text in enumerate(texts):
        if text:
            assert first.encode([text])[0] == own.encode(" " + text, add_special_tokens=False).ids
            whole = (" " + text).encode()
            if b"".join(second.tokens[t] for t in second.encode([text])[0]) == whole:
                hand[i] = by_hand(text, first, second)
    assert len(hand) >= 66
    count = Counter(pair for _, links in hand.values() for pair in links)
    top = Counter()
    for (_, b), n in count.items():
        top[b] = max(top[b], n)
    docs = make_docs([(i, text, None, None) for i, text in enumerate(texts)])
    for held in (alignment.HELD_PAIRS, 20):
        found = {r["doc_id"]: r for r in alignment.alignment_counts(docs, first, second, held).collect()}
        assert len(found) == len(texts)
        for i in range(len(texts)):
            groups, links = hand.get(i, ("", []))
            assert found[i]["groups_sha256"] == (hashlib.sha256(groups.encode()).hexdigest() if groups else "")
            assert found[i]["n_groups"] == (groups.count(";") + 1 if groups else 0) and found[i]["n_links"] == len(links)
            assert found[i]["count_sum"] == sum(count[pair] for pair in links)
            assert found[i]["n_best"] == sum(count[pair] == top[pair[1]] for pair in links)
    real = {r["doc_id"]: r["groups"] for r in alignment.aligned_groups(docs, first, second).collect()}
    for i in range(len(texts)):
        assert ";".join("|".join(",".join(map(str, g[side])) for side in ("first", "second")) for g in real[i]) == hand.get(i, ("",))[0]
    odd = alignment.alignment_counts(odd_docs, first, second).collect()
    assert len(odd) == 11 and sum(r["n_a"] == 0 for r in odd) >= 2
    assert alignment.alignment_counts(make_docs([]), first, second).count() == 0


def test_cuts_are_all_common_ends():
    draw = random.Random(14)
    for size in (1, 2, 5, 60, 3000):
        sides = [np.array(sorted({*draw.sample(range(1, 4 * size + 1), size), 4 * size + 1})) for _ in range(2)]
        sparse = [sides[0], np.array([4 * size + 1])]
        for a, b in (sides, sides[::-1], sparse, [2 * sides[0] + 1, np.append(2 * sides[1][:-1], 8 * size + 3)]):
            first, second = alignment.common_cuts(a, b)
            common = np.intersect1d(a, b)
            assert (a[first - 1] == common).all() and (b[second - 1] == common).all()
