"""Language, surrogates, pieces and scores: held-out accuracy, round trips and hand-computed cases."""

from __future__ import annotations

import os
import random
from collections import Counter
from math import log10

import numpy as np
import pytest
from pyspark.sql import functions as F

from salesmart.llm import katz, language, pieces, queries, surrogates


def test_languages_of_held_out_documents(spark, small_dir):
    found = queries.document_languages(spark, small_dir)
    docs = queries.read(spark, small_dir, "documents").select("doc_id", "lang")
    held_out = found.where("held_out").join(docs, "doc_id").where("lang is not null")
    right, all_rows = held_out.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("*")).first()
    assert all_rows > 100 and right > 0.98
    assert found.where("not accepted").count() == 0
    assert found.where("score < 0 or score > 1").count() == 0


def test_far_texts_are_rejected_and_odd_rows_are_undetermined(odd_docs, make_docs, spark, small_dir):
    model = language.train(queries.read(spark, small_dir, "documents"))
    far = make_docs([(1, "Это совсем другой язык", None, None), (2, "これは別の言語です", None, None)])
    assert not any(r["f"]["accepted"] for r in far.select(language.classifier(model)("text").alias("f")).collect())
    for trained in (model, language.train(odd_docs), language.train(make_docs([]))):
        found = {r["doc_id"]: r["f"] for r in odd_docs.select("doc_id", language.classifier(trained)("text").alias("f"))
                 .collect()}
        assert len(found) == 10
        assert all(found[i]["lang"] == "und" and not found[i]["accepted"] for i in (1, 2, 3, 8))


def test_surrogates_hide_entities_and_keep_their_form(make_docs):
    text = ("Mail ann.lee7@mail.example.org or call +1 (415) 555-0132. Mrs Ann Lee paid with 4111111111111111 "
            "from 10.20.30.40, DE44 5001 0517 5407 3249 31.\nFrau Lee; password=hunter2x")
    rows = make_docs([(1, text, None, None), (2, "again ann.lee7@mail.example.org", None, None),
                      (3, "Nothing here, not even 12 or 1999.", None, None), (4, None, None, None), (4, "", None, None)])
    found = {(r["doc_id"], r["entities"]): r["text"] for r in surrogates.pseudonymise(rows, "k").collect()}
    new = found[1, 9]
    for entity in ("ann.lee7", "555-0132", "Ann", "Lee", "4111111111111111", "10.20.30.40", "5407", "hunter2x"):
        assert entity not in new
    mail = new.split()[1]
    assert found[2, 1] == "again " + mail and mail.endswith(".org") and mail[3] == "."
    assert new.split("Mrs ")[1].split()[0].endswith("a")
    assert new.split("Mrs ")[1].split()[1] == new.split("Frau ")[1].split(";")[0]
    card = new.split("paid with ")[1].split()[0]
    assert surrogates._luhn([int(c) for c in card]) == 0 and card[0] == "4"
    assert found[3, 0] == "Nothing here, not even 12 or 1999." and found[4, 0] in (None, "")
    assert surrogates.pseudonymise(make_docs([]), "k").count() == 0


def test_every_mention_of_a_titled_name_is_replaced(make_docs):
    """All names are made up for the test."""
    docs = ["Ann rang. Mrs Ann Lee called. Ann Lee said: LEE, Ann's Leeds; Miss Ann left.",
            "Mr John Paul Smith, so Paul Smith and John.", "Herr Dr. J. Weber-Roth met Frau von der Aue. Roth, Aue, Weber.",
            "Ann Lee has no title here.", "Mr Kim Lee and Mrs Kim Roe: Kim Roe."]
    rows = surrogates.pseudonymise(make_docs([(i, text, None, None) for i, text in enumerate(docs)]), "k").collect()
    new = {r["doc_id"]: r["text"] for r in rows}
    ann, lee = new[0].split("Mrs ")[1].split()[:2]
    assert new[0] == f"{ann} rang. Mrs {ann} {lee} called. {ann} {lee} said: {lee.upper()}, {ann}'s Leeds; Miss {ann} left."
    john, paul, smith = new[1][3:].split(",")[0].split()
    assert new[1] == f"Mr {john} {paul} {smith}, so {paul} {smith} and {john}."
    weber, roth = new[2].split("J. ")[1].split()[0].split("-")
    aue = new[2].split("der ")[1].split(".")[0]
    assert new[2] == f"Herr Dr. J. {weber}-{roth} met Frau von der {aue}. {roth}, {aue}, {weber}."
    assert not {ann, lee, john, paul, smith, weber, roth, aue} & set("Ann Lee John Paul Smith Weber Roth Aue".split())
    assert new[3] == docs[3]
    kim, roe = new[4].split("Mrs ")[1].split(":")[0].split()
    assert new[4].split()[1].endswith("n") and kim.endswith("a") and new[4].endswith(f": {kim} {roe}.")


def test_labelled_secrets_are_replaced(make_docs):
    """All secrets are made up for the test."""
    secret = "95017526fc608ad71587f8ea5418b66ff2e6d38a"
    rows = {f'so token = "{secret}" it': secret, f"TOKEN: {secret}, then": secret, "api_key='a b-7' end": "a b-7",
            '{"clientSecret": "Xy9\\"z", "n": 1}': "Xy9", "Password: letmein.": "letmein", "apiKey=q1w2e3&n=1": "q1w2e3",
            "dbpassword=hunter2x": "hunter2x"}
    docs = make_docs([(i, text, None, None) for i, text in enumerate(rows)] + [(99, "monkey: banana, 3 tokens", None, None)])
    found = {r["doc_id"]: r for r in surrogates.pseudonymise(docs, "k").collect()}
    for i, (text, value) in enumerate(rows.items()):
        new = found[i]["text"]
        assert value not in new and found[i]["entities"] == 1 and len(new) == len(text), new
        assert new.startswith(text[:text.index(value)])
    assert found[0]["text"][12:52] == found[1]["text"][7:47] and found[0]["text"].endswith('" it')
    assert found[99]["text"] == "monkey: banana, 3 tokens"


def test_names_keep_their_script_and_academic_titles_count(make_docs):
    """All names are made up for the test."""
    docs = ["Mr 山田 met Frau Παπαδοπούλου.", "Dr Ann Lee wrote. Ann Lee, Prof. Roe.", "Dr Ann Lee is Mrs Ann Lee.", "господин Иванов"]
    rows = surrogates.pseudonymise(make_docs([(i, text, None, None) for i, text in enumerate(docs)]), "k").collect()
    new = {r["doc_id"]: r["text"] for r in rows}
    yamada, greek = new[0][3:5], new[0].split("Frau ")[1][:-1]
    assert all("\u4e00" <= c <= "\u9fff" for c in yamada) and yamada != "山田" and new[0][5:15] == " met Frau "
    assert all("\u0370" <= c <= "\u03ff" for c in greek) and greek[0].isupper() and greek[1:].islower()
    ann, lee = new[1].split()[1:3]
    assert new[1].startswith(f"Dr {ann} {lee} wrote. {ann} {lee}, Prof. ") and not {ann, lee} & {"Ann", "Lee"} and "Roe" not in new[1]
    first, second = new[2].split(" is Mrs ")
    assert first == "Dr " + second[:-1] and second.split()[0].endswith("a")
    assert all("а" <= c <= "я" for c in new[3].split()[1].lower())


def test_surrogates_never_collide(spark):
    names = [(kind, entity) for kind, entity in
             [("email", f"{a}@{b}.com") for a in "abcdefghijklmnop" for b in "xyzuvw"]
             + [("phone", f"+1 {i}") for i in range(10)] + [("ip", f"1.2.3.{i}") for i in range(50)]]
    found = surrogates.assign_surrogates(spark.createDataFrame(names, "kind string, entity string"), "k").collect()
    assert len(found) == len(names) == len({r["surrogate"] for r in found})
    assert not {r["surrogate"] for r in found} & {entity for _, entity in names}


def test_pieces_equal_the_library_s_own_search_by_score(small_dir, spark, tmp_path):
    """On the same pieces and scores, the library's search for the best sum finds the same ids."""
    model = pytest.importorskip("sentencepiece.sentencepiece_model_pb2").ModelProto()
    from sentencepiece import SentencePieceProcessor
    with open(os.path.join(os.environ["TOKENIZER_DIR"], queries.PIECE_MODEL), "rb") as file:
        model.ParseFromString(file.read())
    model.trainer_spec.model_type = 1  # search by score
    for piece in model.pieces:  # the library sums in single precision, in which scores of -1e9 hide all others
        piece.score = max(piece.score, -40_000.0)
    path = f"{tmp_path}/scores.model"
    with open(path, "wb") as file:
        file.write(model.SerializeToString())
    other, own = SentencePieceProcessor(model_file=path), pieces.load_pieces(path)
    docs = [r["text"][:250] for r in queries.read(spark, small_dir, "documents").select("text").limit(200).collect()]
    for text in [*docs, " ", "  two  blanks \n\n end ", "日本 naïve 🙂\ttab"]:
        assert pieces.encode_text(text, own).tolist() == other.encode(text), text


def test_streamed_ids_equal_those_of_a_full_search():
    score = {"a": -3.0, "b": -3.0, "ab": -4.0, "ba": -4.1, "aba": -5.5, "bb": -5.0, "aab": -6.5}
    small = pieces.Pieces(pieces.letter_tree({p: (i, s) for i, (p, s) in enumerate(score.items())}, -20.0), {}, 99, 3, -20.0)
    names, draw = list(score), random.Random(5)
    for _ in range(200):
        text = "".join(draw.choice("ab") for _ in range(draw.randrange(1, 60)))
        best = [0.0] + [-1e9] * len(text)
        for end in range(1, len(text) + 1):
            best[end] = max(best[s] + score[text[s:end]] for s in range(max(0, end - 3), end) if text[s:end] in score)
        ids = pieces.segment(text, small)
        assert "".join(names[i] for i in ids) == text
        assert abs(sum(score[names[i]] for i in ids) - best[-1]) < 1e-6


def test_pieces_restore_every_text(odd_docs, make_docs):
    found = queries.encode(odd_docs).collect()
    assert len(found) == 11 and all(r["restored"] for r in found)
    assert queries.encode(make_docs([])).count() == 0


def katz_by_hand(texts):
    """Chance of a word after another (None is the end and what precedes a text), and all known words."""
    follow = Counter(pair for text in texts for pair in zip([None, *text.split()], [*text.split(), None]))
    count = Counter(w for text in texts for w in [*text.split(), None])

    def discounted(counts):
        share = katz.good_turing(Counter(counts.values()))
        return {k: n * share[n] if n <= katz.DISCOUNTED else float(n) for k, n in counts.items()}

    one, two, total = discounted(count), discounted(follow), sum(count.values())
    left = total - sum(one.values())
    size = total + (left < 1e-9)

    def low(w):
        return one.get(w, left if left > 1e-9 else 1.0) / size

    def chance(first, second):
        after = [w for v, w in follow if v == first]
        if not after:
            return low(second)
        free = count[first] - sum(two[first, w] for w in after)
        whole = count[first] + (free < 1e-9)
        if (first, second) in two:
            return two[first, second] / whole
        return (free if free > 1e-9 else 1.0) / whole * low(second) / (1 - sum(map(low, after)))

    return chance, set(count)


@pytest.mark.parametrize("limits", [{}, {"hot_share": 0.1, "numbers": 6, "part_pairs": 300}, {"hot_share": 1.0}])
def test_scores_equal_katz_by_hand(make_docs, words, limits):
    draw = random.Random(11)
    texts = [" ".join(draw.choice(words[:12] if draw.random() < 0.8 else words[:90]) for _ in range(draw.randrange(25)))
             for _ in range(150)] + ["often often"] * 9
    chance, known = katz_by_hand([text for i, text in enumerate(texts) if i % 5])
    for first in [*list(known)[:20], "unheard"]:
        assert abs(sum(chance(first, w) for w in [*known, "unheard"]) - 1) < 1e-9
    docs = make_docs([(i, text, None, None) for i, text in enumerate(texts)]).withColumn("held_out", F.col("doc_id") % 5 == 0)
    found = {r["doc_id"]: r["score"] for r in katz.score(docs, **limits).collect()}
    for i, text in enumerate(texts):
        mine = text.split()
        assert abs(found[i] - sum(log10(chance(*p)) for p in zip([None, *mine], [*mine, None]))) < 1e-6, text


def test_scores(make_docs, odd_docs, words):
    draw = random.Random(6)
    rows = [(i, " ".join(draw.choice(words[:40] if draw.random() < 0.8 else words) for _ in range(30)), None, None)
            for i in range(400)]
    docs = make_docs(rows).withColumn("held_out", F.col("doc_id") % 10 == 0)
    found = {r["doc_id"]: r for r in katz.score(docs).collect()}
    count = Counter(w for i, text, *_ in rows if i % 10 for w in [*text.split(), None])
    total = sum(count.values())
    for i, text, *_ in rows:
        mine = [*text.split(), None]
        base = sum(log10((count[w] + 0.1) / (total + 0.1 * (len(count) + 1))) for w in mine)
        assert (found[i]["n_tokens"], found[i]["train_tokens"]) == (31, total)
        assert found[i]["n_known"] == sum(count[w] > 0 for w in mine) and abs(found[i]["base_score"] - base) < 1e-6
    held_out = [r for r in found.values() if r["held_out"]]
    assert sum(r["score"] for r in held_out) > sum(r["base_score"] for r in held_out)
    for held in (True, False):
        odd = katz.score(odd_docs.withColumn("held_out", F.lit(held))).collect()
        assert len(odd) == 11 and all(r["score"] <= 0 for r in odd)
    assert katz.score(make_docs([]).withColumn("held_out", F.lit(False))).count() == 0
