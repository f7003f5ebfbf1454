"""Language profiles: held-out accuracy, distances and odd texts."""

import random

from tracemill.llm import language

#: Word parts of four made-up languages.
PARTS = {"aa": "ka lo mi tu re", "bb": "sch ein ung ßer zu", "cc": "да не по ст ка", "dd": "eau éle que oi ux"}


def text(rng, lang, words=60):
    return " ".join("".join(rng.choices(PARTS[lang].split(), k=rng.randint(1, 3))) for _ in range(words))


def test_held_out_texts_are_recognised(documents):
    rng = random.Random(1)
    rows = [(i, text(rng, lang), lang, None) for i, lang in enumerate(sorted(PARTS) * 30)]
    docs = documents(rows)
    found = language.identify(docs.where("doc_id >= 60"), language.learn_profiles(docs.where("doc_id < 60"))).collect()
    assert len(found) == 60 and all(r.lang == r.lang_pred and 0 < r.score <= 1 for r in found)


def test_texts_without_letters_are_undetermined(documents):
    docs = documents([(0, "ka lo ka", "aa", None), (1, None, "aa", None), (2, "", None, None), (3, "42 !?", "aa", None), (4, "KA", None, None), (None, "ka " * 50_000, None, None)])
    found = {r.doc_id: (r.lang_pred, r.score > 0) for r in language.identify(docs, language.learn_profiles(docs)).collect()}
    assert found == {0: ("aa", True), 1: ("und", False), 2: ("und", False), 3: ("und", False), 4: ("aa", True), None: ("aa", True)}


def test_without_profiles_every_text_is_undetermined(documents):
    docs = documents(["some text"])
    assert [r.lang_pred for r in language.identify(docs, language.learn_profiles(docs.where("false"))).collect()] == ["und"]
    assert language.identify(docs.where("false"), language.learn_profiles(docs)).count() == 0


def test_profiles_rank_ngrams_by_count(documents):
    rows = language.learn_profiles(documents(["ab ab b", "Ab"]), length=3).orderBy("rank").collect()
    b, a = ord("b"), ord("a")
    assert [r.gram for r in rows] == [b, b << 16 | 1, a]  # b and a b that ends a word four times, a three times


def test_texts_with_letters_stay_where_no_language_is_named(documents):
    texts = ["a text", "текст", "12 34", "", None, "é"]
    kept = language.drop_unrecognised(documents([(i, t, None, "web") for i, t in enumerate(texts)]))
    assert sorted(r.doc_id for r in kept.collect()) == [0, 1, 5]
