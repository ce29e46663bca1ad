"""Language models from unusual training tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from ratebook.llm import language


def test_documents_stay_when_no_language_is_labelled(spark):
    docs = spark.createDataFrame([(1, "some words", None), (2, "otras palabras", None), (3, "12 + 7", None), (4, None, None)],
                                 "doc_id long, text string, lang string")
    model = language.train(docs, F.lit(True))
    assert sorted(r["doc_id"] for r in language.keep_identified(docs, model).collect()) == [1, 2]
    rows = {r["doc_id"]: (r["lang_pred"], r["score"]) for r in language.identify(docs, model).collect()}
    assert rows == {1: (None, 0), 2: (None, 0), 3: ("und", 0), 4: ("und", 0)}


def test_every_language_is_learned(spark, monkeypatch):
    # Made-up languages, each with letters of its own.
    rows = [(i, " ".join(chr(0x4E00 + 9 * (i % 230) + k) * 2 for k in range(9)), f"l{i % 230:03}") for i in range(690)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    monkeypatch.setattr(language, "ALL_TRAINING_TEXTS", 300)
    monkeypatch.setattr(language, "ALL_LANDMARKS", 240)
    model = language.train(docs, F.lit(True), per_language=1)
    assert len(model.languages) == 230
    model = language.train(docs, F.lit(True))
    names, _ = language.predict(model, [r[1] for r in rows])
    assert names == [r[2] for r in rows]


def test_languages_to_keep_and_missing_labels(spark):
    # Made-up texts of two languages, one document twice.
    words = {"en": "the house with an old door and the garden", "es": "la casa con una puerta vieja y el jardín"}
    rows = [(i, f"{words[lang]} {i}", lang) for i, lang in enumerate(["en", "es"] * 20)]
    docs = spark.createDataFrame(rows + rows[:1], "doc_id long, text string, lang string")
    model = language.train(docs, F.lit(True))
    odd = spark.createDataFrame([(1, "the old garden", None), (2, "el jardín y la puerta", None), (3, "la casa vieja", "pt"), (4, "12", "en"), (5, None, None)],
                                docs.schema)
    kept = {r["doc_id"]: r["lang"] for r in language.keep_identified(odd, model).collect()}
    assert kept == {1: "en", 2: "es", 3: "pt"}
    assert {r["doc_id"] for r in language.keep_identified(odd, model, languages=["es"]).collect()} == {2, 3}
    assert language.keep_identified(odd.drop("lang"), model).columns == ["doc_id", "text"]
    assert language.train(docs.where("false"), F.lit(True)).languages == ()
    assert language.identify(docs.where("false"), model).collect() == []


def test_kernel_scores_equal_those_from_sets_of_ngrams(spark):
    """Kernel values of texts and landmarks, counted with Python sets."""
    def grams(text):
        clean = " ".join("".join(c if c.isalpha() else " " for c in text.lower()).split())
        return {clean[i:i + n] for n in (1, 2, 3) for i in range(len(clean) - n + 1)}

    texts = ["the cat, and the dog", "el gato y el perro", "a cat"]
    marks = [language.present_ngrams(t) for t in texts]
    for one, a in zip(texts, marks):
        for other, b in zip(texts, marks):
            assert abs(float(a @ b) - len(grams(one) & grams(other))) <= 1  # two n-grams may share a slot
