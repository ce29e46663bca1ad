"""Benchmark questions in documents: many languages, other values, shared phrases."""

from __future__ import annotations

import random

from ratebook.llm import decontamination


def _found(spark, items, texts, **options):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    return {(r["doc_id"], r["item_id"]): r for r in decontamination.find_benchmark_leaks(docs, benchmark, **options).collect()}


def test_questions_of_several_languages(spark):
    # Made-up questions for the test; the Chinese one asks how many apples Xiaoming has left.
    chinese = "小明有五个苹果，他吃了两个，还剩几个苹果？"
    items = ["Welche Stadt ist die Hauptstadt von Frankreich?", chinese, "Solve for x: 4x + 7 = 31", "What is 12 times 7?"]
    texts = ["Welche Farbe ist die Farbe von Gras?", "Welche Farbe ist die Lieblingsfarbe von Anna?",
             "Quiz: Welche Stadt ist die Hauptstadt von Frankreich? Paris.", f"今天天气很好。{chinese}我们明天再来。",
             "今天天气很好，我们去公园散步。", "Solve for x: 3x + 5 = 20", "What is 13 times 9?", "What is the name of the river?"]
    found = _found(spark, items, texts)
    assert set(found) == {(2, 0), (3, 1), (5, 2), (6, 3)}
    assert [found[k]["changed_values"] for k in sorted(found)] == [False, False, True, True]


def test_recall_of_questions_asked_with_other_values(spark):
    # Made-up questions for the test.
    forms = ["{a} has {x} apples and gives {y} of them to {b}. How many apples are left?",
             "A train travels {x} km in {y} hours. What is its average speed?",
             "How many metres of fence does {a} need around a garden of {x} by {y} m?",
             "If {x} workers build a wall in {y} days, how long do twice as many workers need?",
             "{a} is {x} years older than {b}, who turned {y} last week. How old is {a} now?",
             "What is {x} plus {y}?", "Solve for n: {x}n - {y} = 44", "A shop sells {x} pens for {y} euros. What does one pen cost?",
             "In the morning {a} read {x} pages, and in the evening {y} more than {b} did all day. Who read more?",
             "Find the area of a triangle with base {x} cm and height {y} cm."]
    rng = random.Random(4)

    def ask(form):
        a, b = rng.sample(["Anna", "Tom", "Mary Ann", "Omar", "Li Wei", "Ben", "Ingrid"], 2)
        x, y = rng.sample(range(2, 90), 2)
        return form.format(a=a, b=b, x=x, y=y)

    items = [ask(f) for f in forms]
    texts = [f"We met at noon. {ask(f)} Nobody knew the answer." for f in forms for _ in range(10)]
    found = _found(spark, items, texts)
    assert sum((i, i // 10) in found for i in range(len(texts))) / len(texts) >= 0.9
    assert all(doc // 10 == item for doc, item in found)


def test_shared_phrase_does_not_pair_all(spark):
    # Made-up items that all begin alike, as do the documents.
    phrase = "choose the best answer to the following question about the given text"
    rng = random.Random(5)
    word = lambda: "".join(rng.choices("abcdefghij", k=7))
    items = [f"{phrase} {' '.join(word() for _ in range(14))}" for _ in range(30)]
    texts = [f"{phrase} {' '.join(word() for _ in range(14))}" for _ in range(60)] + [items[3]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    item_windows = decontamination._windows(benchmark, "item_id", "text", None).withColumnRenamed("id", "item_id")
    doc_windows = decontamination._windows(docs, "doc_id", "text", [8]).withColumnRenamed("id", "doc_id")
    pairs = decontamination._pairs_to_compare(doc_windows, item_windows, 0.5).collect()
    assert [(r["doc_id"], r["item_id"]) for r in pairs] == [(60, 3)]
    assert set(_found(spark, items, texts)) == {(60, 3)}
    # With a lower threshold the phrase itself is enough, and all pairs are rightly found.
    assert len(_found(spark, items, texts, min_covered=0.4)) == 61 * 30


def test_leaking_documents_without_id_go(spark):
    # Made-up question for the test.
    item = "which of these seven bridges did the old postman cross twice on his way home"
    docs = spark.createDataFrame([(None, item, 1), (None, "a clean text", 2), (1, item, 3), (2, None, 4)], "doc_id long, text string, __id int")
    kept = decontamination.remove_contaminated(docs, spark.createDataFrame([(1, item)], "item_id long, text string"))
    assert kept.columns == docs.columns and sorted(r["__id"] for r in kept.collect()) == [2, 4]
    assert decontamination.remove_contaminated(docs.where("false"), docs.selectExpr("doc_id item_id", "text")).collect() == []
