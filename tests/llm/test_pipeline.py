"""All stages of the corpus pipeline on a small table with known survivors."""

from __future__ import annotations

import corpus_pipeline
import sentencepiece

from ratebook.llm.jobs import PIECE_MODEL
from ratebook.llm.runtime import tokenizer_file


def test_known_documents_survive(spark, tmp_path):
    # Made-up documents: a copy, a near copy, a leaked question, and texts without a language.
    story = " ".join(f"{w} walked over the {c} hill to the {w} market" for w in ("Anna", "Omar", "Ingrid", "Tomas") for c in ("green", "steep", "long"))
    item = "which of these seven bridges did the old postman cross twice on his way home"
    other = "el jardín de la casa vieja tiene una puerta verde y un árbol muy alto junto al río"
    rows = [(1, story, "en"), (2, story, None), (3, story.upper(), "en"), (4, f"Quiz time. {item}? Nobody knew.", "en"),
            (5, other, "es"), (6, "12 + 7 = 19", None), (7, None, "en"), (8, "", None), (9, "the market opens at nine and closes late in the evening", None)]
    docs = spark.createDataFrame([(*r, "web", len(r[1] or "")) for r in rows], "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    found = {r["doc_id"]: r for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert set(found) == {1, 5, 9} and all(r["lang"] for r in found.values())
    library = sentencepiece.SentencePieceProcessor(model_file=tokenizer_file(PIECE_MODEL))
    for r in found.values():
        ids = library.encode(r["text"], add_bos=True, add_eos=True)
        assert bytes(r["piece_ids"]) == b"".join(i.to_bytes(4, "little") for i in ids)


def test_empty_documents(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
