"""Corpus operators against the public libraries, brute force and exact round trips."""

from __future__ import annotations

import random
import tracemalloc
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from ratebook.llm import (decontamination, entropy, fingerprints, language, page_text, pieces, pretokens, simhash, token_counts,
                          token_files)
from ratebook.llm.page_layouts import MAIN, made_page
from ratebook.llm.runtime import read_local_file, tokenizer_file
from ratebook.sources.sinks import scratch_path

# Made-up texts with what real ones rarely hold: nulls, blanks, controls, long and mixed scripts.
ODD_TEXTS = [None, "", "   ", "a", "\n\n", "The cat, the CAT. it's 3.14!", "x<|endoftext|>y", "\x1c a\x1fb \x85 \xa0", "İΣς ǰ e\u0301",
             "中文 かな 😀", "word " * 5000, "a" * 20000, "▁ ▁▁  two  spaces", "<s> </s>", "ends.. ,. _."]


@pytest.fixture(scope="module")
def odd_docs(spark):
    rows = [(i, t, "clash") for i, t in enumerate(ODD_TEXTS)] + [(3, "a", "clash"), (None, "no key", None)]
    return spark.createDataFrame(rows, "doc_id long, text string, score string")


def _empty(docs):
    return docs.where("false")


def test_token_counts_equal_the_tokenizer(odd_docs):
    from tokenizers import Tokenizer

    path = tokenizer_file("word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    rows = token_counts.count_tokens(odd_docs, path).collect()
    assert len(rows) == len(ODD_TEXTS) + 2
    assert all(r["n_tokens"] == len(library.encode(r["text"] or "", add_special_tokens=False).ids) for r in rows)
    assert token_counts.count_tokens(_empty(odd_docs), path).count() == 0


def test_pieces_equal_the_library_and_decode():
    from sentencepiece import SentencePieceProcessor

    content = read_local_file(tokenizer_file("piece_bpe_32k.model"))
    library, codec, rng = SentencePieceProcessor(model_proto=content), pieces.load_codec(content), random.Random(5)
    parts = ["a", "the", " the", "ing", " ", "  ", "\n", "é", "中", "😀", "==", "--", ".", "xx", "\t", "1"]
    texts = [t or "" for t in ODD_TEXTS] + ["".join(rng.choices(parts, k=rng.randint(1, 15))) for _ in range(3000)]
    for text, ids in zip(texts, codec.encode_all(texts)):
        expected = library.encode(text, add_bos=True, add_eos=True)
        assert np.frombuffer(ids, "<u4").tolist() == expected
        assert codec.decode(ids) == library.decode(expected)


def test_piece_encoder_keeps_little_of_rare_words():
    codec = pieces.PieceCodec(read_local_file(tokenizer_file("piece_bpe_32k.model")))
    # Made-up words, all different.
    texts = [" ".join(f"{chr(97 + i % 26)}q{chr(97 + i // 26 % 26)}{chr(97 + i // 676 % 26)}{chr(97 + i // 17576)}" for i in range(k, k + 1000)) for k in range(0, 200_000, 1000)]
    codec.encode_all(["once, so that all imports are done"])
    tracemalloc.start()
    try:
        for k in range(0, len(texts), 50):
            codec.encode_all(texts[k:k + 50])
        assert tracemalloc.get_traced_memory()[0] < 28e6
    finally:
        tracemalloc.stop()


def test_piece_columns_handle_odd_rows(odd_docs):
    path = tokenizer_file("piece_bpe_32k.model")
    encoded = pieces.encode_pieces(odd_docs, path)
    rows = pieces.decode_pieces(encoded, path, output="back").where("doc_id < 2").collect()
    assert [(len(r["piece_ids"]), r["back"]) for r in rows] == [(8, ""), (8, "")]
    assert pieces.encode_pieces(_empty(odd_docs), path).count() == 0


@pytest.mark.parametrize("n", [0, 1, 1024, 1025, 300_000])
def test_entropy_coding_round_trip(n):
    ids = np.minimum(np.random.default_rng(n).zipf(1.3, n), 999).astype(np.uint32)
    table = entropy.make_table(entropy.scaled_frequencies(np.bincount(ids, minlength=1000)))
    block = entropy.encode_block(ids, table)
    assert np.array_equal(entropy.decode_block(block, table), ids)
    assert np.array_equal(entropy.decode_block(block, table, n // 3, n // 2), ids[n // 3:n // 2])


def test_token_files_keep_order_and_ids(spark, odd_docs):
    from tokenizers import Tokenizer

    tokenizer = tokenizer_file("word_bpe_49k.json")
    path = scratch_path(spark, "token-files-test")
    token_files.write_token_files(odd_docs, path, tokenizer)
    rows = sorted(token_files.read_token_files(spark, path).collect(), key=lambda r: r["start"])
    library = Tokenizer.from_file(tokenizer)
    source = sorted(odd_docs.collect(), key=lambda r: (r["doc_id"] is not None, r["doc_id"], r["text"] or ""))
    start = 0
    for row, doc in zip(rows, source, strict=True):
        ids = library.encode(doc["text"] or "", add_special_tokens=False).ids + [1]
        assert (row["doc_id"], row["start"]) == (doc["doc_id"], start)
        assert zlib.crc32(row["ids"]) == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)
    empty = scratch_path(spark, "token-files-empty")
    token_files.write_token_files(_empty(odd_docs), empty, tokenizer)
    assert token_files.read_token_files(spark, empty).count() == 0


def _groups(rows):
    """Components by comparing all pairs."""
    root = list(range(len(rows)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(rows):
        for j in range(i):
            if (int(a["fingerprint"], 16) ^ int(rows[j]["fingerprint"], 16)).bit_count() <= 2:
                root[find(i)] = find(j)
    return [find(i) for i in range(len(rows))]


def test_near_duplicates_equal_brute_force(spark):
    rng = random.Random(3)
    base = [" ".join(rng.choices("abcdefgh", k=400)) for _ in range(6)]
    texts = [t[:200] + rng.choice("abcdefgh") + t[201:] for t in base for _ in range(15)] + [None, "", " ", "A b", "a B"]
    docs = spark.createDataFrame([(i + 5, t) for i, t in enumerate(texts)] + [(None, "only without key"), (None, "only without key")],
                                 "doc_id long, text string")
    rows = simhash.near_duplicates(docs).collect()
    assert len(rows) == len(texts) + 2
    found = _groups(rows)
    for group in set(found):
        members = [r for r, g in zip(rows, found) if g == group]
        ids = [r["doc_id"] for r in members if r["doc_id"] is not None]
        assert {r["component_id"] for r in members} == {min(ids, default=None)}
    kept = simhash.keep_one_per_group(docs.union(docs)).collect()
    assert len(kept) == len(set(found))
    assert simhash.near_duplicates(_empty(docs)).count() == 0


def test_fingerprints(spark):
    long = " ".join(str(i) for i in range(4000))
    part = " ".join(str(i) for i in range(1000))
    docs = spark.createDataFrame([(long, part), (None, ""), ("", "a b"), ("a b", "A  b"), (long, long)], "a string, b string")
    marked = docs.select(fingerprints.fingerprint(F.col("a")).alias("a"), fingerprints.fingerprint(F.col("b")).alias("b"))
    rows = marked.select(fingerprints.resemblance(F.col("a"), F.col("b")).alias("near"),
                         fingerprints.containment(F.col("b"), F.col("a")).alias("inside"),
                         (F.size(fingerprints.merge(F.col("a"), F.col("b"))) == F.size("a")).alias("merged")).collect()
    assert rows[0]["near"] == pytest.approx(0.25, abs=0.08) and rows[0]["inside"] == 1 and rows[0]["merged"]
    assert [r["near"] for r in rows[1:]] == [1, 0, 1, 1]


def test_benchmark_leaks_with_other_values(spark):
    # Made-up questions for the test.
    item = "A train leaves the old station with 12 wagons and stops after 12 hours while Anna counts 30 km of track"
    same = item.replace("12", "45").replace("Anna", "Peter").replace("30 km", "7 miles")
    uneven = item.replace("12 wagons", "45 wagons").replace("30", "8")
    docs = spark.createDataFrame([(1, f"Before. {item} after that"), (2, same), (3, uneven), (4, "nothing of the kind"), (5, None), (6, "")],
                                 "doc_id long, text string")
    benchmark = spark.createDataFrame([(9, item), (9, item), (8, None), (7, "")], "item_id long, text string")
    rows = {r["doc_id"]: r for r in decontamination.find_benchmark_leaks(docs, benchmark).collect()}
    assert set(rows) == {1, 2}
    assert not rows[1]["changed_values"] and rows[2]["changed_values"]
    assert sorted(r["doc_id"] for r in decontamination.remove_contaminated(docs, benchmark).collect()) == [3, 4, 5, 6]
    assert decontamination.find_benchmark_leaks(docs, _empty(benchmark)).count() == 0


def _leaks(spark, items, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    return {(r["doc_id"], r["item_id"]): r for r in decontamination.find_benchmark_leaks(docs, benchmark).collect()}


def test_exact_copies_of_short_benchmark_items(spark):
    # Made-up questions for the test.
    items = ["What is 12 times 7?", "Tom has 5 apples and eats 2.", "12 + 7 = ?"]
    found = _leaks(spark, items, ["We ask: what is 12 times 7? Nobody knows", "Exercise Tom has 5 apples and eats 2. Next", "so 12 + 7 = 19",
                                  "What is 13 times 7?", "from 12 to 7, or 12 7"])
    assert set(found) == {(0, 0), (1, 1), (2, 2), (3, 0)}
    assert all(r["covered"] == 1 and r["changed_values"] == (doc == 3) for (doc, _), r in found.items())


def test_benchmark_items_with_longer_names_and_more_words(spark):
    # Made-up questions for the test.
    items = ["Tom has 5 apples and eats 2.",
             "every morning the slow ferry goes from New York to the island with many people and in the evening it comes back "
             "from there to Boston with only half of them on board"]
    moved = items[1].replace("New York", "Paris").replace("in the evening it", "in the late evening it").replace("half of", "about half of")
    found = _leaks(spark, items, ["Ben has 7 apples and eats 3.", "Summary Mary Ann has 7 apples and eats 3.", moved, "Ben has 7 pears and sells 3."])
    assert set(found) == {(0, 0), (1, 0), (2, 1)}
    assert all(r["changed_values"] for r in found.values()) and found[2, 1]["covered"] > 0.7


def test_benchmark_copy_with_one_misspelt_name(spark):
    # Made-up question for the test.
    item = ("on the first day of the week our neighbour Anna plants three rows of beans behind the old house and on the last day "
            "of the same week her brother asks Anna how many of them have come up by then")
    found = _leaks(spark, [item], [item.replace("asks Anna", "asks Amna"), item])
    assert set(found) == {(0, 0), (1, 0)}
    assert found[0, 0]["covered"] > 0.9 and found[1, 0]["covered"] == 1


def test_language_accuracy_on_held_out_documents(spark, sf001, odd_docs):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    model = language.train(docs, ~language.held_out())
    rows = language.identify(docs.where(language.held_out()), model).select("lang", "lang_pred").collect()
    assert sum(r["lang"] == r["lang_pred"] for r in rows) / len(rows) > 0.97
    odd = {r["doc_id"]: r for r in language.identify(odd_docs, model).collect()}
    assert all(odd[i]["lang_pred"] == "und" and odd[i]["score"] == 0 for i in (0, 1, 2, 4))
    assert language.keep_identified(odd_docs, model).columns == odd_docs.columns


def test_page_text_on_unseen_layouts(spark):
    weights, right, total = dict(page_text.train_labeller()), 0, 0
    for seed in range(90_000, 90_150):
        blocks = page_text.text_blocks(made_page(seed))
        plain = [b._replace(text=b.text.replace(MAIN, "")) for b in blocks]
        found = page_text.label_blocks(weights, [np.stack([page_text.block_vector(b) for b in plain])])[0]
        right, total = right + sum(f == (MAIN in b.text) for f, b in zip(found, blocks)), total + len(blocks)
    assert right / total > 0.97
    page = ("<html><body><nav><a href=x>Home</a></nav><article><h1>T &amp; t</h1><p>One\n two<p>Three <b>four<script>x='</p>'</script>"
            "</article><footer>&copy; site</footer>")
    rows = page_text.extract_main_text(spark.createDataFrame([(page,), (None,), ("",)], "html string")).collect()
    assert [r["text"] for r in rows] == ["T & t\nOne two\nThree four", "", ""]
    # Made-up articles with more than paragraphs in them.
    parts = {"<table><caption>Sales</caption><tr><th>Year</th><th>Sum</th></tr><tr><td>2020</td><td>14</td></tr></table>": "Sales\nYear\nSum\n2020\n14",
             "<dl><dt>Oak</dt><dd>A hard wood.</dd></dl>": "Oak\nA hard wood.", "<pre><code>print(1)</code></pre>": "print(1)",
             "<figure><img src=x><figcaption>The old mill</figcaption></figure>": "The old mill", "<ol><li>Mix it<li>Bake it</ol>": "Mix it\nBake it"}
    pages = [f"<body><nav><a href=/>Home</a></nav><article><h1>A report</h1><p>The first part of the text.</p>{part}<p>The last part of it.</p>"
             "</article><footer><p>Copyright, all rights reserved</p></footer></body>" for part in parts]
    assert page_text.main_texts(weights, pages) == [f"A report\nThe first part of the text.\n{t}\nThe last part of it." for t in parts.values()]
    assert page_text.extract_main_text(spark.createDataFrame([], "html string")).collect() == []


def test_ids_of_many_texts_equal_those_of_each():
    content, rng = read_local_file(tokenizer_file("word_bpe_49k.json")), random.Random(9)
    parts = ["The", " cat", ".", ",", " ", "  ", "\n", "\t", "\x0b", "\x0c", "\x1c", "\x85", "\xa0", "　", "é", "中", "<|", "1", "_", "'s"]
    texts = ODD_TEXTS + ["".join(rng.choices(parts, k=rng.randint(1, 20))) for _ in range(5000)]
    ids, lengths = pretokens.encode_all(texts, pretokens.id_cache(content))
    library = pretokens.load_tokenizer(content)
    expected = [library.encode(t or "", add_special_tokens=False).ids for t in texts]
    assert lengths.tolist() == [len(e) for e in expected]
    assert ids.tolist() == [i for e in expected for i in e]
    assert [len(a) for a in pretokens.encode_all([], pretokens.id_cache(content))] == [0, 0]
