"""Every corpus tool on empty tables and on odd rows, all made up for the tests."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tipscope.llm.lines import remove_repeated_lines
from tipscope.llm.main_text import extract_main_text, fit_main_text
from tipscope.llm.mixing import mix_sources
from tipscope.llm.near_vectors import similar_vectors
from tipscope.llm.quality import describe, fit_quality, score_quality
from tipscope.llm.token_files import read_token_file, write_token_file
from tipscope.llm.tokens import count_tokens, encoder, tokenizer_text
from tipscope.llm.vector_search import integer_vectors

needs_tokenizer = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR names no tokenizer folder")

#: Columns of other tools' making, which a table may bring along.
EXTRA = ["group", "item", "key", "keys", "n", "component_id", "kept", "line", "label", "features", "hub", "part", "_leaf", "_gone", "_place"]
LONG = " ".join(f"word{k * k % 7919}" for k in range(60_000))


def with_extra(table):
    return table.select("*", *[F.lit("x").alias(c) for c in EXTRA if c not in table.columns])


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(1, LONG, "en", "web"), (2, LONG + " end", "en", "web"), (3, None, None, None), (4, "", "en", None), (5, " \t\n\n", "de", "web")]
    rows += [(6, "a line that stands here twice\na line that stands here twice", "de", "web"), (7, "\x00 é́ 日本語 😀", "", "")]
    return with_extra(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).cache()


@pytest.fixture(scope="module")
def vectors(spark):
    rows = [(1, [1.0, 0.0], 1), (2, [1.0, 0.0], 1), (3, [], 1), (4, None, 1), (5, [1.0, None], 1), (6, [float("inf"), 0.0], 1), (7, [1e-300, 0.0], 1), (8, [1.0], 1)]
    return with_extra(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).cache()


def test_odd_lines_are_removed_and_columns_stay(docs):
    rest = remove_repeated_lines(docs)
    assert set(rest.columns) == {*docs.columns, "n_removed"}
    found = {r.doc_id: (r.n_removed, r.text) for r in rest.collect()}
    assert found[2] == (1, "") and found[3] == (0, None) and found[5] == (0, " \t\n\n")
    assert found[6] == (1, "a line that stands here twice")
    assert {r._gone for r in rest.collect()} == {"x"}


def test_odd_vectors_link_with_nothing(vectors):
    found = {r.vec_id: (r.n_links, r.component_id) for r in similar_vectors(vectors).collect()}
    assert found == {1: (2, 1), 2: (2, 1), 7: (2, 1)} | {k: (0, k) for k in (3, 4, 5, 6, 8)}


def test_odd_sources_are_mixed_and_columns_stay(docs):
    counted = docs.withColumn("n_tokens", F.when(F.col("doc_id") != 4, F.col("doc_id") * 10))
    mixed = mix_sources(counted, exponent=1.0)
    assert set(mixed.columns) == {*counted.columns, "epoch"}
    # Natural shares take every document with tokens once.
    assert sorted(r.doc_id for r in mixed.collect() if r.n_tokens) == [1, 2, 3, 5, 6, 7]


def test_quality_is_learnt_and_odd_texts_are_scored(spark, docs):
    rows = [(k, "a calm sentence about the harbour and its boats, told well." * (1 + k % 3) if k % 2 else "### $$ 99 ###" * (1 + k % 3)) for k in range(100, 300)]
    described = describe(spark.createDataFrame(rows, "doc_id long, text string"))
    labels = spark.createDataFrame([(k, k % 2) for k, _ in rows] + [(100, None), (None, 1)], "doc_id long, quality int")
    trees = fit_quality(described, labels)
    held = [r for r in score_quality(described, trees).collect() if r.held_out]
    assert held and all(r.predicted == r.doc_id % 2 and zlib.crc32(str(r.doc_id).encode()) % 5 == 0 for r in held)
    odd = score_quality(describe(docs), trees).collect()
    assert len(odd) == 7 and all(0 <= r.score <= 1 for r in odd)
    assert score_quality(describe(docs.limit(0)), trees).count() == 0


def test_odd_pages_have_a_text(spark):
    page = "<html><body><nav><a href=x>Home</a> <a href=y>News</a></nav><article><h1>Boats</h1><p>{}</p></article><footer>Imprint</footer></body></html>"
    rows = [(k, "u", page.format(f"Number {k} lay in the harbour all summer, and nobody came to sail it away.")) for k in range(60)]
    rows += [(100, None, None), (101, "u", ""), (102, "u", "<p"), (103, "u", "</div></p>&#0;&bogus;<<>"), (104, "u", "<div>" * 3000)]
    pages = with_extra(spark.createDataFrame(rows, "page_id long, url string, html string"))
    trees = fit_main_text(pages)
    found = {r.page_id: r for r in extract_main_text(pages, trees).collect()}
    assert len(found) == 65 and all(r.n_chars == len(r.text) for r in found.values())
    assert found[100].text == found[101].text == found[104].text == ""
    assert found[7].text == "Boats\n\nNumber 7 lay in the harbour all summer, and nobody came to sail it away."
    assert extract_main_text(pages.limit(0), trees).count() == 0


@needs_tokenizer
def test_token_file_round_trip(spark, docs, scratch):
    write_token_file(docs.union(docs.where("doc_id = 6")), str(scratch / "file"))
    found = read_token_file(spark, str(scratch / "file")).orderBy("start").collect()
    plain = encoder(tokenizer_text()).tokenizer
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    start = 0
    assert [r.doc_id for r in found] == [1, 2, 3, 4, 5, 6, 6, 7]
    for row in found:
        ids = [*plain.encode(texts[row.doc_id], add_special_tokens=False).ids, 1]
        assert np.frombuffer(row.ids, "<u4").tolist() == ids
        assert (row.start, row.n_tokens) == (start, len(ids))
        start += len(ids)
    write_token_file(docs.limit(0), str(scratch / "none"))
    assert read_token_file(spark, str(scratch / "none")).count() == 0


@needs_tokenizer
def test_tokens_are_counted_beside_all_columns(docs):
    counted = count_tokens(docs)
    assert counted.columns == [*docs.columns, "n_tokens"]
    assert {r.doc_id for r in counted.where("n_tokens = 1").collect()} == {3, 4, 5}


@needs_tokenizer
def test_pieces_give_the_ids_of_the_whole_text():
    encode = encoder(tokenizer_text())
    texts = ["It's I'LL 'Sx '''s don'ta ..'s a'b", "<|endoftext|>x A<|STARTOFTEXT|> y<|startoftext|>", "İstanbul ΑΣ ΑΣ. é ́e", "a\x00b\x1c\x85c\xa0d　e"]
    texts += [gap.join(map(chr, range(1, 0x250))) for gap in ("", " ", "a", "'")]
    for text in texts:
        ids = encode.tokenizer.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(encode(pa.array([text]))[0].as_py(), encode.dtype).tolist() == [*ids, 1], text
