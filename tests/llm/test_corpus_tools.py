"""The corpus tools on small rows made up for the tests, odd ones among them."""

from __future__ import annotations

import time
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from tipscope.llm.components import SHUFFLE_CLEANUP, release, stored
from tipscope.llm.huffman import STRIDE, Code, code_lengths
from tipscope.llm.lines import line_groups, remove_repeated_lines
from tipscope.llm.main_text import Page
from tipscope.llm.mixing import share_budget
from tipscope.llm.near_documents import similar_documents
from tipscope.llm.near_vectors import _find_links, similar_vectors
from tipscope.llm.packing import pack, plan_bins
from tipscope.llm.token_files import _build_blocks
from tipscope.llm.vector_search import integer_vectors, largest_inner_products

WORDS = [f"w{k}" for k in range(200)]
TEXTS = "doc_id long, text string"


def test_documents_link_by_shingles(spark):
    long = " ".join(WORDS)
    rows = [(1, long), (2, long.upper()), (3, long + " end"), (4, None), (5, " \n"), (6, "one two"), (7, "one  two"), (8, "")]
    found = {r.doc_id: r for r in similar_documents(spark.createDataFrame(rows, TEXTS)).collect()}
    assert {k: r.component_id for k, r in found.items()} == {1: 1, 2: 1, 3: 1, 4: 4, 5: 5, 6: 6, 7: 6, 8: 8}
    assert found[1].n_shingles == 196 and found[6].n_shingles == 1 and found[4].n_shingles == 0


def test_lines_keep_the_first_of_a_group(spark):
    line = "the same long line stands in both of the documents, word for word"
    rows = [(1, f"{line}\nshort"), (2, f"another line of its own\n{line}.\nshort"), (3, None)]
    docs = spark.createDataFrame(rows, TEXTS)
    gone = line_groups(docs).where("not kept").collect()
    assert {(r.doc_id, r.line, r.first_doc_id, r.first_line) for r in gone} == {(2, 1, 1, 0), (2, 2, 1, 1)}
    rest = {r.doc_id: (r.text, r.n_removed) for r in remove_repeated_lines(docs).collect()}
    assert rest == {1: (rows[0][1], 0), 2: ("another line of its own\nshort", 1), 3: (None, 0)}


def test_stored_tables_leave_no_shuffle_files(spark):
    blocks = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    files = lambda: {f for f in blocks.getAllFiles().mkString("\n").split("\n") if "/shuffle_" in f}
    before, setting = files(), spark.conf.get(SHUFFLE_CLEANUP)
    table = stored(spark.range(1000).repartition(4))
    for _ in range(50):  # Spark deletes them in the background
        if not files() - before:
            break
        time.sleep(0.1)
    assert not files() - before
    assert table.count() == 1000 and spark.conf.get(SHUFFLE_CLEANUP) == setting


def test_released_tables_leave_no_files(spark):
    table = stored(spark.range(5))
    folder = Path(table.inputFiles()[0].removeprefix("file:")).parent
    assert folder.exists()
    release(table)
    assert not folder.exists()
    with pytest.raises(KeyError):
        release(spark.range(5))


def test_huffman_round_trip():
    draw = np.random.default_rng(2)
    ids = np.minimum(draw.geometric(0.02, 5000), 900)
    where = np.array([0, 1, 1, 700, 5000])
    code = Code(code_lengths(np.bincount(ids)))
    bits, within = code.encode(ids, where)
    for data, a, b in zip(bits, where[:-1], where[1:], strict=True):
        counts = np.minimum(np.arange(b - a, 0, -STRIDE), STRIDE)
        assert (code.decode(data, within[a:b:STRIDE], counts) == ids[a:b]).all()


@pytest.mark.parametrize("batch_rows", [1, 3, 100])
def test_blocks_close_when_full_and_at_each_part(monkeypatch, batch_rows):
    monkeypatch.setattr("tipscope.llm.token_files.BLOCK_BYTES", 5)
    rows = [{"part": k // 7 * 2, "doc_id": k, "n": k, "offsets": [k] * (k % 3), "bits": bytes([k]) * 2} for k in range(20)]
    types = pa.schema([("part", pa.int32()), ("doc_id", pa.int64()), ("n", pa.int64()), ("offsets", pa.list_(pa.int32())), ("bits", pa.binary())])
    table = pa.Table.from_pylist(rows, types)
    blocks = [x for b in _build_blocks(iter(table.to_batches(batch_rows))) for x in b.to_pylist()]
    assert [(b["part"], b["block"], b["doc_ids"]) for b in blocks] == [
        (part, k, ids[3 * k : 3 * k + 3]) for part, ids in ((0, list(range(7))), (2, list(range(7, 14))), (4, list(range(14, 20)))) for k in range(-(-len(ids) // 3))
    ]
    assert [x for b in blocks for x in b["offsets"]] == [x for r in rows for x in r["offsets"]]
    assert b"".join(b["payload"] for b in blocks) == b"".join(r["bits"] for r in rows)


def test_vectors_link_within_their_label(spark):
    rows = [(1, [1.0, 0.0], 0), (2, [2.0, 0.1], 0), (3, [1.0, 0.0], 1), (4, [0.0, 0.0], 0), (5, None, 0), (6, [1.0, float("nan")], 0), (7, [1.0, 0.0], None)]
    found = similar_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")).collect()
    assert {r.vec_id: (r.n_links, r.component_id) for r in found} == {1: (1, 1), 2: (1, 1)} | {k: (0, k) for k in range(3, 8)}


def test_a_link_beside_a_dense_group_is_found():
    draw = np.random.default_rng(4)
    at = lambda degrees: np.concatenate([[np.cos(np.radians(degrees)), np.sin(np.radians(degrees))], np.zeros(30)])
    other = lambda n: np.concatenate([np.zeros((n, 2)), (v := draw.normal(size=(n, 30))) / np.linalg.norm(v, axis=1)[:, None]], 1)
    # Forty vectors lie closer to the query than the one at 30 degrees, which links with the query alone.
    index = np.concatenate([[at(k / 100) for k in range(40)], [at(30)], other(300)])
    queries = other(1000)
    queries[501] = at(11)
    found = list(_find_links(index, queries, 0.93))
    assert (501, 40) in found and len([v for q, v in found if q == 501]) == 41


def test_search_equals_brute_force(spark):
    values = np.random.default_rng(3).normal(size=(300, 8)).round(2)
    table = spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(values)] + [(900, None)], "vec_id long, embedding array<double>")
    rows = integer_vectors(table)
    whole = np.floor(values * 1024).astype(int)
    found = largest_inner_products(rows, rows.where("vec_id < 5")).orderBy("query_id", "rank").collect()
    for query in range(5):
        scores = whole @ whole[query]
        best = sorted((k for k in range(300) if k != query), key=lambda k: (-scores[k], k))[:10]
        assert [r.vec_id for r in found if r.query_id == query] == best


def test_packing_places_every_token_once(spark):
    rows = [(1, 100), (2, 30), (3, 5), (4, 0), (5, None), (6, 16), (6, 16)]
    placed = pack(spark.createDataFrame(rows, "doc_id long, n_tokens long"), (16, 32)).collect()
    used = [(r.bin_id, r.bin_offset + k) for r in placed if r.n_tokens for k in range(r.n_tokens)]
    assert len(used) == len(set(used)) == 167
    assert all(r.bin_offset + r.n_tokens <= r.capacity for r in placed if r.n_tokens)
    assert plan_bins([(3, 1)], (8, 16)) == [(3, 0, 1, 0, 0, 8)]


def test_shortages_go_to_siblings_first():
    supply = {("a", "x"): 10, ("a", "y"): 100, ("b", "z"): 100}
    budget = share_budget(supply, 100, exponent=0, max_epochs=1)
    assert budget == pytest.approx({("a", "x"): 10, ("a", "y"): 40, ("b", "z"): 50})


def test_page_blocks():
    page = Page("<p>one <b>two</b><br>&amp; three<p>four<script>var x = '</p>';</script>")
    assert [" ".join(t[2].split()) for t in page.texts] == ["one two & three", "four"]
