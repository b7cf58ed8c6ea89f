"""Near-duplicate tools against a comparison of every pair, on rows made up for the tests."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np

from tipscope.llm.lines import line_groups
from tipscope.llm.near_documents import similar_documents
from tipscope.llm.near_vectors import similar_vectors


def components(ids, links):
    """Each id's smallest reachable id."""
    label = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            least = min(label[a], label[b])
            changed |= label[a] != label[b]
            label[a] = label[b] = least
    return label


def overlap(a: set, b: set) -> float:
    return len(a & b) / len(a | b) if a and b else 0.0


def varied(draw: random.Random, bases: int, copies: int, words: int, changes: int) -> list[str]:
    """Texts of random words, each with copies in which up to ``changes`` words differ."""
    texts = []
    for _ in range(bases):
        base = [f"w{draw.randrange(5000)}" for _ in range(words)]
        for _ in range(draw.randint(1, copies)):
            text = list(base)
            for _ in range(draw.randint(0, changes)):
                text[draw.randrange(words)] = f"x{draw.randrange(5000)}"
            texts.append(" ".join(text))
    draw.shuffle(texts)
    return texts


def test_lines_equal_every_pair_compared(spark):
    draw = random.Random(5)
    texts = varied(draw, 120, 6, 40, 3) + ["ab", "ab", "abc", "é", "é", "tail line", "tail line."]
    rows = [(k // 4, texts[k : k + 4]) for k in range(0, len(texts), 4)]
    docs = spark.createDataFrame([(doc, "\n".join(lines)) for doc, lines in rows], "doc_id long, text string")
    places = [(doc, n) for doc, lines in rows for n in range(len(lines))]
    sets = [{t[k : k + 8] for k in range(max(1, len(t) - 7))} for t in (line.encode() for _, lines in rows for line in lines)]
    links = [(places[i], places[j]) for i, j in combinations(range(len(places)), 2) if overlap(sets[i], sets[j]) >= 0.8]
    expected = components(places, links)
    found = {(r.doc_id, r.line): (r.first_doc_id, r.first_line) for r in line_groups(docs).collect()}
    assert found.keys() == expected.keys()
    # A pair is missed once in several hundred.
    assert sum(found[p] != expected[p] for p in places) <= 0.01 * len(places)
    assert all(expected[first] == expected[p] for p, first in found.items())


def test_documents_equal_every_pair_compared(spark):
    texts = varied(random.Random(6), 80, 6, 150, 6)
    sets = [{tuple(w[k : k + 5]) for k in range(len(w) - 4)} for w in (t.split() for t in texts)]
    links = [(i, j) for i, j in combinations(range(len(texts)), 2) if 100 * len(sets[i] & sets[j]) >= 85 * len(sets[i] | sets[j])]
    expected = components(range(len(texts)), links)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.component_id for r in similar_documents(docs).collect()}
    assert sum(found[k] != expected[k] for k in expected) <= 0.01 * len(texts)
    assert all(expected[first] == expected[k] for k, first in found.items())


def test_vectors_equal_every_pair_compared(spark):
    draw = np.random.default_rng(7)
    centres = draw.normal(size=(60, 16))
    vectors = centres[draw.integers(0, 60, 900)] + 0.3 * draw.normal(size=(900, 16))
    labels = draw.integers(0, 2, 900)
    unit = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    near = (unit @ unit.T >= 0.93) & (labels[:, None] == labels) & ~np.eye(900, dtype=bool)
    links = [(int(a), int(b)) for a, b in np.argwhere(near) if a < b]
    assert len(links) > 1000
    expected = components(range(900), links)
    table = spark.createDataFrame(
        [(k, v.tolist(), int(x)) for k, (v, x) in enumerate(zip(vectors, labels, strict=True))], "vec_id long, embedding array<double>, label int"
    )
    found = {r.vec_id: (r.n_links, r.component_id) for r in similar_vectors(table).collect()}
    assert found == {k: (int(near[k].sum()), expected[k]) for k in expected}
