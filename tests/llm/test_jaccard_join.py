import random
import re

import numpy as np
import pyarrow as pa

from spokeyard.llm import jaccard_join
from spokeyard.llm.jaccard_join import InvertedLists, near_duplicates


def brute_force(rows):
    sets = {}
    for i, t in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        sets[i] = {tuple(w[k : k + 5]) for k in range(max(len(w) - 4, 1))} if w else set()
    label = {i: i for i in sets}
    find = lambda i: i if label[i] == i else find(label[i])
    for i in sets:
        for j in sets:
            both = len(sets[i] & sets[j])
            if i < j and both and 100 * both >= 80 * len(sets[i] | sets[j]):
                a, b = sorted((find(i), find(j)))
                label[b] = a
    return {i: (len(sets[i]), find(i)) for i in sets}


def run(spark, rows):
    documents = spark.createDataFrame([(i, t, 1, 2) for i, t in rows], "doc_id long, text string, size int, key int").repartition(4)
    return {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(documents).collect()}


def test_edited_copies_near_the_threshold_match_brute_force(spark):
    rng = random.Random(3)
    word = lambda: "".join(rng.choices("abcdefgh", k=4))
    rows, passage = [], [word() for _ in range(40)]
    for size in (6, 12, 30, 66, 90, 200, 420, 900):
        base = [word() for _ in range(size)]
        for edits in (0, 0, 1, 1, size // 60, size // 50, size // 45, size // 40, size // 30):
            text = list(base)
            for _ in range(edits):
                text[rng.randrange(len(text))] = word().upper()
            if rng.random() < 0.3:
                text = text + passage
            rows.append((rng.randrange(10**9), " ".join(text)))
    assert run(spark, rows) == brute_force(rows)


def test_chain_of_links_and_short_texts(spark):
    words = [f"w{i}" for i in range(400)]
    rows = [(100 - k, " ".join(words[k * 15 : k * 15 + 200])) for k in range(12)]
    rows += [(1, None), (2, " \n"), (3, "A b"), (4, "a\tB"), (5, "a b c"), (6, "é É"), (7, "É é"), (8, "x " * 50), (9, "x " * 9)]
    assert run(spark, rows) == brute_force(rows)


def test_many_edited_copies_over_several_blocks(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "BLOCK_DOCUMENTS", 20)
    rng = random.Random(8)
    base = [f"w{i}" for i in range(150)]
    rows = []
    for i in range(130):
        text = list(base)
        for _ in range(rng.choice((2, 4, 5, 6, 9))):
            text[rng.randrange(150)] = f"x{rng.random()}"
        rows.append((i, " ".join(text)))
    assert run(spark, rows) == brute_force(rows)


def test_empty_table_and_rows_without_id(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    rows = near_duplicates(spark.createDataFrame([(None, "a b"), (3, "a b"), (3, "a b")], "doc_id long, text string")).collect()
    assert [tuple(r) for r in rows] == [(3, 1, 3)] * 2


def test_search_returns_documents_with_enough_overlap():
    rng = np.random.default_rng(1)
    query = np.unique(rng.integers(0, 500, 100).astype(np.uint64))
    documents = [np.unique(np.append(rng.choice(query, k), rng.integers(500, 900, 20).astype(np.uint64))) for k in (5, 40, 90, 200, 300)]
    overlap = np.array([len(np.intersect1d(query, x)) for x in documents])
    owner = np.repeat(np.arange(5), [len(x) for x in documents])
    for needed in (1, 20, 50, int(overlap.max())):
        found = InvertedLists(np.concatenate(documents), owner).search(query, np.full(5, needed))
        assert found.tolist() == (overlap >= needed).tolist()


def test_components_that_are_linked_once_give_no_further_links():
    text, n = " ".join(f"w{i}" for i in range(50)), 30
    columns = {"cluster": [0] * 2 * n, "low": [0] * 2 * n, "high": [0] * 2 * n, "doc_id": list(range(2 * n)), "label": [0] * n + [n] * n, "block": [0] * 2 * n}
    rows = pa.RecordBatch.from_pydict({**columns, "text": [text] * 2 * n})
    assert sum(x.num_rows for x in jaccard_join._search_blocks(5, 80)(iter([rows]))) == 1
