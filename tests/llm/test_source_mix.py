import random

import pytest
from pyspark.sql import functions as F

from spokeyard.llm.source_mix import mix_sources, take_mix


def expected_targets(sizes):
    """Share all words by weight again and again until no source is over three times its size."""
    names = sorted((s for s in sizes if s is not None)) + [None] * (None in sizes)
    weight = {s: k % 3 + 1 for k, s in enumerate(names)}
    target, free, left = {}, set(names), sum(sizes.values())
    while free:
        share = {s: left * weight[s] / sum(weight[x] for x in free) for s in free}
        over = {s for s in free if share[s] > 3 * sizes[s]}
        if not over:
            return target | share
        target |= {s: 3 * sizes[s] for s in over}
        left -= sum(target[s] for s in over)
        free -= over
    return target


def test_targets_and_exact_budgets(spark):
    rng = random.Random(1)
    sources = ["b"] * 300 + ["a"] * 9 + ["é"] * 40 + [None] * 5 + ["z"] * 3 + ["c"] * 60
    rows = [(i, " ".join("w" * rng.randint(1, 40)), s, 0) for i, s in enumerate(sources)] + [(900, None, "n", 0), (901, " ", "n", 0), (None, "no id", "z", 0)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string, size int")
    found = mix_sources(documents).collect()
    sizes = {}
    for r in found:
        sizes[r.source] = sizes.get(r.source, 0) + r.size
    target = expected_targets(sizes)
    for source in sizes:
        own = [r for r in found if r.source == source]
        assert {r.source_size for r in own} == {sizes[source]}
        assert own[0].target == pytest.approx(target[source])
        assert sum(r.taken for r in own) == round(own[0].target)
        assert all(r.taken <= 3 * r.size for r in own)
        # Rounds are even: no document is taken twice more often than another.
        assert len({r.taken // r.size for r in own if r.size}) <= 2
    assert sorted(map(tuple, found), key=str) == sorted(map(tuple, mix_sources(documents.repartition(5)).collect()), key=str)
    taken = take_mix(documents, mix_sources(documents))
    assert taken.columns == documents.columns
    copies = {r.doc_id: r.n for r in taken.groupBy("doc_id").agg(F.count("*").alias("n")).collect()}
    assert copies == {r.doc_id: -(-r.taken // r.size) for r in found if r.taken}


def test_empty_and_wordless_tables(spark):
    schema = "doc_id long, text string, source string"
    assert mix_sources(spark.createDataFrame([], schema)).count() == 0
    rows = mix_sources(spark.createDataFrame([(1, None, None), (None, "", "a")], schema)).collect()
    assert [(r.target, r.taken) for r in rows] == [(0.0, 0)] * 2
