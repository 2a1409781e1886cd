from collections import Counter

import numpy as np
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark import TaskContext

from spokeyard.llm import suffix_repeats
from spokeyard.llm.suffix_repeats import common_prefixes, suffix_order, without_repeated_strings


def brute_force(rows, length):
    texts = {i: (t or "").encode() for i, t in rows}
    seen = Counter(t[s : s + length] for t in texts.values() for s in range(len(t) - length + 1))
    out = {}
    for i, t in texts.items():
        gone = {k for s in range(len(t) - length + 1) if seen[t[s : s + length]] > 1 for k in range(s, s + length)}
        spans = sum(k - 1 not in gone for k in gone)
        out[i] = (len(t), len(gone), spans, bytes(x for k, x in enumerate(t) if k not in gone))
    return out


def run(spark, rows, length, **options):
    documents = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, start int").repartition(3)
    found = without_repeated_strings(documents, length, **options).collect()
    return {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in found}


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.text("abé", max_size=50), min_size=4, max_size=10), st.sampled_from([6, 11]))
def test_matches_brute_force(spark, texts, length):
    rows = list(enumerate(texts))
    assert run(spark, rows, length) == brute_force(rows, length)


@pytest.mark.parametrize("shard_bytes", [2_000, 4 << 20])
def test_shared_passage_in_different_texts_and_odd_rows(spark, shard_bytes):
    rng = np.random.default_rng(5)
    words = lambda n: " ".join("".join(rng.choice(list("abcdefghé"), 6)) for _ in range(n))
    passage = words(70)
    rows = [(i, words(20 + i) + passage + words(9)) for i in range(12)]
    rows += [(20, rows[3][1]), (21, None), (22, ""), (23, "z" * 1000), (24, passage[:390]), (25, words(30) + passage[7:])]
    assert run(spark, rows, 400, shard_bytes=shard_bytes) == brute_force(rows, 400)


def test_passage_in_most_texts_is_dealt_to_many_tasks(spark, monkeypatch, tmp_path):
    # Texts made up for this test.
    rng = np.random.default_rng(6)
    words = lambda n: " ".join("".join(rng.choice(list("abcdefgh"), 6)) for _ in range(n))
    passage = words(40)
    rows = [(i, words(40) + passage + words(40)) for i in range(300)]
    sort_shard, folder = suffix_repeats._shard_repeats, str(tmp_path)

    def noted(strings, copies, length):
        with open(f"{folder}/{TaskContext.get().partitionId()}", "a") as file:
            file.write("x" * len(strings))
        return sort_shard(strings, copies, length)

    monkeypatch.setattr(suffix_repeats, "_shard_repeats", noted)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        assert run(spark, rows, 200, shard_bytes=4_000) == brute_force(rows, 200)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    runs = [x.stat().st_size for x in tmp_path.iterdir()]
    assert max(runs) < 0.4 * sum(runs)


@pytest.mark.parametrize("raw", [b"banana bandana banana band", bytes(np.random.default_rng(1).choice(list(b"ab"), 2000))])
def test_sorted_suffixes_and_common_prefixes(raw):
    text = np.frombuffer(raw, np.uint8)
    room = len(text) - np.arange(len(text))
    order, eight = suffix_order(text, room, 10)
    assert [raw[i : i + 10] for i in order] == sorted(raw[i : i + 10] for i in range(len(raw) - 9))
    shared = common_prefixes(text, eight, order, np.array([0]), np.array([len(order)]), 10)
    pairs = zip(order[:-1], order[1:])
    assert shared[1:].tolist() == [next((k for k in range(10) if raw[a + k] != raw[b + k]), 10) for a, b in pairs]


def test_rows_delivered_twice_count_once(spark):
    documents = spark.createDataFrame([(1, "abcdefgh"), (1, "abcdefgh"), (2, "xbcdefg"), (None, "abcdefgh")], "doc_id long, text string")
    assert sorted((r.doc_id, r.n_removed) for r in without_repeated_strings(documents, 7).collect()) == [(1, 0), (1, 0), (2, 0)]
    assert sorted((r.doc_id, r.n_removed) for r in without_repeated_strings(documents, 6).collect()) == [(1, 6), (1, 6), (2, 6)]


def test_empty_table(spark):
    assert without_repeated_strings(spark.createDataFrame([], "doc_id long, text string")).count() == 0
