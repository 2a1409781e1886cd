import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from spokeyard.llm.repeated_windows import without_repeats

SCHEMA = "doc_id long, text string, start string, half int"


def brute_force(rows, words):
    texts = {i: re.findall(r"[^\x20\x09-\x0D]+", t or "") for i, t in rows}
    seen, gone = {}, {i: set() for i in texts}
    for i in sorted(texts):
        for s in range(len(texts[i]) - words + 1):
            if seen.setdefault(tuple(texts[i][s : s + words]), (i, s)) != (i, s):
                gone[i].update(range(s, s + words))
    return {i: (len(w), len(gone[i]), " ".join(x for k, x in enumerate(w) if k not in gone[i])) for i, w in texts.items()}


def run(spark, rows, words):
    documents = spark.createDataFrame([(i, t, "clash", 1) for i, t in rows], SCHEMA).repartition(3)
    return {r.doc_id: (r.n_words, r.n_removed, r.text) for r in without_repeats(documents, words).collect()}


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.text("ab \n", max_size=60), min_size=4, max_size=12))
def test_matches_brute_force(spark, texts):
    rows = list(enumerate(texts))
    assert run(spark, rows, 4) == brute_force(rows, 4)


def test_copies_edits_and_odd_rows(spark):
    base = [f"w{i}" for i in range(300)]
    edited = base[:100] + ["changed"] + base[100:]
    rows = [
        (5, " ".join(base)), (2, "\t".join(edited)), (9, "x y " + " ".join(base[40:75]) + " é z"), (1, None), (3, ""),
        (4, "again " * 90), (6, " ".join(base)), (7, " ".join(base[:19])), (8, "one " * 19),
    ]
    assert run(spark, rows, 20) == brute_force(rows, 20)


def test_rows_delivered_twice_count_once(spark):
    text = " ".join(f"w{i}" for i in range(30))
    documents = spark.createDataFrame([(1, text), (1, text), (2, text), (None, text)], "doc_id long, text string")
    assert sorted((r.doc_id, r.n_removed) for r in without_repeats(documents, 20).collect()) == [(1, 0), (1, 0), (2, 30)]


def test_empty_table(spark):
    assert without_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0
