import random
import re

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from spokeyard.llm.quality_lines import N_FEATURES, LineField, fit_line_field, judge, measure


def brute_force(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    repeated = {k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(i, i + 5)}
    lines = text.split("\n")
    duplicate = sum(bool(re.search(r"[^\x20\x09-\x0D]", x)) and x in lines[:i] for i, x in enumerate(lines))
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), duplicate, len(repeated)


@settings(max_examples=200, deadline=None)
@given(st.lists(st.text("ab# \n\té", max_size=40), min_size=1, max_size=6))
def test_measures_match_brute_force(texts):
    data = np.frombuffer("".join(texts).encode(), np.uint8)
    offsets = np.append(0, np.cumsum([len(t.encode()) for t in texts]))
    measures, features, _, first_line = measure(data, offsets)
    assert list(zip(*(x.tolist() for x in measures.values()))) == [brute_force(t) for t in texts]
    assert np.diff(first_line).tolist() == [t.count("\n") + 1 for t in texts]
    assert features.shape == (first_line[-1], N_FEATURES)


def test_decoding_finds_the_best_of_all_labellings():
    rng = np.random.default_rng(2)
    field = LineField(rng.normal(size=(N_FEATURES, 2)), rng.normal(size=(2, 2)))
    features, bounds = rng.normal(size=(13, N_FEATURES)), np.array([0, 5, 5, 6, 13])
    found = field.content(features, bounds)
    for a, b in zip(bounds, bounds[1:]):
        score = features[a:b] @ field.weights
        total = lambda y: sum(score[i, k] for i, k in enumerate(y)) + sum(field.change[i, j] for i, j in zip(y, y[1:]))
        options = [[n >> i & 1 for i in range(b - a)] for n in range(1 << (b - a))]
        assert found[a:b].astype(int).tolist() == max(options, key=total)


def test_held_out_documents_and_odd_rows(spark):
    rng = random.Random(4)
    word = lambda: "".join(rng.choices("abcdefghij", k=rng.randint(2, 9)))
    clean = lambda: "\n".join(" ".join(word() for _ in range(12)) + "." for _ in range(6))
    menu = lambda: "\n".join(" | ".join(word() for _ in range(9)) for _ in range(6))
    rows = [(i, menu() if i % 4 == 0 else clean(), i % 4 != 0) for i in range(400)]
    documents = spark.createDataFrame([(i, t) for i, t, _ in rows] + [(900, None), (901, ""), (902, "few words")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(good)) for i, _, good in rows[:200]] + [(None, 1), (5, None)], "doc_id long, quality int")
    kept = {r.doc_id: r.verdict.kept for r in judge(documents, fit_line_field(documents, labels)).collect()}
    assert all(kept[i] == good for i, _, good in rows[200:])
    assert not (kept[900] or kept[901] or kept[902])
    unlabelled = judge(documents, fit_line_field(documents, labels.limit(0))).where("verdict.kept").count()
    assert unlabelled == 400
    assert judge(documents.limit(0), LineField.all_content()).count() == 0


def test_training_reaches_the_end_of_long_documents(spark, monkeypatch):
    # Texts made up for this test: the first has its menu lines after 1,200 plain ones.
    documents = spark.createDataFrame([(1, "plain words\n" * 1200 + "menu | menu\n" * 1200), (2, "plain words")], "doc_id long, text string")
    seen = []
    monkeypatch.setattr(LineField, "fit", lambda sequences, labels: seen.extend(sequences))
    fit_line_field(documents, spark.createDataFrame([(1, 0), (2, 1)], "doc_id long, quality int"))
    assert len(seen) == 26 and max(map(len, seen)) == 40
    assert any(x[:, 1].any() for x in seen) and any(not x[:, 1].any() for x in seen if len(x) == 40)


def test_labels_follow_the_lines_of_mixed_documents(spark):
    rng = random.Random(6)
    word = lambda: "".join(rng.choices("abcdefghij", k=rng.randint(2, 9)))
    clean = lambda n: [" ".join(word() for _ in range(12)) + "." for _ in range(n)]
    menu = lambda n: [" | ".join(word() for _ in range(9)) for _ in range(n)]
    # Texts made up for this test: the labelled ones are all article or all menu, the last ones have menus around an article.
    pure = [(i, "\n".join((clean if i % 2 else menu)(6))) for i in range(200)]
    field = fit_line_field(spark.createDataFrame(pure, "doc_id long, text string"), spark.createDataFrame([(i, i % 2) for i, _ in pure], "doc_id long, quality int"))
    for article, kept in ((12, True), (3, False)):
        text = "\n".join(menu(3) + clean(article) + menu(4))
        data = np.frombuffer(text.encode(), np.uint8)
        _, features, _, first_line = measure(data, np.array([0, len(data)]))
        assert field.content(features, first_line).tolist() == [False] * 3 + [True] * article + [False] * 4
        assert judge(spark.createDataFrame([(1, text)], "doc_id long, text string"), field).first().verdict.kept == kept
