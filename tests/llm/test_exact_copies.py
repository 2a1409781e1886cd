import hashlib
import re

from spokeyard.llm.exact_copies import equal_texts, mark_copies


def test_groups_and_digests_match_brute_force(spark):
    texts = ["Same Text", "same text", "SAME TEXT", "same texT ", "É", "é", None, "", "a" * 90 + "x", "a" * 90 + "y", "a" * 90 + "X", "lone"]
    rows = [(100 - i, t, "clash") for i, t in enumerate(texts)]
    folded = {i: re.sub("[A-Z]", lambda m: m[0].lower(), t or "") for i, t, _ in rows}
    found = {r.doc_id: r for r in mark_copies(spark.createDataFrame(rows, "doc_id long, text string, prefix string")).collect()}
    for i, text in folded.items():
        group = [j for j, other in folded.items() if other == text]
        row = found[i]
        assert (row.keep_id, row.group_size, row.kept) == (max(group), len(group), i == max(group))
        assert row.text_sha256 == hashlib.sha256(text.encode()).hexdigest()


def test_odd_tables(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert mark_copies(empty).count() == equal_texts(empty).count() == 0
    rows = mark_copies(spark.createDataFrame([(None, "a"), (4, "a"), (4, "a"), (None, "b")], "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.keep_id or 0, r.group_size, r.kept) for r in rows) == [(0, 0, 1, True), (0, 4, 3, False), (4, 4, 3, True), (4, 4, 3, True)]
