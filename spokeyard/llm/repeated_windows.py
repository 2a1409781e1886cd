"""Remove passages of many words that stand earlier in the corpus.

Windows are judged level by level.  At half the wanted length, one sampled
window stands for every full window around it: of the half windows inside a
full window, the one with the least digest.  Equal full windows choose equal
half windows, so a full window whose half window occurs once in the corpus
cannot be repeated and is gone after one aggregation of short rows.  Only
windows repeated at half length are extended to the full length, and the
first occurrence of each in (doc_id, position) order stays.

Neighbouring full windows that chose the same half window travel as one run.
Runs equal throughout need no further look: the later ones repeat the first.
Full windows are compared one by one only where runs share the half window
but differ around it.

Rows: texts that are null or have fewer words than a window have no windows.
``doc_id`` should be unique; rows repeated in full count as one document and
get equal results.  Rows without a ``doc_id`` have no place in the order and
are left out.  Columns other than ``doc_id`` and ``text`` are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokeyard.llm.texts import Digests, mix, pieces, sampled_runs, store, word_bounds, word_digests

# Runs gathered by a task before equal ones are combined and sent on.
COMBINE_ROWS = 250_000

_RUNS = "half long, run long, doc_id long, start int, n int, repeated boolean"
_NAMES = ["half", "run", "doc_id", "start", "n", "repeated"]


def _later_copies(half, run, doc_id, start) -> tuple[np.ndarray, np.ndarray]:
    """Order by (half, run, doc_id, start), and which of the ordered rows follow an equal run elsewhere."""
    order = np.lexsort((start, doc_id, run, half))
    same_run = np.zeros(len(order), bool)
    h, r, d, s = half[order], run[order], doc_id[order], start[order]
    same_run[1:] = (h[1:] == h[:-1]) & (r[1:] == r[:-1])
    same_place = np.zeros(len(order), bool)
    same_place[1:] = same_run[1:] & (d[1:] == d[:-1]) & (s[1:] == s[:-1])
    # A row delivered twice is one occurrence: it shares the verdict of the row before it.
    first = np.maximum.accumulate(np.where(same_place, 0, np.arange(len(order))))
    return order, same_run[first]


def _runs_of(column: pa.Array, ids: np.ndarray, words: int) -> Iterator[tuple[np.ndarray, ...]]:
    for rows, data, offsets in pieces(column):
        half, run, row, start, n = sampled_runs(*word_digests(data, offsets), words, words // 2)
        yield half, run, ids[rows][row], start.astype(np.int32), n.astype(np.int32)


def _runs(words: int):
    """Runs of every document; equal runs within a task are combined before any shuffle."""

    def combined(parts: list) -> pa.RecordBatch:
        half, run, doc_id, start, n = (np.concatenate(x) for x in zip(*parts))
        order, later = _later_copies(half, run, doc_id, start)
        half, run, doc_id, start, n = (x[order] for x in (half, run, doc_id, start, n))
        # Settled rows only pass through, so they are spread evenly.
        half = np.where(later, mix((doc_id ^ start).view(np.uint64)).view(np.int64), half)
        return pa.RecordBatch.from_arrays([pa.array(x) for x in (half, run, doc_id, start, n, later)], _NAMES)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, rows = [], 0
        for batch in batches:
            for part in _runs_of(batch.column(1), batch.column(0).to_numpy(zero_copy_only=False), words):
                parts.append(part)
                rows += len(part[0])
                if rows >= COMBINE_ROWS:
                    yield combined(parts)
                    parts, rows = [], 0
        if rows:
            yield combined(parts)

    return run


def _judge_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All runs of a half window meet here: later copies are repeated, lone runs are dropped, the rest is open."""
    table = [x for x in batches if x.num_rows]
    if not table:
        return
    half, run, doc_id, start, n, repeated = (np.concatenate([x.column(i).to_numpy(zero_copy_only=False) for x in table]) for i in range(6))
    yield pa.RecordBatch.from_arrays([pa.array(x[repeated]) for x in (half, run, doc_id, start, n, repeated)], _NAMES)
    half, run, doc_id, start, n = (x[~repeated] for x in (half, run, doc_id, start, n))
    order, later = _later_copies(half, run, doc_id, start)
    half, run, doc_id, start, n = (x[order] for x in (half, run, doc_id, start, n))
    new_half = np.append(True, half[1:] != half[:-1])[: len(half)]
    group = np.cumsum(new_half) - 1
    new_run = new_half | np.append(True, run[1:] != run[:-1])[: len(run)]
    shared = np.bincount(group, new_run)[group] > 1 if len(group) else later
    keep = later | shared
    yield pa.RecordBatch.from_arrays([pa.array(x[keep]) for x in (half, run, doc_id, start, n, later)], _NAMES)


def _full_windows(words: int):
    """Digest and place of each full window in the open runs of each document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, runs = batch.column(0).to_numpy(zero_copy_only=False), batch.column(2)
            for rows, data, offsets in pieces(batch.column(1)):
                values, first = word_digests(data, offsets)
                digests = Digests(values)
                own = runs.slice(rows.start, rows.stop - rows.start)
                flat = own.flatten()
                doc = np.repeat(np.arange(len(own)), own.value_lengths().to_numpy(zero_copy_only=False))
                half, start, n = (flat.field(i).to_numpy(zero_copy_only=False) for i in range(3))
                each = np.repeat(np.arange(len(n)), n)
                place = start[each] + np.arange(len(each)) - np.repeat(np.cumsum(n) - n, n)
                at = first[doc[each]] + place
                yield pa.RecordBatch.from_arrays(
                    [pa.array(half[each]), pa.array(digests.of(at, at + words).view(np.int64)), pa.array(ids[rows][doc[each]]), pa.array(place.astype(np.int32))],
                    ["half", "window", "doc_id", "start"],
                )

    return run


def repeated_windows(documents: DataFrame, words: int = 20) -> DataFrame:
    """Runs of windows that start earlier too: (doc_id, start, n), ``n`` windows from word ``start`` on."""
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where(F.col("doc_id").isNotNull())
    runs = texts.mapInArrow(_runs(words), _RUNS).repartition("half")
    judged = store(runs.mapInArrow(_judge_runs, _RUNS), "runs")
    open_runs = judged.where(~F.col("repeated")).groupBy("doc_id").agg(F.collect_set(F.struct("half", "start", "n")).alias("runs"))
    windows = texts.join(open_runs, "doc_id").select("doc_id", "text", "runs").mapInArrow(_full_windows(words), "half long, window long, doc_id long, start int")
    firsts = windows.groupBy("half", "window").agg(F.min(F.struct("doc_id", "start")).alias("first"))
    later = windows.join(firsts, ["half", "window"]).where(F.struct("doc_id", "start") > F.col("first"))
    return judged.where("repeated").select("doc_id", "start", "n").unionByName(later.select("doc_id", "start", F.lit(1).alias("n")))


def _without(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in pieces(batch.column(1)):
                starts, ends, first = word_bounds(data, offsets)
                spans = batch.column(2).slice(rows.start, rows.stop - rows.start)
                flat = spans.flatten()
                at = np.repeat(first[:-1], spans.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
                depth = np.zeros(len(starts) + 1, np.int64)
                if len(flat):
                    begin = at + flat.field(0).to_numpy(zero_copy_only=False)
                    np.add.at(depth, begin, 1)
                    np.add.at(depth, begin + flat.field(1).to_numpy(zero_copy_only=False) + words - 1, -1)
                kept = np.cumsum(depth[:-1]) == 0
                whole, texts = data.tobytes(), []
                for a, b, x, y in zip(first[:-1], first[1:], offsets[:-1], offsets[1:]):
                    if kept[a:b].all():
                        texts.append(b" ".join(whole[x:y].split()))
                    else:
                        texts.append(b" ".join([whole[s:e] for s, e in zip(starts[a:b][kept[a:b]], ends[a:b][kept[a:b]])]))
                total = np.diff(first)
                removed = total - np.diff(np.append(0, np.cumsum(kept))[first])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(rows.start, rows.stop - rows.start), pa.array(texts, pa.binary()).cast(pa.string()), pa.array(total), pa.array(removed)],
                    ["doc_id", "text", "n_words", "n_removed"],
                )

    return run


def without_repeats(documents: DataFrame, words: int = 20) -> DataFrame:
    """Each document without the words of repeated windows: doc_id, text (words joined by one space), n_words, n_removed."""
    spans = repeated_windows(documents, words).groupBy("doc_id").agg(F.collect_list(F.struct("start", "n")).alias("spans"))
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where(F.col("doc_id").isNotNull())
    return texts.join(spans, "doc_id", "left").select("doc_id", "text", "spans").mapInArrow(_without(words), "doc_id long, text string, n_words long, n_removed long")
