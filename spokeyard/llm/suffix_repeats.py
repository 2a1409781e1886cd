"""Remove byte strings that stand more than once in the corpus, found with suffix arrays.

Sorting every suffix of a corpus would cost far more than its few repeats are
worth, so short rows go first: each string of ``length`` bytes is represented
by the sample inside it with the least digest, and neighbouring strings with
one sample travel as a run.  A run whose sample occurs once is unique.  Runs
equal throughout repeat each other.  What is left, runs that share a sample
but differ around it, is dealt to shards by sample.

Each shard sorts the suffixes of its runs by Larsson-Sadakane refinement
(groups of equal prefixes double their sorted depth, finished groups drop
out), then measures common prefixes of neighbours in Kasai's order, all runs
in lock step.  A sample with more runs than one shard holds, such as one in a
passage that many documents embed, is dealt to as many shards as it fills.
They meet again string by string: each shard gives every distinct string once,
by its digest, and digests that several shards give are repeats.  No task
holds more than one shard at a time.

Null texts are empty.  ``doc_id`` should be unique; rows repeated in full
count as one document and get equal results.  Rows without a ``doc_id`` are
left out.  Columns other than ``doc_id`` and ``text`` are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spokeyard.llm.texts import BYTE_VALUES, Digests, mix, pieces, release_memory, sampled_runs, store

COMBINE_ROWS = 250_000
SHARD_BYTES = 2 << 20

_RUNS = "sample long, run long, doc_id long, start int, n int, copies int, shared int"
_NAMES = ["sample", "run", "doc_id", "start", "n", "copies", "shared"]
# How a run is known to share its sample with a different run: not yet, and it waits at its sample or is dealt out on its own.
_UNKNOWN, _AT_SAMPLE, _DEALT_OUT = range(3)


def _count_copies(columns: list[np.ndarray]) -> tuple[list[np.ndarray], np.ndarray]:
    """Rows ordered by (sample, run, place), places given twice dropped, with the copies of each run; and which rows lead one."""
    sample, run, doc_id, start, _, copies, _ = columns
    order = np.lexsort((start, doc_id, run, sample))
    columns = [x[order] for x in columns]
    sample, run, doc_id, start, _, copies, _ = columns
    same_run = np.zeros(len(order), bool)
    same_run[1:] = (sample[1:] == sample[:-1]) & (run[1:] == run[:-1])
    twice = np.zeros(len(order), bool)
    twice[1:] = same_run[1:] & (doc_id[1:] == doc_id[:-1]) & (start[1:] == start[:-1])
    if twice.any():
        # Keep the larger count: one of the two may already stand for copies elsewhere.
        np.maximum.at(copies, np.flatnonzero(~twice)[np.cumsum(~twice)[twice] - 1], copies[twice])
        columns, same_run = [x[~twice] for x in columns], same_run[~twice]
    group = np.cumsum(~same_run) - 1
    total = np.bincount(group, columns[5], minlength=1)
    columns[5] = np.minimum(total[group], 2).astype(np.int32) if len(group) else columns[5]
    return columns, ~same_run


def _runs(length: int, sample_length: int):
    def combined(parts: list) -> pa.RecordBatch:
        columns, leads = _count_copies([np.concatenate(x) for x in zip(*parts)])
        # Of a sample with several runs only the first goes to the task of the sample, where it tells that the sample is shared.
        first = np.append(True, columns[0][1:] != columns[0][:-1])
        group = np.cumsum(first) - 1
        several = leads & (np.bincount(group, leads)[group] > 1)
        columns[6] = np.where(several, np.where(first, _AT_SAMPLE, _DEALT_OUT), _UNKNOWN).astype(np.int32)
        # One row of each run goes on; the others are settled (copies = 0) and are spread evenly.
        columns[0] = np.where(leads, columns[0], mix((columns[2] ^ columns[3]).view(np.uint64)).view(np.int64))
        columns[5] = np.where(leads, columns[5], 0).astype(np.int32)
        return pa.RecordBatch.from_arrays([pa.array(x) for x in columns], _NAMES)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, rows_held = [], 0
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for rows, data, offsets in pieces(batch.column(1)):
                sample, digest, row, start, n = sampled_runs(BYTE_VALUES[data], offsets, length, sample_length)
                parts.append((sample, digest, ids[rows][row], start.astype(np.int32), n.astype(np.int32), np.ones(len(n), np.int32), np.zeros(len(n), np.int32)))
                rows_held += len(n)
                if rows_held >= COMBINE_ROWS:
                    yield combined(parts)
                    parts, rows_held = [], 0
        if rows_held:
            yield combined(parts)

    return run


def _judge_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Settled and repeated rows leave with copies 0; one row of each run stays open where its sample has other runs, here or elsewhere."""
    table = [x for x in batches if x.num_rows]
    if not table:
        return
    columns = [np.concatenate([x.column(i).to_numpy(zero_copy_only=False) for x in table]) for i in range(len(_NAMES))]
    settled = columns[5] == 0
    yield pa.RecordBatch.from_arrays([pa.array(x[settled]) for x in columns], _NAMES)
    shared = np.unique(columns[0][columns[6] != _UNKNOWN])
    columns, leads = _count_copies([x[~settled] for x in columns])
    if not len(leads):
        return
    repeated = columns[5] > 1
    yield pa.RecordBatch.from_arrays([pa.array(x[repeated]) for x in (*columns[:5], np.zeros_like(columns[5]), columns[6])], _NAMES)
    sample = columns[0]
    group = np.cumsum(np.append(True, sample[1:] != sample[:-1])) - 1
    still_open = leads & ((np.bincount(group, leads)[group] > 1) | np.isin(sample, shared))
    yield pa.RecordBatch.from_arrays([pa.array(x[still_open]) for x in columns], _NAMES)


def _cut(length: int):
    """The bytes under each open run."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0)
            for rows, data, offsets in pieces(batch.column(1)):
                own = batch.column(2).slice(rows.start, rows.stop - rows.start)
                flat, whole = own.flatten(), data.tobytes()
                row = np.repeat(np.arange(len(own)), own.value_lengths().to_numpy(zero_copy_only=False))
                begin = offsets[row] + flat.field("start").to_numpy(zero_copy_only=False)
                end = begin + flat.field("n").to_numpy(zero_copy_only=False) + length - 1
                yield pa.RecordBatch.from_arrays(
                    [flat.field("sample"), ids.take(pa.array(row + rows.start)), flat.field("start"), flat.field("copies"), pa.array([whole[a:b] for a, b in zip(begin, end)], pa.binary())],
                    ["sample", "doc_id", "start", "copies", "bytes"],
                )

    return run


def suffix_order(text: np.ndarray, room: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions with room for ``depth`` bytes, sorted by those bytes, and the first 8 bytes at each position.

    ``room`` is the number of bytes from each position to the end of its own
    string.  Larsson-Sadakane refinement: positions equal in their first
    ``h`` bytes are sorted by the rank of the position ``h`` further on, which
    doubles the sorted depth; positions alone in their group are finished.
    """
    padded = np.append(text, np.zeros(8, np.uint8)).astype(np.uint64)
    eight = np.zeros(len(text), np.uint64)
    for i in range(8):
        eight = (eight << np.uint64(8)) | padded[i : i + len(text)]
    order = np.argsort(eight, kind="stable")
    ordered = eight[order]
    start = np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1]))
    rank = np.empty(len(text), np.int64)
    rank[order] = np.repeat(start, np.diff(np.append(start, len(text))))
    alone = np.zeros(len(text), bool)
    alone[order[start[np.diff(np.append(start, len(text))) == 1]]] = True
    h = min(8, depth)
    while h < depth:
        step = min(h, depth - h)
        active = np.flatnonzero(~alone & (room >= h + step))
        if not len(active):
            break
        key = (rank[active] << 32) | rank[active + step]
        by = np.argsort(key, kind="stable")
        active, key = active[by], key[by]
        new = np.append(True, key[1:] != key[:-1])
        old = np.append(True, (key[1:] >> 32) != (key[:-1] >> 32))
        at = np.arange(len(key))
        rank[active] += np.maximum.accumulate(np.where(new, at, 0)) - np.maximum.accumulate(np.where(old, at, 0))
        alone[active[new & np.append(new[1:], True)]] = True
        h += step
    full = np.flatnonzero(room >= depth)
    return full[np.argsort(rank[full], kind="stable")], eight


def common_prefixes(text: np.ndarray, eight: np.ndarray, order: np.ndarray, first: np.ndarray, n: np.ndarray, depth: int) -> np.ndarray:
    """Bytes each sorted position shares with the one before it, counted up to ``depth``.

    Kasai's order: the position after one that shares k bytes shares k - 1 at
    least, unless the cut at ``depth`` bytes has turned the order of the two
    that follow.  String s starts at ``first[s]`` and holds ``n[s]`` sorted
    positions; all strings advance together.
    """
    before = np.full(len(text) + 1, -1)
    before[order[1:]] = order[:-1]
    place = np.full(len(text) + 1, -1)
    place[order] = np.arange(len(order))
    shared = np.zeros(len(text), np.int64)
    by_length = np.argsort(-n, kind="stable")
    first, n = first[by_length], n[by_length]
    length, last = np.zeros(len(n), np.int64), np.full(len(n), -1)
    for t in range(int(n[0]) if len(n) else 0):
        here = first[: np.searchsorted(-n, -t, "left")] + t
        there, follow = before[here], last[: len(here)] + 1
        known = (last[: len(here)] >= 0) & (place[follow] >= 0) & (place[follow] < place[here])
        length = np.where(known, np.maximum(length[: len(here)] - 1, 0), 0)
        length[there < 0] = 0
        going = np.flatnonzero(there >= 0)
        while len(going):
            going = going[length[going] + 8 <= depth]
            going = going[eight[here[going] + length[going]] == eight[there[going] + length[going]]]
            length[going] += 8
        going = np.flatnonzero((there >= 0) & (length < depth))
        while len(going):
            going = going[text[here[going] + length[going]] == text[there[going] + length[going]]]
            length[going] += 1
            going = going[length[going] < depth]
        shared[here] = length
        last = there
    return shared[order]


def _shard_repeats(strings: list[bytes], copies: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For every ``length``-byte string that starts in a shard: whether it is repeated, its digest and which run it is in."""
    text = np.frombuffer(b"".join(strings), np.uint8)
    sizes = np.array([len(x) for x in strings])
    ends = np.cumsum(sizes)
    room = np.repeat(ends, sizes) - np.arange(len(text))
    order, eight = suffix_order(text, room, length)
    n = sizes - length + 1
    shared = common_prefixes(text, eight, order, ends - sizes, n, length)
    group = np.cumsum(shared < length)
    run = np.repeat(np.arange(len(sizes)), sizes)
    found = np.zeros(len(text), bool)
    found[order] = np.bincount(group, copies[run[order]])[group] > 1
    at = np.flatnonzero(room >= length)
    return found[at], Digests(BYTE_VALUES[text]).of(at, at + length), run[at]


def _shards(batches: Iterator[pa.RecordBatch], shard_bytes: int) -> Iterator[pa.Table]:
    """Rows sorted by sample and shard, all rows of one shard together, as many shards at a time as fit ``shard_bytes``."""
    held, size, waiting, last = [], 0, [], None

    def close(shard: list) -> Iterator[pa.Table]:
        """Put a shard that has come whole beside those held, or start anew where they would be too large together."""
        nonlocal held, size
        own = sum(x.nbytes for x in shard)
        if held and size + own > shard_bytes:
            yield pa.Table.from_batches(held)
            held, size = [], 0
        held += shard
        size += own

    for batch in batches:
        if not batch.num_rows:
            continue
        key = np.stack([batch.column(i).to_numpy(zero_copy_only=False) for i in range(2)])
        borders = np.flatnonzero((key[:, 1:] != key[:, :-1]).any(axis=0)) + 1
        for start, end in zip([0, *borders], [*borders, batch.num_rows]):
            if waiting and (start or (key[:, :1] != last).any()):
                yield from close(waiting)
                waiting = []
            waiting.append(batch.slice(start, end - start))
        last = key[:, -1:]
    if waiting:
        yield from close(waiting)
    if held:
        yield pa.Table.from_batches(held)


def _suffix_arrays(length: int, shard_bytes: int):
    """Repeated strings of each shard (copies = 2), and the distinct strings of samples in several shards, with n = 0 if they are repeated here."""

    def rows(doc_id: np.ndarray, start: np.ndarray, n: np.ndarray, digest: np.ndarray, copies: np.ndarray) -> pa.RecordBatch:
        columns = [doc_id, start.astype(np.int32), n.astype(np.int32), digest.view(np.int64), copies.astype(np.int32)]
        return pa.RecordBatch.from_arrays([pa.array(x) for x in columns], ["doc_id", "start", "n", "digest", "copies"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _shards(batches, shard_bytes):
            doc_id, start, copies, shards = (table.column(i).to_numpy() for i in range(2, 6))
            found, digest, of_run = _shard_repeats(table.column(6).to_pylist(), copies, length)
            offset = np.arange(len(of_run)) - np.searchsorted(of_run, of_run)
            at = np.flatnonzero(found)
            if len(at):
                new = np.append(True, (np.diff(at) > 1) | (np.diff(of_run[at]) > 0))
                begin = at[new]
                i, first = of_run[begin], start[of_run[begin]] + offset[begin]
                # Settled, so these only need to be spread evenly.
                place = mix(doc_id[i].view(np.uint64) ^ mix(first.astype(np.uint64)))
                yield rows(doc_id[i], first, np.diff(np.append(np.flatnonzero(new), len(at))), place, np.full(len(i), 2))
            wide = np.flatnonzero(shards[of_run] > 1)
            if len(wide):
                wide = wide[np.unique(digest[wide], return_index=True)[1]]
                i = of_run[wide]
                yield rows(doc_id[i], start[i] + offset[wide], ~found[wide], digest[wide], 1 + found[wide])
        release_memory()

    return run


def repeated_strings(documents: DataFrame, length: int = 400, shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """Runs of strings that also start elsewhere: (doc_id, start, n), ``n`` strings from byte ``start`` on."""
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where(F.col("doc_id").isNotNull())
    runs = texts.mapInArrow(_runs(length, max(1, length * 2 // 5)), _RUNS)
    runs = runs.repartition(F.when(F.col("shared") == _DEALT_OUT, F.xxhash64("sample", "run")).otherwise(F.col("sample")))
    judged = store(runs.mapInArrow(_judge_runs, _RUNS), "runs")
    still_open = judged.where("copies > 0")
    # Samples that fill more than one shard.
    shards = F.ceil(F.sum(F.col("n") + length - 1) / shard_bytes).cast("int")
    wide = still_open.groupBy("sample").agg(shards.alias("shards")).where("shards > 1")
    by_text = still_open.groupBy("doc_id").agg(F.collect_list(F.struct("sample", "start", "n", "copies")).alias("runs"))
    cut = texts.join(by_text, "doc_id").select("doc_id", "text", "runs").mapInArrow(_cut(length), "sample long, doc_id long, start int, copies int, bytes binary")
    cut = cut.join(wide, "sample", "left").withColumn("shards", F.coalesce("shards", F.lit(1)))
    cut = cut.withColumn("shard", F.pmod(F.xxhash64("doc_id", "start"), F.col("shards"))).repartition("sample", "shard")
    # Rows delivered twice would cut their runs twice.
    cut = cut.groupBy("sample", "shard", "doc_id", "start").agg(F.max("copies").alias("copies"), F.max("shards").alias("shards"), F.first("bytes").alias("bytes"))
    strings = cut.sortWithinPartitions("sample", "shard").mapInArrow(_suffix_arrays(length, shard_bytes), "doc_id long, start int, n int, digest long, copies int")
    found = strings.withColumn("copies", F.sum("copies").over(Window.partitionBy("digest"))).where("copies > 1 and n > 0")
    return judged.where("copies = 0").select("doc_id", "start", "n").unionByName(found.select("doc_id", "start", "n"))


def _without(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in pieces(batch.column(1)):
                spans = batch.column(2).slice(rows.start, rows.stop - rows.start)
                lengths = spans.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
                begin, n = (spans.flatten().field(i).to_numpy(zero_copy_only=False) for i in range(2))
                bounds, whole = np.append(0, np.cumsum(lengths)), data.tobytes()
                kept, removed, spans_removed = [], [], []
                for a, b, x, y in zip(bounds[:-1], bounds[1:], offsets[:-1], offsets[1:]):
                    parts, reach, runs = [], 0, 0
                    for s, e in sorted(zip(begin[a:b].tolist(), (begin[a:b] + n[a:b] + length - 1).tolist())):
                        if s > reach or not runs:
                            parts.append(whole[x + reach : x + s])
                            runs += 1
                        reach = max(reach, e)
                    parts.append(whole[x + reach : y])
                    kept.append(b"".join(parts))
                    removed.append(int(y - x) - len(kept[-1]))
                    spans_removed.append(runs)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(rows.start, rows.stop - rows.start), pa.array(kept, pa.binary()), pa.array(np.diff(offsets)), pa.array(removed, pa.int64()), pa.array(spans_removed, pa.int64())],
                    ["doc_id", "kept", "n_bytes", "n_removed", "n_spans"],
                )

    return run


def without_repeated_strings(documents: DataFrame, length: int = 400, shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """Each document without its repeated strings: doc_id, kept (UTF-8 bytes, which may be cut inside a character), n_bytes, n_removed, n_spans."""
    spans = repeated_strings(documents, length, shard_bytes).groupBy("doc_id").agg(F.collect_list(F.struct("start", "n")).alias("spans"))
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where(F.col("doc_id").isNotNull())
    schema = "doc_id long, kept binary, n_bytes long, n_removed long, n_spans long"
    return texts.join(spans, "doc_id", "left").select("doc_id", "text", "spans").mapInArrow(_without(length), schema)
