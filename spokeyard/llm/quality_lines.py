"""Quality rules: label every line as content or boilerplate, keep documents that are mostly content.

A linear-chain conditional random field scores the lines of a document in
sequence and Viterbi decoding picks the best labelling.  A document stays if
at least ``MIN_CONTENT`` of its word characters stand in content lines and no
base rule rejects it (fewer than 10 words, or more than a fifth of its words
in 5-word windows that the text repeats).

The field is fitted on documents labelled good or bad.  A line takes its
document's label, and half of the training sequences are spliced from a good
and a bad text, so that the field learns where labels change inside a
document, as between a menu and the article below it.  At most ``SAMPLE_DOCUMENTS`` labelled documents are used,
picked by a hash of their id, and of each at most ``SAMPLE_SEQUENCES``
sequences of lines, spread over the whole text; everything else covers all rows.  Without
labelled documents of both kinds every line counts as content.

Null texts are empty and fail the base rules.  Repeated rows are judged
alike.  Input columns other than ``text`` pass through untouched.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokeyard.llm.texts import BYTE_VALUES, IS_SPACE, Digests, mix, pieces, word_bounds

SAMPLE_DOCUMENTS = 2_000
SAMPLE_SEQUENCES = 25
MIN_CONTENT = 0.5
# Share of the good documents in the training objective.
GOOD_WEIGHT = 0.7
# Lines of one training sequence; longer documents are cut into several.
SEQUENCE_LINES = 40

_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))
_CLASSES = [_SYMBOL, np.isin(np.arange(256), list(b"!?")), np.isin(np.arange(256), range(65, 91)), np.isin(np.arange(256), range(48, 58))]
N_FEATURES = len(_CLASSES) + 6
_MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def _sum_between(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    return np.diff(np.append(0, np.cumsum(values, dtype=np.int64))[bounds])


def _repeats(digest: np.ndarray, row: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whether each digest occurs twice or more in its row, and whether an equal one stands before it."""
    order = np.lexsort((digest, row))
    same = np.append(False, (digest[order][1:] == digest[order][:-1]) & (row[order][1:] == row[order][:-1]))[: len(order)]
    twice, later = np.zeros(len(order), bool), np.zeros(len(order), bool)
    later[order] = same
    twice[order] = same | np.append(same[1:], False)[: len(order)]
    return twice, later


def measure(data: np.ndarray, offsets: np.ndarray) -> tuple[dict[str, np.ndarray], np.ndarray, np.ndarray, np.ndarray]:
    """Base measures of each text; and of all lines: features, word characters and the first line of each text."""
    starts, ends, first = word_bounds(data, offsets)
    digests = Digests(BYTE_VALUES[data])
    words = digests.of(starts, ends)
    row = np.repeat(np.arange(len(first) - 1), np.diff(first))
    word_char = ((data & 0xC0) != 0x80) & ~IS_SPACE[data]

    window = Digests(words).windows(5)
    inside = row[: len(window)] == row[4:] if len(window) else np.zeros(0, bool)
    twice, _ = _repeats(window[inside], row[: len(window)][inside])
    depth = np.zeros(len(words) + 1, np.int64)
    at = np.flatnonzero(inside)[twice]
    np.add.at(depth, at, 1)
    np.add.at(depth, at + 5, -1)
    repeated = np.cumsum(depth[:-1]) > 0

    # Every text has one line at least; a line runs up to its \n or the end of the text.
    breaks = np.flatnonzero(data == 10)
    line_start = np.sort(np.concatenate([offsets[:-1], breaks + 1]), kind="stable")
    # Starts on a border belong to the text before when a text ends in \n, and to each empty text once.
    counts = 1 + np.diff(np.searchsorted(breaks, offsets))
    line_row = np.repeat(np.arange(len(counts)), counts)
    first_line = np.append(0, np.cumsum(counts))
    line_end = np.append(line_start[1:], len(data)) - 1
    line_end[first_line[1:] - 1] = offsets[1:]
    line_bounds = np.append(line_start, len(data))
    line_words = np.diff(np.searchsorted(starts, line_bounds))
    _, later = _repeats(digests.of(line_start, line_end), line_row)
    duplicate = later & (line_words > 0)
    chars = _sum_between(word_char, line_bounds)
    size = np.maximum(chars, 1)
    echo = np.zeros(len(words), bool)
    echo[1:] = words[1:] == words[:-1]
    features = np.stack(
        [np.ones(len(size))]
        + [_sum_between(table[data], line_bounds) / size for table in _CLASSES]
        + [
            _sum_between(echo, np.searchsorted(starts, line_bounds)) / np.maximum(line_words, 1), duplicate.astype(float),
            np.minimum(_sum_between(_SYMBOL[data], line_bounds) / np.maximum(line_words, 1), 1), np.log1p(chars) / 8, np.minimum(chars / np.maximum(line_words, 1), 30) / 10,
        ],
        axis=1,
    )
    measures = {
        "n_words": np.diff(first),
        "word_chars": _sum_between(word_char, offsets),
        "n_symbols": _sum_between(_SYMBOL[data], offsets),
        "n_dup_lines": _sum_between(duplicate, first_line),
        "n_repeat_words": _sum_between(repeated, first),
    }
    return measures, features, chars, first_line


class LineField:
    """A conditional random field over two labels, 0 boilerplate and 1 content."""

    def __init__(self, weights: np.ndarray, change: np.ndarray):
        self.weights, self.change = weights, change

    @classmethod
    def all_content(cls) -> LineField:
        weights = np.zeros((N_FEATURES, 2))
        weights[0, 1] = 1.0
        return cls(weights, np.zeros((2, 2)))

    @classmethod
    def fit(cls, sequences: list[np.ndarray], labels: list[np.ndarray], steps: int = 200, rate: float = 0.1, decay: float = 1e-3) -> LineField:
        """Maximise the likelihood of the lines' labels by gradient ascent; all sequences advance in lock step."""
        by = sorted(range(len(sequences)), key=lambda i: -len(sequences[i]))
        lengths = np.array([len(sequences[i]) for i in by])
        x = np.zeros((lengths[0], len(by), N_FEATURES))
        y = np.zeros((lengths[0], len(by), 2))
        for k, i in enumerate(by):
            x[: lengths[k], k] = sequences[i]
            y[: lengths[k], k] = np.eye(2)[labels[i]]
        live = [int(np.searchsorted(-lengths, -t, "left")) for t in range(lengths[0])]
        # Losing a good document costs more than keeping a bad one.
        mean = y.sum(0) / lengths[:, None]
        share = mean @ (np.array([1 - GOOD_WEIGHT, GOOD_WEIGHT]) / np.maximum(mean.sum(0), 1)) / lengths
        parameters = np.zeros((N_FEATURES + 2, 2))
        first, second = np.zeros_like(parameters), np.zeros_like(parameters)
        for step in range(1, steps + 1):
            weights, change = parameters[:-2], parameters[-2:]
            score = x @ weights
            forward, backward = np.empty_like(score), np.zeros_like(score)
            forward[0] = score[0]
            for t in range(1, len(x)):
                n = live[t]
                forward[t, :n] = score[t, :n] + np.logaddexp.reduce(forward[t - 1, :n, :, None] + change, axis=1)
            for t in range(len(x) - 2, -1, -1):
                n = live[t + 1]
                backward[t, :n] = np.logaddexp.reduce(change + (score[t + 1, :n] + backward[t + 1, :n])[:, None, :], axis=2)
            total = np.logaddexp.reduce(forward[lengths - 1, np.arange(len(by))], axis=1)
            gradient = -decay * parameters
            for t in range(len(x)):
                n = live[t]
                miss = y[t, :n] - np.exp(forward[t, :n] + backward[t, :n] - total[:n, None])
                gradient[:-2] += (x[t, :n] * share[:n, None]).T @ miss
                if t:
                    pair = np.exp(forward[t - 1, :n, :, None] + change + (score[t, :n] + backward[t, :n])[:, None, :] - total[:n, None, None])
                    seen = y[t - 1, :n, :, None] * y[t, :n, None, :]
                    gradient[-2:] += np.tensordot(share[:n], seen - pair, 1)
            first = 0.9 * first + 0.1 * gradient
            second = 0.99 * second + 0.01 * gradient**2
            parameters += rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
        return cls(parameters[:-2], parameters[-2:])

    def content(self, features: np.ndarray, first_line: np.ndarray) -> np.ndarray:
        """Viterbi decoding: which lines are content.  Documents advance in lock step, longest first."""
        score, lengths = features @ self.weights, np.diff(first_line)
        by = np.argsort(-lengths, kind="stable")
        start, lengths = first_line[:-1][by], lengths[by]
        came_from = np.zeros((len(score), 2), np.int8)
        best = np.zeros((len(by), 2))
        ends = np.zeros(len(by), np.int8)
        for t in range(int(lengths[0]) if len(lengths) else 0):
            n = int(np.searchsorted(-lengths, -t, "left"))
            step = best[:n, :, None] + self.change
            if t:
                came_from[start[:n] + t] = step.argmax(1)
                best[:n] = step.max(1)
            best[:n] += score[start[:n] + t]
        ends[:] = best.argmax(1)
        label = np.zeros(len(score), np.int8)
        for t in range(int(lengths[0]) - 1 if len(lengths) else -1, -1, -1):
            n = int(np.searchsorted(-lengths, -t, "left"))
            label[start[:n] + t] = ends[:n]
            ends[:n] = came_from[start[:n] + t, ends[:n]]
        return label == 1


def _splice(good: list[np.ndarray], bad: list[np.ndarray]) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Training sequences and the labels of their lines; every second pair of a good and a bad one swaps its second halves."""
    order = np.random.default_rng(0)
    good, bad = ([kind[i] for i in order.permutation(len(kind))] for kind in (good, bad))
    sequences, labels = [], []
    for k in range(max(len(good), len(bad))):
        pair = [(kind[k], np.full(len(kind[k]), label)) for label, kind in enumerate((bad, good)) if k < len(kind)]
        if len(pair) == 2 and k % 2:
            heads = [[part[: -(-len(part) // 2)] for part in one] for one in pair]
            tails = [[part[-(-len(part) // 2) :] for part in one] for one in pair]
            pair = [[np.concatenate(both) for both in zip(head, tail)] for head, tail in zip(heads, tails[::-1])]
        for lines, own in pair:
            sequences.append(lines)
            labels.append(own)
    return sequences, labels


def _training_lines(n_lines: int, sequences: int) -> np.ndarray:
    """The lines of at most ``sequences`` training sequences of a text, picked by a hash of their place."""
    places = np.arange(-(-n_lines // SEQUENCE_LINES))
    picked = np.sort(np.argsort(mix(places.astype(np.uint64) + np.uint64(1)))[:sequences])
    lines = (picked[:, None] * SEQUENCE_LINES + np.arange(SEQUENCE_LINES)).ravel()
    return lines[lines < n_lines]


def _line_features(sequences: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in pieces(batch.column(1)):
                _, features, _, first_line = measure(data, offsets)
                lines = [a + _training_lines(b - a, sequences) for a, b in zip(first_line[:-1], first_line[1:])]
                bounds = pa.array((np.append(0, np.cumsum([len(x) for x in lines])) * N_FEATURES).astype(np.int32))
                picked = pa.ListArray.from_arrays(bounds, pa.array(features[np.concatenate(lines)].ravel()))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(rows.start, rows.stop - rows.start), picked], ["quality", "features"])

    return run


def fit_line_field(documents: DataFrame, labels: DataFrame, sample_documents: int = SAMPLE_DOCUMENTS, sample_sequences: int = SAMPLE_SEQUENCES) -> LineField:
    """Fit on at most ``sample_documents`` labelled documents: ``labels`` has doc_id and quality (0 or 1).

    Of each text at most ``sample_sequences`` sequences of lines are used, which bounds what reaches the driver.
    """
    picked = labels.where("quality in (0, 1)").select("doc_id", F.col("quality").cast("int").alias("quality"))
    half = [picked.where(F.col("quality") == k).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_documents // 2) for k in (0, 1)]
    sample = half[0].unionByName(half[1])
    texts = documents.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("quality", "text")
    rows = texts.mapInArrow(_line_features(sample_sequences), "quality int, features array<double>").collect()
    sequences = ([], [])
    for row in sorted(rows):
        lines = np.array(row.features).reshape(-1, N_FEATURES)
        sequences[row.quality].extend(lines[i : i + SEQUENCE_LINES] for i in range(0, len(lines), SEQUENCE_LINES))
    bad, good = sequences
    return LineField.fit(*_splice(good, bad)) if good and bad else LineField.all_content()


def judge(documents: DataFrame, field: LineField, min_content: float = MIN_CONTENT) -> DataFrame:
    """The documents with one more column, ``verdict``: the base measures, content_share, base_failed and kept."""
    names = [*_MEASURES, "content_share", "base_failed", "kept"]
    verdict = ", ".join([*(f"{x}: bigint" for x in _MEASURES), "content_share: double, base_failed: boolean, kept: boolean"])
    documents = documents.drop("verdict")
    schema = documents.withColumn("verdict", F.lit(None).cast(f"struct<{verdict}>")).schema
    text = documents.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in pieces(batch.column(text)):
                measures, features, chars, first_line = measure(data, offsets)
                content = field.content(features, first_line)
                share = _sum_between(chars * content, first_line) / np.maximum(measures["word_chars"], 1)
                n = measures["n_words"]
                failed = (n < 10) | (100 * measures["n_repeat_words"] > 20 * n)
                columns = [*measures.values(), share, failed, ~failed & (share >= min_content)]
                own = batch.slice(rows.start, rows.stop - rows.start)
                verdicts = pa.StructArray.from_arrays([pa.array(x) for x in columns], names)
                yield pa.RecordBatch.from_arrays([*own.columns, verdicts], [*own.schema.names, "verdict"])

    return documents.mapInArrow(run, schema)
