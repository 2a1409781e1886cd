"""Link documents whose SimHash fingerprints differ in two bits or fewer, by Golay-code fuzzy hashing.

A fingerprint is cut into three segments.  If two fingerprints differ in at
most two bits, one segment is equal in both, and any other segment differs in
at most two.  The perfect binary Golay code maps every string of 23 bits to
the one codeword within three bits of it.  The codewords of a segment and of
all its neighbours at one bit, six at most, therefore include a common one for
any two segments that differ in two bits or fewer.  An equal segment together
with such a codeword is a key; fingerprints that share no key with another
one have no link.

What shares a key is verified without comparing pairs: two fingerprints
differ in two bits or fewer exactly if some string is within one bit of both.
So each is sent to its 65 nearest strings, and at most 65 distinct
fingerprints meet at any of them, however large a group of copies is.

Texts without words have fingerprint zero and link like any other.  Rows
without a ``doc_id`` link too, but a group is named after the smallest id in
it; a group without any id has none.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokeyard.llm.texts import store
from spokeyard.operators.components import components

SHINGLE_WORDS = 3
SEED = 42
HASHES_AT_ONCE = 1 << 16

CODE_BITS, CHECK_BITS = 23, 11
# x^11 + x^9 + x^7 + x^6 + x^5 + x + 1 generates the binary Golay code.
GENERATOR = 0b101011100011
# First bit and width of each segment.
SEGMENTS = [(0, 22), (22, 21), (43, 21)]


def _remainder(word: int) -> int:
    """What is left of a string of 23 bits after division by the generator; codewords leave nothing."""
    for bit in range(CODE_BITS - 1, CHECK_BITS - 1, -1):
        if word >> bit & 1:
            word ^= GENERATOR << (bit - CHECK_BITS)
    return word


def _decoding() -> tuple[np.ndarray, np.ndarray]:
    """Remainder of each single bit, and per remainder the changes that lead to the codewords near a string.

    The first change leads to the codeword of the string itself, the others to those of its neighbours; repeated ones
    are filled up with the first.
    """
    single = [_remainder(1 << i) for i in range(CODE_BITS)]
    change = {0: 0}
    for i in range(CODE_BITS):
        change[single[i]] = 1 << i
        for j in range(i):
            change[single[i] ^ single[j]] = 1 << i | 1 << j
            for k in range(j):
                change[single[i] ^ single[j] ^ single[k]] = 1 << i | 1 << j | 1 << k
    near = np.zeros((1 << CHECK_BITS, 6), np.int64)
    for rest, own in change.items():
        others = {change[rest ^ single[i]] ^ (1 << i) for i in range(CODE_BITS)} - {own}
        near[rest] = [own, *sorted(others), *[own] * (5 - len(others))]
    return np.array(single, np.int64), near


SINGLE, NEAR = _decoding()


def codewords(segment: np.ndarray) -> np.ndarray:
    """Codewords of each string of 23 bits and of its neighbours at one bit, six columns with repeats."""
    rest = np.zeros(len(segment), np.int64)
    for i in range(CODE_BITS):
        rest ^= np.where(segment >> i & 1, SINGLE[i], 0)
    return segment[:, None] ^ NEAR[rest]


def fingerprint(text: str | None) -> int:
    """Bits set in over half of the hashes of all three-word shingles; zero without words."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    whole = b" ".join(words)
    ends = np.cumsum([len(word) + 1 for word in words]) - 1
    starts = np.append(0, ends[:-1] + 1)
    last = ends[SHINGLE_WORDS - 1 :] if len(words) >= SHINGLE_WORDS else ends[-1:]
    ones, n = np.zeros(64, np.int64), len(last)
    starts, last = starts[:n].tolist(), last.tolist()
    for at in range(0, n, HASHES_AT_ONCE):
        hashes = [xxhash.xxh64_intdigest(whole[a:b], SEED) for a, b in zip(starts[at : at + HASHES_AT_ONCE], last[at : at + HASHES_AT_ONCE])]
        bits = np.unpackbits(np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<u8")[0])


def _fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = np.array([fingerprint(text.as_py()) for text in batch.column(1)], np.uint64)
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))], ["doc_id", "fingerprint"])


def _keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keys of each fingerprint: one segment as it is, with each codeword near the next segment."""
    for batch in batches:
        prints = batch.column(0).to_numpy()
        parts = [prints >> first & (1 << width) - 1 for first, width in SEGMENTS]
        for i in range(3):
            near = np.sort(codewords(parts[(i + 1) % 3]), axis=1)
            new = np.ones(near.shape, bool)
            new[:, 1:] = near[:, 1:] != near[:, :-1]
            # The 12 bits above its check bits tell a codeword from all others.
            key = parts[i][:, None] | (near >> CHECK_BITS) << 22 | i << 34
            yield pa.RecordBatch.from_arrays([pa.array(key[new]), pa.array(np.repeat(prints, new.sum(axis=1)))], ["key", "fingerprint"])


def fingerprint_links(prints: DataFrame) -> DataFrame:
    """Links (src, dst) between distinct fingerprints that connect all those differing in two bits or fewer."""
    keys = store(prints.mapInArrow(_keys, "key long, fingerprint long"), "keys")
    shared = keys.groupBy("key").agg(F.min("fingerprint").alias("least"), F.max("fingerprint").alias("most")).where("least != most").select("key")
    near = keys.join(shared, "key", "left_semi").select("fingerprint").distinct()
    flipped = F.transform(F.sequence(F.lit(0), F.lit(63)), lambda i: F.col("fingerprint").bitwiseXOR(F.call_function("shiftleft", F.lit(1).cast("long"), i)))
    meeting = near.select("fingerprint", F.explode(F.concat(F.array("fingerprint"), flipped)).alias("at"))
    met = meeting.groupBy("at").agg(F.collect_list("fingerprint").alias("prints")).where(F.size("prints") > 1)
    return met.select(F.array_min("prints").alias("src"), F.explode("prints").alias("dst")).where("src != dst").distinct()


def linked_fingerprints(documents: DataFrame) -> DataFrame:
    """doc_id, fingerprint and component_id, the smallest doc_id reachable over links."""
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    printed = store(texts.mapInArrow(_fingerprints, "doc_id long, fingerprint long"), "fingerprints")
    distinct = store(printed.groupBy("fingerprint").agg(F.min("doc_id").alias("least")), "distinct")
    groups = components(fingerprint_links(distinct.select("fingerprint")))
    labelled = distinct.join(groups, F.col("fingerprint") == F.col("id"), "left").withColumn("label", F.coalesce("label", "fingerprint"))
    names = labelled.groupBy("label").agg(F.min("least").alias("component_id"))
    named = labelled.select("fingerprint", "label").join(names, "label").select("fingerprint", "component_id")
    return printed.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")
