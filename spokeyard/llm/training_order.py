"""Write token ids in training order: a keyed permutation gives every text a slot in the shards.

A Feistel network over the row numbers, walked until it lands inside the
table, is a random-looking but exact permutation that any task computes on
its own.  Slots are cut into shards of a fixed number of sequences.  A shard
starts with the byte offsets of all its sequences, so a reader finds any slot
with two reads and goes on from there in order, also after a stop.

Rows are numbered by input partition and place within it; the sizes of the
partitions are counted first and checked again while encoding.  Null texts
are empty sequences and keep their slot; repeated rows get one each.
"""

from __future__ import annotations

import base64
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokeyard.llm.texts import mix, store

ROUNDS = 4
# Split pattern that the rank files of byte-level BPE vocabularies were made with.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def permute(numbers: np.ndarray, size: int, key: int) -> np.ndarray:
    """A permutation of 0 .. size - 1 chosen by ``key``, applied to ``numbers``."""
    half = np.uint64(max(1, (max(size - 1, 1).bit_length() + 1) // 2))
    mask = (np.uint64(1) << half) - np.uint64(1)
    keys = mix(np.arange(1, ROUNDS + 1, dtype=np.uint64) + np.uint64(key % (1 << 63)))

    def once(x: np.ndarray) -> np.ndarray:
        left, right = x >> half, x & mask
        for k in keys:
            left, right = right, left ^ (mix(right ^ k) & mask)
        return (left << half) | right

    slots = once(numbers.astype(np.uint64))
    while (outside := slots >= size).any():
        slots[outside] = once(slots[outside])
    return slots.astype(np.int64)


def _encode(ranks_file: bytes, starts: dict[int, tuple[int, int]], total: int, key: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import tiktoken

        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks_file.splitlines())}
        encoding = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        kind = np.uint16 if len(ranks) <= 1 << 16 else np.uint32
        first, expected = starts.get(TaskContext.get().partitionId(), (0, 0))
        done = 0
        for batch in batches:
            slots = permute(np.arange(first + done, first + done + batch.num_rows), total, key)
            done += batch.num_rows
            if done > expected:
                break
            texts = pc.fill_null(batch.column(1), "")
            tokens = [np.array(encoding.encode_ordinary(x.as_py()), kind).tobytes() for x in texts]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(slots), pa.array(tokens, pa.binary())], ["doc_id", "slot", "tokens"])
        if done != expected:
            raise RuntimeError("the input was partitioned anew between counting and encoding; store it first or run again")

    return run


def _write(root: str, per_shard: int, total: int, item: int):
    """Rows arrive sorted by slot, all slots of a shard together."""

    def save(shard: int, tokens: list[bytes]) -> np.ndarray:
        offsets = np.cumsum([8 * (len(tokens) + 1), *map(len, tokens)], dtype=np.int64)
        system, folder = FileSystem.from_uri(root)
        # A retried task writes the same bytes again; readers only see whole files.
        part = f"{folder}/{uuid.uuid4().hex}.part"
        with system.open_output_stream(part) as out:
            out.write(offsets.astype("<i8").tobytes())
            for x in tokens:
                out.write(x)
        system.move(part, f"{folder}/{shard:010d}.tokens")
        return offsets

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, slots, tokens = [], [], []
        for batch in batches:
            for doc_id, slot, x in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2)):
                ids.append(doc_id)
                slots.append(slot)
                tokens.append(x.as_py())
                if len(tokens) == min(per_shard, total - slot // per_shard * per_shard):
                    offsets = save(slot // per_shard, tokens)
                    columns = [pa.array(ids, pa.int64()), pa.array(slots), pa.array([slot // per_shard] * len(ids)), pa.array(offsets[:-1]), pa.array(np.diff(offsets) // item)]
                    yield pa.RecordBatch.from_arrays(columns, ["doc_id", "slot", "shard", "byte_offset", "n_tokens"])
                    ids, slots, tokens = [], [], []
        if tokens:
            raise RuntimeError("a shard is missing sequences")

    return run


def write_training_order(documents: DataFrame, ranks_path: str, root: str, per_shard: int = 2048, key: int = 7) -> DataFrame:
    """Write the shards below the URI ``root`` and return where each text went: doc_id, slot, shard, byte_offset, n_tokens."""
    with open(ranks_path, "rb") as file:
        ranks = file.read()
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    # One small row per input partition.
    counts = sorted(tuple(x) for x in texts.groupBy(F.spark_partition_id()).count().collect())
    starts, total = {}, 0
    for partition, n in counts:
        starts[partition] = (total, n)
        total += n
    item = 2 if ranks.count(b"\n") <= 1 << 16 else 4
    system, folder = FileSystem.from_uri(root)
    system.create_dir(folder)
    encoded = texts.mapInArrow(_encode(ranks, starts, total, key), "doc_id long, slot long, tokens binary")
    ordered = encoded.withColumn("shard", F.floor(F.col("slot") / per_shard)).repartition("shard").sortWithinPartitions("slot")
    placed = ordered.select("doc_id", "slot", "tokens").mapInArrow(_write(root, per_shard, total, item), "doc_id long, slot long, shard long, byte_offset long, n_tokens long")
    return store(placed, "placed")


def read_training_order(root: str, slot: int = 0, per_shard: int = 2048, kind: str = "<u2") -> Iterator[np.ndarray]:
    """Token ids of all sequences from ``slot`` on, in order."""
    system, folder = FileSystem.from_uri(root)
    shard, place = divmod(slot, per_shard)
    while system.get_file_info(path := f"{folder}/{shard:010d}.tokens").is_file:
        with system.open_input_file(path) as file:
            n = int(np.frombuffer(file.read(8), "<i8")[0]) // 8 - 1
            file.seek(0)
            offsets = np.frombuffer(file.read(8 * (n + 1)), "<i8")
            file.seek(int(offsets[min(place, n)]))
            for size in np.diff(offsets)[place:]:
                yield np.frombuffer(file.read(int(size)), kind)
        shard, place = shard + 1, 0
