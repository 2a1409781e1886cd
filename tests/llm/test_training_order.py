import base64
import os

import numpy as np
import pytest
import tiktoken

from spokeyard.llm.training_order import PATTERN, permute, read_training_order, write_training_order

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


@pytest.mark.parametrize("size", [1, 2, 3, 5, 64, 65, 1000, 4097])
def test_every_number_gets_one_slot(size):
    slots = permute(np.arange(size), size, key=3)
    assert sorted(slots) == list(range(size))
    assert size < 60 or (slots != permute(np.arange(size), size, key=4)).any() and (np.diff(slots) < 0).mean() > 0.3


def test_shards_read_back_in_order_from_any_slot(spark, tmp_path):
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, open(RANKS, "rb"))}
    decode = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}).decode
    texts = [f"text {i} é\n" * (i % 7) for i in range(57)] + [None, "long " * 9000]
    documents = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)] + [(None, "no id", 1)], "doc_id long, text string, slot int").repartition(5)
    path = str(tmp_path / "table")
    documents.write.parquet(path)
    root = f"file://{tmp_path}/shards"
    placed = write_training_order(spark.read.parquet(path), RANKS, root, per_shard=8).orderBy("slot").collect()
    assert [r.slot for r in placed] == list(range(60))
    expected = ["no id" if r.doc_id is None else texts[r.doc_id] or "" for r in placed]
    assert [decode(x.tolist()) for x in read_training_order(root, per_shard=8)] == expected
    assert [decode(x.tolist()) for x in read_training_order(root, slot=21, per_shard=8)] == expected[21:]
    assert list(read_training_order(root, slot=60, per_shard=8)) == []


def test_empty_table(spark, tmp_path):
    documents = spark.createDataFrame([], "doc_id long, text string")
    assert write_training_order(documents, RANKS, f"file://{tmp_path}/none").count() == 0
