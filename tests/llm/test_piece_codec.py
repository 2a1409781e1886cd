import os

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto

from spokeyard.llm.piece_codec import MARK, PieceCodec, encode_pieces, rebuild

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
LIBRARY = SentencePieceProcessor(model_file=FILE)
CODEC = PieceCodec(open(FILE, "rb").read())


@settings(max_examples=300, deadline=None)
@given(st.text(max_size=40) | st.text("the é\n\t  ▁\x00日", max_size=60))
def test_ids_equal_the_library_and_decode_to_the_text(text):
    (ids,), _, (same,) = CODEC.encode([text])
    assert ids.tolist() == LIBRARY.encode(text)
    assert CODEC.decode(ids) == text.replace(MARK, " ")
    assert same == (MARK not in text)


def test_rebuilt_tokenizer_agrees_on_ordinary_text():
    tokenizer = rebuild(ModelProto.FromString(open(FILE, "rb").read()))
    for text in ("Reading four articles a day", "naïve café, 3.14 日本", "line one\nline two  with  gaps"):
        assert tokenizer.encode(MARK + text).ids == LIBRARY.encode(text)


def test_unigram_model_is_rebuilt():
    # A small model made up for this test.
    model = ModelProto()
    model.trainer_spec.model_type = 1
    model.normalizer_spec.add_dummy_prefix = True
    for piece, score, kind in [("<unk>", 0, 2), (MARK, -3, 1), (MARK + "ab", -1, 1), ("a", -4, 1), ("b", -4, 1), ("ba", -2, 1)]:
        model.pieces.add(piece=piece, score=score, type=kind)
    model.normalizer_spec.remove_extra_whitespaces = False
    codec = PieceCodec(model.SerializeToString())
    (ids,), (differences,), _ = codec.encode(["abba ab b"])
    assert ids.tolist() == codec.library.encode("abba ab b") and differences == 0


def test_table_with_odd_rows(spark):
    texts = ["Hello world", None, "", " ", "a" * 3000, "gap" + " " * 40 + "gap", "Hello world"]
    documents = spark.createDataFrame([(i, t, 5) for i, t in enumerate(texts)], "doc_id long, text string, n_tokens int")
    rows = {r.doc_id: r for r in encode_pieces(documents, FILE, batch_bytes=2000).collect()}
    assert {i: r.token_ids for i, r in rows.items()} == {i: LIBRARY.encode(t or "") for i, t in enumerate(texts)}
    assert all(r.round_trip and r.n_tokens == len(r.token_ids) for r in rows.values())
    assert encode_pieces(documents.limit(0), FILE).count() == 0
