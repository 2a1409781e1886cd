"""Encode and decode texts with a SentencePiece model, run by the tokenizers library.

The model file is parsed and rebuilt: normaliser, the marker that stands for
a space, scores (unigram) or merges in score order (BPE), and byte fallback.
No piece of the vocabulary reaches over a border between words, so each task
encodes every distinct word once, in multithreaded batches, and puts texts
together from the ids of their words.

Each distinct word is also encoded by the SentencePiece library.  Where the
two differ the library's ids are used, and ``n_differences`` counts such
words per text, so parity holds for every text and is reported.

Every text is decoded from its ids and compared with the original.  The
literal marker character in a text decodes to a space, as in SentencePiece
itself, so such a text does not come back.  Null texts are empty and have no
ids.  Other columns pass through.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto
from tokenizers import Regex, Tokenizer, decoders, models, normalizers, pre_tokenizers

from spokeyard.llm.texts import release_memory

MARK = "▁"
UNIGRAM, BPE = 1, 2
NORMAL, UNKNOWN, USER_DEFINED, BYTE = 1, 2, 4, 6
# Words a worker keeps before it starts afresh.
KEPT_WORDS = 200_000
# Words encoded together as one text.
JOINED_WORDS = 2_000


def rebuild(model: ModelProto) -> Tokenizer:
    """The model as a tokenizers pipeline; texts come without the dummy prefix, which the caller puts in front."""
    pieces = [(x.piece, x.score) for x in model.pieces]
    unknown = next(i for i, x in enumerate(model.pieces) if x.type == UNKNOWN)
    fallback = model.trainer_spec.byte_fallback
    if model.trainer_spec.model_type == UNIGRAM:
        tokenizer = Tokenizer(models.Unigram(pieces, unknown, fallback))
    elif model.trainer_spec.model_type == BPE:
        ids = {piece: i for i, (piece, _) in enumerate(pieces)}
        merges = []
        for x in model.pieces:
            if x.type in (NORMAL, USER_DEFINED):
                halves = ((x.piece[:i], x.piece[i:]) for i in range(1, len(x.piece)))
                merges += [(-x.score, ids[a], ids[b], (a, b)) for a, b in halves if a in ids and b in ids]
        merges = [pair for *_, pair in sorted(merges)]
        tokenizer = Tokenizer(models.BPE(ids, merges, unk_token=pieces[unknown][0], fuse_unk=True, byte_fallback=fallback))
    else:
        raise ValueError("only unigram and BPE models can be rebuilt")
    steps = [normalizers.Precompiled(model.normalizer_spec.precompiled_charsmap)] if model.normalizer_spec.precompiled_charsmap else []
    if model.normalizer_spec.remove_extra_whitespaces:
        steps += [normalizers.Strip(), normalizers.Replace(Regex(" {2,}"), " ")]
    tokenizer.normalizer = normalizers.Sequence([*steps, normalizers.Replace(" ", MARK)])
    tokenizer.decoder = decoders.Sequence([decoders.Replace(MARK, " "), decoders.ByteFallback(), decoders.Fuse()])
    return tokenizer


class PieceCodec:
    """Encoder and decoder of whole texts with one worker's store of words."""

    def __init__(self, model_bytes: bytes):
        self.library = SentencePieceProcessor(model_proto=model_bytes)
        model = ModelProto.FromString(model_bytes)
        self.tokenizer = rebuild(model)
        self.prefix = MARK if model.normalizer_spec.add_dummy_prefix else ""
        normal = [x.piece for x in model.pieces if x.type in (NORMAL, USER_DEFINED)]
        if any(c != MARK and MARK in x[i:] for x in normal for i, c in enumerate(x)):
            raise ValueError("a piece of this vocabulary reaches over a space")
        # Line breaks are borders too if no piece has one beside another character.
        self.breaks = self.prefix and not any("\n" in x for x in normal)
        self.split = re.compile(f"{MARK}+[^{MARK}\n]*|\n+[^{MARK}\n]*" if self.breaks else f"{MARK}+[^{MARK}]*|^[^{MARK}]+").findall
        self.normalize = self.tokenizer.normalizer.normalize_str
        # Words are cut from normalised text, so the tokenizer gets them ready, several at a time.
        self.tokenizer.normalizer = None
        self.tokenizer.pre_tokenizer = pre_tokenizers.Split(Regex(f"{MARK}+[^{MARK}]*"), "isolated")
        plain = not model.normalizer_spec.precompiled_charsmap and not model.normalizer_spec.remove_extra_whitespaces
        self.ready = (lambda x: x.replace(" ", MARK)) if plain else self.normalize
        self.ids: dict[str, bytes] = {}
        self.different: set[str] = set()
        # A single marker alone would reach the library as an empty text.
        self.alone = [self.library.piece_to_id(MARK)]
        bytes_of = lambda x: bytes([int(x.piece[3:5], 16)]) if x.type == BYTE else x.piece.replace(MARK, " ").encode()
        pieces = [bytes_of(x) for x in model.pieces]
        pieces[self.library.unk_id()] = " ⁇ ".encode()
        self.piece_bytes = np.frombuffer(b"".join(pieces), np.uint8)
        self.piece_size = np.array([len(x) for x in pieces])
        self.piece_start = np.cumsum(self.piece_size) - self.piece_size
        self.opens_word = np.array([x.piece.startswith(MARK) for x in model.pieces])

    def forget(self) -> None:
        """Drop all words met so far."""
        self.ids.clear()
        self.different.clear()

    def _reference(self, words: list[str]) -> list[list[int]]:
        """The library's ids; it puts its own prefix in front, so words lend it theirs or get the prefix's id removed."""
        if not self.prefix:
            return self.library.encode([x.replace(MARK, " ") for x in words], num_threads=1)
        own = [x[0] == MARK for x in words]
        found = self.library.encode([x[o:].replace(MARK, " ") for x, o in zip(words, own)], num_threads=1)
        return [self.alone if x == MARK else ids if o else ids[1:] for x, ids, o in zip(words, found, own)]

    def learn(self, words: set[str]) -> None:
        """Encode words not met before.

        Plain words, with one marker in front, are encoded many at a time as
        one text; pieces that begin with the marker tell where each starts.
        Where the two libraries differ on such a text, its words are compared
        one by one.
        """
        new = words - self.ids.keys()
        plain = [x for x in new if x.rfind(MARK) == 0 and len(x) > 1 and "\n" not in x] if self.prefix else []
        parts = [plain[i : i + JOINED_WORDS] for i in range(0, len(plain), JOINED_WORDS)]
        texts = ["".join(part) for part in parts]
        encoded = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        for part, mine, reference in zip(parts, encoded, self.library.encode([x[1:].replace(MARK, " ") for x in texts], num_threads=1)):
            ids = np.array(reference, np.int32)
            start = np.flatnonzero(self.opens_word[ids])
            if len(start) == len(part) and mine.ids == reference:
                whole, bounds = ids.tobytes(), [*(4 * start).tolist(), 4 * len(ids)]
                self.ids.update(zip(part, [whole[a:b] for a, b in zip(bounds, bounds[1:])]))
        self._learn_singly(list(new - self.ids.keys()))

    def _learn_singly(self, new: list[str]) -> None:
        encoded = self.tokenizer.encode_batch_fast(new, add_special_tokens=False)
        for word, mine, reference in zip(new, encoded, self._reference(new)):
            ids = mine.ids
            if ids != reference:
                self.different.add(word)
                ids = reference
            self.ids[word] = array("i", ids).tobytes()

    def encode(self, texts: list[str]) -> tuple[list[np.ndarray], list[int], list[bool]]:
        """Of each text: its ids, the number of words on which the libraries differed, and whether the ids decode to the text."""
        if len(self.ids) > KEPT_WORDS:
            self.forget()
        words = [self.split(self.prefix + x) if x else [] for x in map(self.ready, texts)]
        self.learn(set().union(*words))
        differences = [sum(x in self.different for x in w) if self.different else 0 for w in words]
        ids = [np.frombuffer(b"".join(map(self.ids.__getitem__, w)), np.int32) for w in words]
        return ids, differences, [self.decode_bytes(x) == t.encode() for x, t in zip(ids, texts)]

    def decode_bytes(self, ids: np.ndarray) -> bytes:
        size = self.piece_size[ids]
        shift = self.piece_start[ids] - (np.cumsum(size) - size)
        text = self.piece_bytes[np.repeat(shift, size) + np.arange(size.sum())].tobytes()
        return text[1:] if self.prefix and text[:1] == b" " else text

    def decode(self, ids: np.ndarray) -> str:
        return self.decode_bytes(ids).decode("utf-8", "replace")


@lru_cache(maxsize=1)
def worker_codec(model_bytes: bytes) -> PieceCodec:
    """The codec of this worker.  The tokenizers library's threads keep memory of every tokenizer ever built, so tasks share one."""
    return PieceCodec(model_bytes)


def encode_pieces(documents: DataFrame, model_file: str, batch_bytes: int = 1 << 20) -> DataFrame:
    """The documents with token_ids, n_tokens, n_differences and round_trip: whether decoding gives the text back."""
    with open(model_file, "rb") as file:
        model_bytes = file.read()
    shared = documents.sparkSession.sparkContext.broadcast(model_bytes)
    added = {"token_ids": "array<int>", "n_tokens": "long", "n_differences": "long", "round_trip": "boolean"}
    documents = documents.drop(*added)
    schema = documents.withColumns({name: F.lit(None).cast(kind) for name, kind in added.items()}).schema
    text = documents.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = worker_codec(shared.value)
        for batch in batches:
            size = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
            part = np.cumsum(size, dtype=np.int64) // batch_bytes
            for start, end in zip(*(np.append(np.flatnonzero(np.diff(part, prepend=-1)), len(part))[i : i - 1 or None] for i in (0, 1))):
                own = batch.slice(start, end - start)
                texts = pc.fill_null(own.column(text), "").to_pylist()
                ids, differences, same = codec.encode(texts)
                bounds = np.append(0, np.cumsum([len(x) for x in ids]))
                lists = pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(np.concatenate(ids)))
                columns = [lists, pa.array(np.diff(bounds)), pa.array(differences, pa.int64()), pa.array(same)]
                yield pa.RecordBatch.from_arrays([*own.columns, *columns], [*own.schema.names, *added])
        codec.forget()
        release_memory()

    return documents.mapInArrow(run, schema)
