"""Count the tokens of every text without encoding every text.

A byte-level tokenizer with white-space pre-tokens gives a text as many
tokens as its pre-tokens have.  Lengths are looked up in two tiers: a table
of frequent pre-tokens, the words that the vocabulary holds whole, is
broadcast (its size is bounded by the vocabulary); every other pre-token is
encoded once and then kept by the worker.  Nothing is shuffled.

Texts holding a special token's own string, or letters and digits so new that
Unicode versions disagree on them, are encoded whole by the library.  Null texts are empty.  Columns of
the input pass through.
"""

from __future__ import annotations

import json
import sys
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

# Unicode's White_Space property, for use inside a character class.
WHITE_SPACE = r"\t-\r \x85\xA0\u1680\u2000-\u200A\u2028\u2029\u202F\u205F\u3000"

# Pre-tokens a worker keeps; beyond that it starts again from the frequent ones.
KEPT_PRE_TOKENS = 300_000


def _byte_letters() -> list[str]:
    """The letter that byte-level vocabularies write for each byte: itself if printable, else 256 and up in order."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b if b in printable else next(spare)) for b in range(256)]


def _recent_letters() -> regex.Pattern:
    """Letters and digits that Python's Unicode tables do not list yet; the tokenizer may not know them either."""
    known = regex.compile(r"[\p{L}\p{N}]").match
    recent = (i for i in range(0x370, sys.maxunicode + 1) if unicodedata.category(chr(i)) == "Cn" and known(chr(i)))
    spans: list[list[int]] = []
    for i in recent:
        if spans and spans[-1][1] == i - 1:
            spans[-1][1] = i
        else:
            spans.append([i, i])
    return regex.compile("[" + "".join(f"{chr(a)}-{chr(b)}" for a, b in spans) + "]" if spans else "(?!)")


class PreTokenLengths(dict):
    """Number of tokens per pre-token; unknown ones are encoded when first asked for."""

    def __init__(self, tokenizer_json: str, frequent: dict[str, int] | None = None):
        settings = json.loads(tokenizer_json)
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.specials = [x["content"] for x in settings["added_tokens"]]
        split, byte_level = settings["pre_tokenizer"]["pretokenizers"]
        if split["type"] != "Split" or byte_level["type"] != "ByteLevel" or settings["model"]["type"] != "BPE":
            raise ValueError("the tokenizer does not cut texts by a pattern into byte-level words")
        # The tokenizer's \s is Unicode white space; this module's \s has four control characters more.
        self.pre_tokens = regex.compile(split["pattern"]["Regex"].replace("\\s", WHITE_SPACE)).findall
        self.recent = _recent_letters().search
        self.letters = dict(enumerate(_byte_letters()))
        # Lower-casing ASCII needs no library; any other step or text goes through it.
        steps = settings["normalizer"]["normalizers"]
        self.plain = [x["type"] for x in steps] == ["NFC", "Replace", "Lowercase"] and steps[1]["pattern"] == {"Regex": "\\s+"}
        if frequent is None:
            ends = settings["model"]["end_of_word_suffix"] or ""
            back = {letter: byte for byte, letter in self.letters.items()}
            words = (bytes(back[c] for c in x.removesuffix(ends)).decode("utf-8", "ignore") for x in settings["model"]["vocab"] if x.endswith(ends))
            frequent = {x: self[x] for x in words if self.pre_tokens(x) == [x]}
        self.frequent = frequent
        self.clear()
        self.update(frequent)

    def __missing__(self, pre_token: str) -> int:
        letters = pre_token if pre_token.isascii() and pre_token.isprintable() else pre_token.encode().decode("latin-1").translate(self.letters)
        n = len(self.tokenizer.model.tokenize(letters))
        if len(pre_token) <= 64:
            self[pre_token] = n
        return n

    def count(self, text: str) -> int:
        if any(x in text for x in self.specials) or not text.isascii() and self.recent(text):
            return len(self.tokenizer.encode(text, add_special_tokens=False).ids)
        if len(self) > KEPT_PRE_TOKENS:
            self.clear()
            self.update(self.frequent)
        text = text.lower() if self.plain and text.isascii() else self.tokenizer.normalizer.normalize_str(text)
        return sum(map(self.__getitem__, self.pre_tokens(text)))


# One table per tokenizer and worker process, shared by the tasks that run there.
_tables: dict[int, PreTokenLengths] = {}


def count_tokens(documents: DataFrame, tokenizer_file: str) -> DataFrame:
    """The documents with n_tokens (long): tokens of ``text`` without any that mark its begin or end."""
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()
    shared = documents.sparkSession.sparkContext.broadcast((definition, PreTokenLengths(definition).frequent))
    key = hash(definition)
    documents = documents.drop("n_tokens")
    schema = documents.withColumn("n_tokens", F.lit(0).cast("long")).schema
    text = documents.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if key not in _tables:
            _tables[key] = PreTokenLengths(*shared.value)
        lengths = _tables[key]
        for batch in batches:
            n = np.fromiter((lengths.count(x.as_py()) for x in pc.fill_null(batch.column(text), "")), np.int64, batch.num_rows)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(n)], [*batch.schema.names, "n_tokens"])

    return documents.mapInArrow(run, schema)
