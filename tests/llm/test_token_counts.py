import os
import sys
import unicodedata

from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from spokeyard.llm.token_counts import PreTokenLengths, count_tokens

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
LIBRARY = Tokenizer.from_file(FILE)
LENGTHS = PreTokenLengths(open(FILE, encoding="utf-8").read())


def library(text):
    return len(LIBRARY.encode(text or "", add_special_tokens=False).ids)


@settings(max_examples=300, deadline=None)
@given(st.text(max_size=40) | st.text("aB1's \n\t\x1c\x85é́ΣςİÅ<|>_-", max_size=40))
def test_counts_as_the_library_does(text):
    assert LENGTHS.count(text) == library(text)


def test_every_character_between_letters():
    for start in range(0, sys.maxunicode, 97):
        chars = [chr(c) for c in range(start, start + 97) if c <= sys.maxunicode and unicodedata.category(chr(c)) not in ("Cs", "Cn")]
        text = "".join(f"ab{c}cd1" for c in chars)
        assert LENGTHS.count(text) == library(text), start


def test_table_with_odd_rows(spark):
    texts = ["Hello world", None, "", "say <|endoftext|> twice <|ENDOFTEXT|>", "x" * 5000, "It's 42!", "It's 42!"]
    documents = spark.createDataFrame([(i, t, -1) for i, t in enumerate(texts)], "doc_id long, text string, n_tokens int")
    found = {r.doc_id: r.n_tokens for r in count_tokens(documents, FILE).collect()}
    assert found == {i: library(t) for i, t in enumerate(texts)}
    assert count_tokens(documents.limit(0), FILE).count() == 0
