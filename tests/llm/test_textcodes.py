"""Long words of a repeating pattern, which polynomial hashes mix up, are told apart."""

import os

import numpy as np
import pyarrow as pa
import pytest

from clickyard.llm import near_duplicates, textcodes, tokens
from clickyard.llm.queries import tokenizer_file


def patterned(length, a, b):
    """A Thue-Morse word: the letters at places with an even number of set bits, and with an odd one."""
    return "".join(b if i.bit_count() % 2 else a for i in range(length))


WORDS = [patterned(1 << k, *pair) for k in range(7, 13) for pair in ("ab", "ba", "xq", "qx", "09", "90", "é-", "-é")]


def test_hashes_differ():
    hashes, first = textcodes.WordHasher().words(WORDS)
    assert len(np.unique(hashes)) == len(WORDS) == first[-1]


def test_token_ids_equal_the_tokenizers_library(spark):
    library = pytest.importorskip("tokenizers").Tokenizer.from_file(tokenizer_file())
    docs = spark.createDataFrame(list(enumerate(WORDS)), "doc_id int, text string").coalesce(1)
    for r in tokens.encode(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), decoded=True).collect():
        assert r.decoded == r.text
        assert np.frombuffer(r.ids, "<u4").tolist() == library.encode(r.text, add_special_tokens=False).ids


def test_unlike_documents_are_not_linked(spark):
    docs = spark.createDataFrame([(i, f"{w} {w}") for i, w in enumerate(WORDS)], "doc_id bigint, text string").coalesce(1)
    assert all(r.kept for r in near_duplicates.near_duplicates(docs).collect())


def test_texts_of_a_column_come_in_runs():
    column = pa.array(["é" * 4, None, "ab", "c" * 9, ""])
    assert list(textcodes.text_slices(column, 6)) == [(0, 3, ["é" * 4, "", "ab"]), (3, 4, ["c" * 9]), (4, 5, [""])]
