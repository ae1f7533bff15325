"""Piece encoding and token counts against the libraries that own the file formats."""

import os
import random

import pytest
import sentencepiece
from tokenizers import Tokenizer

from tabwright.llm import piece_encoding, token_counts

ODD = ["", " ", "  a", "a\x00b", "▁x ▁", "<s></s> a", "\n\n\t x", "a<|endoftext|> b", "漢字かな交じり文。" * 5, "🙂👍🏽 ok", "a" * 3000, " " * 70 + "b", "é\x85\xa0"]


def texts():
    random.seed(8)
    letters = "abcdefgh  ▁thein  \n\t.,!?'é漢🙂\x85\xa0 <0x41>"
    return ODD + ["".join(random.choice(letters) for _ in range(random.randint(1, 60))) for _ in range(2000)]


@pytest.fixture(scope="module")
def folder():
    return os.environ["TOKENIZER_DIR"]


def test_pieces_equal_the_library(spark, folder):
    model = os.path.join(folder, "piece_bpe_32k.model")
    lib = sentencepiece.SentencePieceProcessor(model_file=model)
    docs = spark.createDataFrame([*enumerate(texts()), (-1, None)], "doc_id bigint, text string")
    for r in piece_encoding.encoded(docs, model).join(docs, "doc_id").collect():
        ids = lib.encode(r["text"] or "")
        assert (r["ids"], r["n_tokens"], r["decoded"]) == (ids, len(ids), lib.decode(ids) if ids else "")


def test_token_counts_equal_the_library(spark, folder):
    path = os.path.join(folder, "byte_bpe_50k.json")
    lib = Tokenizer.from_file(path)
    docs = spark.createDataFrame([*enumerate(texts()), (-1, None)], "doc_id bigint, text string")
    for r in token_counts.token_counts(docs, path, limit=20).join(docs, "doc_id").collect():
        n = len(lib.encode(r["text"] or "", add_special_tokens=False).ids)
        assert (r["n_tokens"], r["n_bytes"], r["over_limit"]) == (n, len((r["text"] or "").encode()), n > 20)
