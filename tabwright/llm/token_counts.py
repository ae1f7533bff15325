"""Token counts with a byte-level BPE vocabulary, mostly without merging.

A pre-token (a word with its space, a number, a run of signs) that is a string of the vocabulary is
nearly always one token. Which strings encode alone as one token is proved once, by encoding each
string of the vocabulary; only the other pre-tokens are merged.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from tabwright.llm.common import documents

#: How byte-level BPE cuts a text before merging.
PRE_TOKEN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
TOKEN_LIMIT = 1024
#: A worker remembers this many short pre-tokens.
MAX_KNOWN = 800_000
MAX_KNOWN_CHARS = 40


def byte_letters() -> dict[int, int]:
    """The letter that stands for each byte in the vocabulary: printable ones for themselves, the others from 256 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = (b for b in range(256) if b not in printable)
    return {b: b for b in printable} | {b: 256 + i for i, b in enumerate(others)}


def single_tokens(tokenizer: Tokenizer) -> list[str]:
    """Texts of the vocabulary that encode alone as exactly one token."""
    to_byte = {letter: b for b, letter in byte_letters().items()}
    found = []
    for piece in tokenizer.get_vocab(with_added_tokens=False):
        if len(tokenizer.model.tokenize(piece)) == 1:
            try:
                found.append(bytes(to_byte[ord(c)] for c in piece).decode())
            except (KeyError, UnicodeDecodeError):
                continue  # a part of a character is never a whole pre-token
    return found


class TokenCounter(dict):
    """Number of tokens by pre-token; those not yet known are merged."""

    def __init__(self, definition: str, singles: list[str]):
        super().__init__(dict.fromkeys(singles, 1))
        self.singles, self.merger, self.letters = singles, Tokenizer.from_str(definition).model, byte_letters()
        self.cut = regex.compile(PRE_TOKEN).findall
        added = [t["content"] for t in json.loads(definition)["added_tokens"]]
        self.added = regex.compile("|".join(map(regex.escape, sorted(added, key=len, reverse=True)))) if added else None

    def __missing__(self, pre_token: str) -> int:
        n = len(self.merger.tokenize(pre_token.encode().decode("latin-1").translate(self.letters)))
        if len(pre_token) <= MAX_KNOWN_CHARS:
            if len(self) >= MAX_KNOWN:
                self.clear()
                self.update(dict.fromkeys(self.singles, 1))
            self[pre_token] = n
        return n

    def count(self, text: str) -> int:
        """Tokens of a whole text. Each added token's string in it is one token and cuts the text."""
        parts = self.added.split(text) if self.added else [text]
        return len(parts) - 1 + sum(sum(map(self.__getitem__, self.cut(part))) for part in parts)


#: The counter of this worker process: what one task has merged serves the next.
_counters: dict[int, TokenCounter] = {}


def token_counts(docs: DataFrame, vocabulary: str, limit: int = TOKEN_LIMIT) -> DataFrame:
    """Bytes and tokens of every whole text, and whether it is over ``limit`` tokens. Null counts as empty."""
    with open(vocabulary, encoding="utf-8") as file:
        definition = file.read()
    singles = single_tokens(Tokenizer.from_str(definition))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = hash(definition)
        if key not in _counters:
            _counters.clear()
            _counters[key] = TokenCounter(definition, singles)
        counter = _counters[key]
        for batch in batches:
            n_bytes, n_tokens = [], []
            for value in batch.column("text"):
                text = value.as_py() or ""
                n_bytes.append(len(text.encode()))
                n_tokens.append(counter.count(text))
            over = [n > limit for n in n_tokens]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(n_bytes, pa.int64()), pa.array(n_tokens, pa.int64()), pa.array(over, pa.bool_())],
                ["doc_id", "n_bytes", "n_tokens", "over_limit"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, n_bytes bigint, n_tokens bigint, over_limit boolean")


def document_tokens(spark: SparkSession, data_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Token counts of every document; one row for each row, empty texts have 0 tokens."""
    return token_counts(documents(spark, data_dir), vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
