"""Encode texts with a merge-type SentencePiece model, and decode them again.

Merging the best pair over and over gives the one split of a word into pieces in which no two
neighbours would be split otherwise when merged on their own. So the split can be found from
left to right: take the longest piece that fits its left neighbour and, where none fits, go back and
take a shorter one. Positions that led nowhere are marked and never tried again.
"""

from __future__ import annotations

import math
import os
import re
import struct
from collections.abc import Iterator
from hashlib import sha256

import ahocorasick
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession

from tabwright.llm.common import documents

SPACE = "▁"
#: No piece holds a space mark after another character, so a run of marks and the word behind it are encoded alone.
UNIT = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
#: A worker remembers this many short units.
MAX_KNOWN = 500_000
MAX_KNOWN_CHARS = 40


def read_pieces(model: str) -> dict[str, tuple[float, int]]:
    """Score and id of each piece of a model file. Bytes are named ``<0x00>`` to ``<0xFF>``."""
    lib = sentencepiece.SentencePieceProcessor(model_file=model)
    ids = range(lib.get_piece_size())
    found = {lib.id_to_piece(i): (lib.get_score(i), i) for i in ids if not (lib.is_control(i) or lib.is_unknown(i) or lib.is_unused(i))}
    if any(SPACE in piece.lstrip(SPACE) for piece in found):
        raise ValueError("a piece of this model spans two words")
    return found


class KnownUnits(dict):
    """What ``PieceCodec.units`` gives for each unit; new ones are encoded, short ones remembered."""

    def __init__(self, coder: PieceCodec):
        super().__init__()
        self.coder = coder

    def __missing__(self, unit: str) -> tuple[str, bytes, str]:
        ids = self.coder.encode_unit(unit)
        found = ",".join(map(str, ids)), struct.pack(f"={len(ids)}i", *ids), self.coder.decode_ids(ids)
        if len(unit) <= MAX_KNOWN_CHARS:
            if len(self) >= MAX_KNOWN:
                self.clear()
            self[unit] = found
        return found


class PieceCodec:
    """Encoder and decoder for one table of pieces."""

    def __init__(self, pieces: dict[str, tuple[float, int]]):
        self.byte_ids = [pieces[f"<0x{b:02X}>"][1] for b in range(256)]
        in_bytes = set(self.byte_ids)
        self.score = {p: s for p, (s, i) in pieces.items() if i not in in_bytes}
        self.id = {p: i for p, (_, i) in pieces.items() if i not in in_bytes}
        self.raw = {i: p.replace(SPACE, " ").encode() for p, i in self.id.items()} | {i: bytes([b]) for b, i in enumerate(self.byte_ids)}
        self.finder = ahocorasick.Automaton()
        for p in self.id:
            self.finder.add_word(p, p)
        self.finder.make_automaton()
        self.pairs: dict[tuple[str, str], bool] = {}
        self.known = KnownUnits(self)

    def merged(self, text: str) -> list[str]:
        """Merge the best-scored neighbours, the leftmost of equals, until none are left."""
        parts, score = list(text), self.score.get
        while True:
            best, at = -math.inf, -1
            for i in range(len(parts) - 1):
                found = score(parts[i] + parts[i + 1], -math.inf)
                if found > best:
                    best, at = found, i
            if at < 0:
                return parts
            parts[at : at + 2] = [parts[at] + parts[at + 1]]

    def fits(self, left: str, right: str) -> bool:
        """Whether two pieces stay as they are when their text is merged alone."""
        found = self.pairs.get((left, right))
        if found is None:
            if len(self.pairs) >= MAX_KNOWN:
                self.pairs.clear()
            found = self.pairs[left, right] = self.merged(left + right) == [left, right]
        return found

    def split(self, unit: str) -> list[str]:
        """Pieces of a unit; a character that is no piece stands alone."""
        n = len(unit)
        starting: list[list[str]] = [[] for _ in range(n)]
        for end, piece in self.finder.iter(unit):
            starting[end + 1 - len(piece)].append(piece)
        failed = bytearray(n + 1)
        taken: list[str] = []
        at, choice = 0, len(starting[0]) - 1
        choices: list[int] = []
        while at < n:
            options = starting[at]
            if not options:
                taken.append(unit[at])
                choices.append(-1)
                at += 1
            else:
                left = taken[-1] if taken else ""
                while choice >= 0:
                    piece = options[choice]
                    if not failed[at + len(piece)] and (left not in self.id or self.fits(left, piece)):
                        break
                    choice -= 1
                if choice < 0:
                    failed[at] = 1
                    at -= len(taken.pop())
                    choice = choices.pop() - 1
                    continue
                taken.append(piece)
                choices.append(choice)
                at += len(piece)
            choice = len(starting[at]) - 1 if at < n else 0
        return taken

    def encode_unit(self, unit: str) -> list[int]:
        ids: list[int] = []
        for piece in self.split(unit):
            if piece in self.id:
                ids.append(self.id[piece])
            else:
                ids += [self.byte_ids[b] for b in piece.encode()]
        return ids

    def units(self, text: str) -> list[tuple[str, bytes, str]]:
        """For each unit of a text its ids as decimals and as 32-bit numbers, and what they decode to."""
        return list(map(self.known.__getitem__, UNIT.findall(SPACE + text.replace(" ", SPACE)))) if text else []

    def encode(self, text: str) -> list[int]:
        packed = b"".join([u[1] for u in self.units(text)])
        return list(struct.unpack(f"={len(packed) // 4}i", packed))

    def decode_ids(self, ids: list[int]) -> str:
        return b"".join([self.raw[i] for i in ids]).decode(errors="replace")

    def decode(self, ids: list[int]) -> str:
        """The text of the ids, without the space that encoding puts first."""
        return self.decode_ids(ids).removeprefix(" ")


#: Codecs of this worker process, by the hash of their table: what one task has learnt serves the next.
_codecs: dict[int, PieceCodec] = {}


def codec(pieces: dict[str, tuple[float, int]]) -> PieceCodec:
    key = hash(tuple(pieces.items()))
    if key not in _codecs:
        _codecs.clear()
        _codecs[key] = PieceCodec(pieces)
    return _codecs[key]


def encoded(docs: DataFrame, model: str) -> DataFrame:
    """``doc_id``, the piece ids of the whole text, their number, and the text that they decode to."""
    pieces = read_pieces(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = codec(pieces)
        for batch in batches:
            for i in range(batch.num_rows):  # one row at a time: texts may be long
                units = coder.units(batch.column("text")[i].as_py() or "")
                ids = pa.Array.from_buffers(pa.int32(), sum(len(u[1]) for u in units) // 4, [None, pa.py_buffer(b"".join([u[1] for u in units]))])
                text = "".join([u[2] for u in units]).removeprefix(" ")
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(i, 1), pa.ListArray.from_arrays(pa.array([0, len(ids)], pa.int32()), ids), pa.array([len(ids)], pa.int64()), pa.array([text])],
                    ["doc_id", "ids", "n_tokens", "decoded"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, ids array<int>, n_tokens bigint, decoded string")


def encoding_digests(docs: DataFrame, model: str) -> DataFrame:
    """``doc_id``, number of ids, and SHA-256 of the ids (decimals joined by commas) and of the decoded text."""
    pieces = read_pieces(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = codec(pieces)
        for batch in batches:
            counts, ids_sha, text_sha = [], [], []
            for text in batch.column("text"):
                units = coder.units(text.as_py() or "")
                counts.append(sum([len(u[1]) for u in units]) // 4)
                ids_sha.append(sha256(",".join([u[0] for u in units]).encode()).hexdigest())
                text_sha.append(sha256("".join([u[2] for u in units]).removeprefix(" ").encode()).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(ids_sha, pa.string()), pa.array(text_sha, pa.string())],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, n_tokens bigint, ids_sha256 string, decoded_sha256 string")


def default_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def piece_round_trip(spark: SparkSession, data_dir: str, model: str | None = None) -> DataFrame:
    """Encode every whole text and decode its ids. Null and empty texts have no ids; every row gets one row."""
    return encoding_digests(documents(spark, data_dir), model or default_model())
