"""Byte-level BPE encoding by a transducer, and streaming decoding.

The merge ranks are compiled, state by state as texts need them, into a
deterministic finite-state transducer over bytes. A state holds the bytes with
which a longer token may have begun, and the last token before each place where
it may; no token is longer than the longest in the vocabulary, so the states are
finitely many. For each byte the transducer returns the token with which the
encoding of everything up to there ends. Read from the end, these give the tokens.
"""

from __future__ import annotations

import base64
import codecs
import os
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wellcast.llm.common import read
from wellcast.llm.pieces import PieceCache, Remembered

# The split pattern that belongs to the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
MAX_STATES = 300_000
MAX_PAIRS = 300_000
DECODE_STEP = 1 << 16
BATCH = 500


def read_ranks(spark: SparkSession, path: str) -> dict[bytes, int]:
    """Ranks by token from a file of base64 tokens and numbers, read by Spark."""
    ranks = {}
    for row in spark.read.text(path if "://" in path else f"file://{path}").collect():
        token, _, rank = row["value"].partition(" ")
        if rank:
            ranks[base64.b64decode(token)] = int(rank)
    return ranks


class MergeTransducer:
    """Encodes single matches of the split pattern."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.token = {rank: token for token, rank in ranks.items()}
        # By bytes: twice the rank, plus one if a longer token begins so; -1 for a mere beginning.
        beginnings = {token[:i] for token in ranks for i in range(1, len(token))}
        self.known = dict.fromkeys(beginnings, -1) | {token: rank << 1 | (token in beginnings) for token, rank in ranks.items()}
        self.pairs: dict[int, bool] = {}
        self.edges: dict[int, tuple[list[int], list[int]] | None] = {}
        self.reset()

    def reset(self) -> None:
        # A state is (open bytes, *heads). For each place in them where a longer token may have begun, a head
        # packs the place and, plus one, the last token before it, as hundreds of thousands of states are kept.
        self.states: list[tuple] = [(b"", 0)]
        self.number = {self.states[0]: 0}
        # By 256 times the state plus the byte: 256 times the next state, and in the lower 32 bits the token that ends with the byte.
        self.moves: dict[int, int] = {}

    def merge(self, piece: bytes, down_to: int = 1) -> list[int]:
        """BPE by its definition, until so many parts are left: merge the neighbours of lowest rank, leftmost first."""
        parts = [piece[i : i + 1] for i in range(len(piece))]
        while len(parts) > down_to:
            rank, i = min((self.ranks.get(a + b, 1 << 60), i) for i, (a, b) in enumerate(zip(parts, parts[1:], strict=False)))
            if rank == 1 << 60:
                break
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return [self.ranks[p] for p in parts]

    def edge_parts(self, token: int) -> tuple[list[int], list[int]] | None:
        """The parts at a token's left and at its right edge while it is merged; none if BPE never makes it."""
        if token not in self.edges:
            halves = self.merge(self.token[token], 2)
            if len(halves) == 1:
                self.edges[token] = [token], [token]
            elif len(halves) == 2:
                self.edges[token] = [*self.edge_parts(halves[0])[0], token], [*self.edge_parts(halves[1])[1], token]
            else:
                self.edges[token] = None
        return self.edges[token]

    def follows(self, left: int, right: int) -> bool:
        """Whether BPE leaves these two tokens as they are when they stand side by side."""
        pair = left << 32 | right
        found = self.pairs.get(pair)
        if found is None:
            found = self.pairs[pair] = self._stay_apart(left, right)
        return found

    def _stay_apart(self, left: int, right: int) -> bool:
        after = self.edge_parts(right)
        if left < 0 or after is None:
            return after is not None
        # Both sides grow in order of rank; they stay apart unless the parts that touch merge first.
        before, after = self.edge_parts(left)[1], after[0]
        i = j = 0
        while True:
            grown_left = before[i + 1] if i + 1 < len(before) else 1 << 60
            grown_right = after[j + 1] if j + 1 < len(after) else 1 << 60
            across = self.ranks.get(self.token[before[i]] + self.token[after[j]])
            if across is not None and across < grown_left and across <= grown_right:
                return False
            if grown_left == grown_right == 1 << 60:
                return True
            if grown_left <= grown_right:
                i += 1
            else:
                j += 1

    def compile(self, state: int, byte: int) -> int:
        """The next state and the token that ends with the byte, packed as in ``moves``, where it is remembered."""
        open_bytes, *heads = self.states[state >> 8]
        text = open_bytes + bytes((byte,))
        # Exactly one token that ends here fits the encoding of what precedes it.
        last, going_on = -1, []
        for head in heads:
            known = self.known.get(text[head >> 32 :])
            if known is None:
                continue
            if known & 1:
                going_on.append(head)
            if last < 0 <= known and self.follows((head & 0xFFFFFFFF) - 1, known >> 1):
                last = known >> 1
        if last < 0:
            raise ValueError(f"no token for the byte {byte}")
        going_on.append(len(text) << 32 | last + 1)
        cut = going_on[0] >> 32
        key = (text[cut:], *[head - (cut << 32) for head in going_on])
        number = self.number.get(key)
        if number is None:
            number = self.number[key] = len(self.states)
            self.states.append(key)
        self.moves[state | byte] = move = number << 40 | last
        return move

    def encode(self, piece: bytes) -> list[int]:
        whole = self.ranks.get(piece)
        if whole is not None:
            return [whole]
        if len(self.states) > MAX_STATES:
            self.reset()
        if len(self.pairs) > MAX_PAIRS:
            self.pairs.clear()
        moves, state, last = self.moves, 0, []
        for byte in piece:
            move = moves.get(state | byte) or self.compile(state, byte)
            state = move >> 32
            last.append(move)
        # The last token of the whole is certain, and so is that of what precedes it.
        out, at = [], len(piece)
        while at:
            token = last[at - 1] & 0xFFFFFFFF
            out.append(token)
            at -= len(self.token[token])
        return out[::-1]


class Encoder:
    """Whole texts: split by the pattern, then each match by the transducer."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = PATTERN):
        self.transducer = MergeTransducer(ranks)
        self.split = regex.compile(pattern).findall
        self.matches = Remembered(self._encode_match)
        self.cache = PieceCache(self._encode)

    def _encode_match(self, match: str) -> bytes:
        return array("I", self.transducer.encode(match.encode("utf-8", "replace"))).tobytes()

    def _encode(self, text: str) -> bytes:
        word = text.removeprefix(" ")
        # Most pieces are plain words. Which characters below this one are letters is the same in every version of Unicode.
        if word.isalpha() and max(word) < "\u0250":
            return self._encode_match(text)
        matches = self.split(text)
        if len(matches) == 1:
            return self._encode_match(text)
        # A word recurs with different punctuation. With its blank it is a piece of its own, and remembered as such.
        return b"".join([self.cache[match[1:]] if match[0] == " " and match[1:].strip() else self.matches[match] for match in matches])

    def ids(self, text: str | None) -> bytes:
        return self.cache.text(text)


_encoders: dict[str, Encoder] = {}


def encode(documents: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """(doc_id, ids) of every whole text; null and empty texts have no ids."""
    shared = documents.sparkSession.sparkContext.broadcast(ranks)
    name = f"{len(ranks)}-{hash(frozenset(ranks.items()))}"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if name not in _encoders:
            _encoders[name] = Encoder(shared.value)
        encoder = _encoders[name]
        for batch in batches:
            for at in range(0, len(batch), BATCH):
                rows = batch.slice(at, BATCH)
                ids = [encoder.ids(t.as_py()) for t in rows["text"]]
                offsets = np.cumsum([0, *map(len, ids)], dtype=np.int64) // 4
                flat = pa.array(np.frombuffer(b"".join(ids), np.int32))
                yield pa.RecordBatch.from_arrays([rows["doc_id"], pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), flat)], ["doc_id", "ids"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, ids array<int>")


def decode_stream(steps: Iterator[bytes]) -> Iterator[str]:
    """Text of consecutive runs of bytes; a character may be cut between two runs."""
    machine = codecs.getincrementaldecoder("utf-8")("replace")
    for step in steps:
        yield machine.decode(step)
    yield machine.decode(b"", True)


def joined(tokens: pa.BinaryArray) -> bytes:
    """The bytes of all tokens, which Arrow keeps side by side."""
    _, offsets, data = tokens.buffers()
    return data.slice(0, int(np.frombuffer(offsets, np.int32)[len(tokens)])).to_pybytes()


def decode(encoded: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """``encoded`` (doc_id, ids) with the decoded ``text`` added."""
    shared = encoded.sparkSession.sparkContext.broadcast(ranks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table: list[bytes] = [b""] * (max(shared.value.values(), default=0) + 1)
        for token, rank in shared.value.items():
            table[rank] = token
        tokens = pa.array(table, pa.binary())
        for batch in batches:
            for at in range(0, len(batch), BATCH):
                rows, texts = batch.slice(at, BATCH), []
                for ids in rows["ids"]:
                    numbers = np.asarray(ids.values) if ids.is_valid else np.zeros(0, np.int32)
                    steps = (joined(tokens.take(pa.array(numbers[i : i + DECODE_STEP]))) for i in range(0, len(numbers), DECODE_STEP))
                    texts.append("".join(decode_stream(steps)))
                yield pa.RecordBatch.from_arrays([rows["doc_id"], rows["ids"], pa.array(texts, pa.string())], ["doc_id", "ids", "text"])

    kind = encoded.schema["doc_id"].dataType.simpleString()
    return encoded.select("doc_id", "ids").mapInArrow(run, f"doc_id {kind}, ids array<int>, text string")


def round_trip(documents: DataFrame, rank_file: str) -> DataFrame:
    """Encode, decode and digest every whole text.

    One row per document: its id, the number of tokens, the SHA-256 of the
    ids in decimal joined by blanks, and that of the decoded bytes.
    """
    ranks = read_ranks(documents.sparkSession, rank_file)
    decoded = decode(encode(documents, ranks), ranks)
    return decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def round_trip_documents(spark: SparkSession, source_dir: str, rank_file: str | None = None) -> DataFrame:
    """:func:`round_trip` of the ``documents`` table; the rank file defaults to that in ``TOKENIZER_DIR``."""
    return round_trip(read(spark, source_dir, "documents"), rank_file or default_rank_file())


def encode_and_decode(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """(doc_id, ids, text) of ``docs``: the token ids and the text that they decode to."""
    ranks = read_ranks(spark, default_rank_file())
    return decode(encode(docs, ranks), ranks)


def default_rank_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
