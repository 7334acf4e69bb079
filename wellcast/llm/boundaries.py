"""Byte-level BPE by forced boundaries.

A token can't span two neighbouring bytes that stand side by side in no token
of the vocabulary, so every text may be cut there before any merge is tried.
Texts fall into short fragments this way, mostly words, which are encoded
independently and put together again. Each batch encodes a fragment once,
however often it occurs, and merges the pairs of all fragments together.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from wellcast.llm.common import read

# Text bytes encoded at a time, but whole texts at least.
SLICE_BYTES = 1 << 22
# Fragments up to this size are merged together; the tokenizer library takes longer ones.
WIDTHS = (4, 8, 16, 32)
NO_MERGE = np.iinfo(np.int32).max

# One optional blank and characters of one class: the split pattern never divides these.
_PLAIN = re.compile(" ?(?:[A-Za-zÀ-ÖØ-öø-ÿ]+|[0-9]+|[!-/:-@[-`{-~]+)")
_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_LETTER = np.array([chr(b).isalpha() and b < 128 for b in range(256)])

_encoders: dict[tuple[int, bool], Encoder] = {}


def byte_alphabet() -> dict[str, int]:
    """The character that stands for each byte in a byte-level vocabulary."""
    shown = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """start, start + 1, ... for every pair of start and length, one after another."""
    ends = np.cumsum(lengths)
    return np.repeat(starts - (ends - lengths), lengths) + np.arange(ends[-1] if len(ends) else 0)


class Encoder:
    """A byte-level BPE tokenizer file, applied to many texts at once.

    With ``plain_text`` the names of special tokens in a text are ordinary text.
    """

    def __init__(self, tokenizer: str, plain_text: bool = False):
        spec = json.loads(tokenizer)
        split = spec["pre_tokenizer"] or {}
        if spec["model"]["type"] != "BPE" or spec["normalizer"] or split.get("type") != "ByteLevel" or split.get("add_prefix_space") or not split.get("use_regex", True):
            raise ValueError("expected a byte-level BPE tokenizer with the usual split pattern and no normalizer")
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.library = Tokenizer.from_str(tokenizer)
        self.library.no_truncation()
        self.library.no_padding()
        self.library.encode_special_tokens = plain_text
        # Only an added token of one character class can hide in a plain fragment.
        self.added = [t["content"] for t in spec["added_tokens"] if _PLAIN.fullmatch(t["content"])]

        alphabet, vocabulary = byte_alphabet(), spec["model"]["vocab"]
        tokens = {i: bytes(alphabet[c] for c in token) for token, i in vocabulary.items() if all(c in alphabet for c in token)}
        tokens |= {t["id"]: t["content"].encode() for t in spec["added_tokens"]}
        table = [tokens.get(i, b"") for i in range(max(tokens) + 1)]
        self.token_bytes = np.frombuffer(b"".join(table), np.uint8)
        self.token_length = np.array([len(t) for t in table])
        self.token_start = np.cumsum(self.token_length) - self.token_length
        self.together = np.zeros(1 << 16, bool)
        for token in table:
            for a, b in zip(token, token[1:], strict=False):
                self.together[a << 8 | b] = True

        self.byte_id = np.zeros(256, np.int64)
        for character, byte in alphabet.items():
            self.byte_id[byte] = vocabulary[character]
        merges = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        pairs = np.array([vocabulary[a] << 32 | vocabulary[b] for a, b in merges])
        self.merged = np.array([vocabulary[a + b] for a, b in merges])
        order = np.argsort(pairs)
        self.pairs, self.ranks = pairs[order], order.astype(np.int32)

    def cuts(self, data: np.ndarray) -> np.ndarray:
        """Whether the text may be cut before each position of UTF-8 ``data``, and behind it.

        The split pattern looks one character ahead after white space, and
        takes an apostrophe after a mark as part of a run, so there is no cut
        after white space and none between such a mark and an apostrophe.
        """
        left, right = data[:-1], data[1:]
        cut = np.zeros(len(data) + 1, bool)
        cut[1:-1] = ~self.together[left.astype(np.uint16) << 8 | right]
        cut[1:-1] &= ~_SPACE[left] & (right & 0xC0 != 0x80) & ((right != ord("'")) | _LETTER[left])
        # White space outside ASCII starts with these bytes.
        cut[2:] &= data[:-1] != 0xC2
        cut[3:] &= (data[:-2] < 0xE1) | (data[:-2] > 0xE3)
        return cut

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of the merge of each pair of ids; a negative id merges with nothing."""
        wanted = left << 32 | right
        place = np.minimum(np.searchsorted(self.pairs, wanted), len(self.pairs) - 1)
        return np.where((self.pairs[place] == wanted) & (left >= 0) & (right >= 0), self.ranks[place], NO_MERGE)

    def merge(self, ids: np.ndarray) -> np.ndarray:
        """Merge the best pair of every row, leftmost first, until none is left.

        Rows are byte ids with -1 after their end.
        """
        out = np.full_like(ids, -1)
        rows, columns = np.arange(len(ids)), np.arange(ids.shape[1])
        rank = self.rank(ids[:, :-1], ids[:, 1:])
        while len(rows):
            best = rank.argmin(axis=1)
            lowest = rank[np.arange(len(rows)), best]
            open_ = lowest != NO_MERGE
            out[rows[~open_]] = ids[~open_]
            rows, ids, rank, best, lowest = rows[open_], ids[open_], rank[open_], best[open_], lowest[open_]
            line = np.arange(len(rows))
            ids[line, best] = self.merged[lowest]
            # Everything behind the merged pair moves one place to the left.
            source = np.minimum(columns + (columns > best[:, None]), len(columns) - 1)
            ids, rank = np.take_along_axis(ids, source, 1), np.take_along_axis(rank, np.minimum(source[:, :-1], len(columns) - 2), 1)
            ids[:, -1], rank[:, -1] = -1, NO_MERGE
            after = np.minimum(best + 1, len(columns) - 1)
            inner = best < len(columns) - 1
            rank[line[inner], best[inner]] = self.rank(ids[line, best], ids[line, after])[inner]
            before = best > 0
            rank[line[before], best[before] - 1] = self.rank(ids[line[before], best[before] - 1], ids[line[before], best[before]])
        return out

    def fragments(self, distinct: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """(ids one after another, number of ids of each) for distinct fragments."""
        texts = distinct.cast(pa.string()).to_pylist()
        offsets = np.frombuffer(distinct.buffers()[1], np.int32)[distinct.offset : distinct.offset + len(distinct) + 1].astype(np.int64)
        data, sizes = np.frombuffer(distinct.buffers()[2] or b"", np.uint8), np.diff(offsets)
        plain = np.array([_PLAIN.fullmatch(t) is not None for t in texts], bool) & (sizes <= WIDTHS[-1])
        for token in self.added:
            plain &= [token not in t for t in texts]
        counts, found, low = np.zeros(len(texts), np.int64), [], 0
        for width in WIDTHS:
            group = np.flatnonzero(plain & (sizes > low) & (sizes <= width))
            low, columns = width, np.arange(width)
            at = np.minimum(offsets[group, None] + columns, len(data) - 1)
            ids = self.merge(np.where(columns < sizes[group, None], self.byte_id[data[at]], -1)) if len(group) else np.zeros((0, width), np.int64)
            counts[group] = (ids >= 0).sum(axis=1)
            found.append((group, ids[ids >= 0]))
        rest = np.flatnonzero(~plain)
        coded = [e.ids for e in self.library.encode_batch([texts[i] for i in rest], add_special_tokens=False)]
        counts[rest] = [len(ids) for ids in coded]
        found.append((rest, np.fromiter((i for ids in coded for i in ids), np.int64)))
        flat, starts = np.zeros(counts.sum(), np.uint32), np.cumsum(counts) - counts
        for group, ids in found:
            flat[ranges(starts[group], counts[group])] = ids
        return flat, counts

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """(ids one after another, number of ids of each text); null texts have none."""
        texts = texts.fill_null("").cast(pa.string())
        ends = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
        if ends[0] == ends[-1]:
            return np.zeros(0, np.uint32), np.zeros(len(texts), np.int64)
        data = np.frombuffer(texts.buffers()[2], np.uint8)[ends[0] : ends[-1]]
        ends -= ends[0]
        bound = self.cuts(data)
        bound[ends] = True
        bounds = np.flatnonzero(bound)
        pieces = pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(data)])
        coded = pieces.dictionary_encode()
        flat, counts = self.fragments(coded.dictionary)
        which = coded.indices.to_numpy()
        starts, sizes = (np.cumsum(counts) - counts)[which], counts[which]
        before = np.concatenate([[0], np.cumsum(sizes)])
        return flat[ranges(starts, sizes)], np.diff(before[np.searchsorted(bounds, ends)])

    def decode(self, ids: np.ndarray) -> bytes:
        """Bytes of a sequence of ids."""
        return self.token_bytes[ranges(self.token_start[ids], self.token_length[ids])].tobytes()


def shared_encoder(tokenizer: str, plain_text: bool = False) -> Encoder:
    """One encoder for each tokenizer and worker process."""
    name = zlib.crc32(tokenizer.encode()), plain_text
    if name not in _encoders:
        _encoders[name] = Encoder(tokenizer, plain_text)
    return _encoders[name]


def slices(batch: pa.RecordBatch, column: str, most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Parts of a batch with about ``most`` bytes in ``column``, one row at least."""
    sizes = np.array([0 if n is None else n for n in pc.binary_length(batch[column]).to_pylist()], np.int64)
    part = np.cumsum(sizes) // most
    first = np.flatnonzero(np.diff(part, prepend=-1))
    for a, b in zip(first, [*first[1:], len(batch)], strict=True):
        yield batch.slice(a, b - a)


def encode(documents: DataFrame, tokenizer: str) -> DataFrame:
    """(doc_id, ids) of every whole text, in the order of the rows.

    ``tokenizer`` is the text of a tokenizer file; ids are little-endian
    unsigned 32-bit integers in a binary column. Null and empty texts have no
    ids, and repeated rows stay. Names of added tokens in a text become those
    tokens, as the library does by default.
    """
    shared = documents.sparkSession.sparkContext.broadcast(tokenizer)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_encoder(shared.value)
        for batch in batches:
            for part in slices(batch, "text"):
                ids, counts = encoder.encode(part["text"])
                ends = np.concatenate([[0], np.cumsum(counts)]) * 4
                column = pa.Array.from_buffers(pa.binary(), len(part), [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(ids.tobytes())])
                yield pa.RecordBatch.from_arrays([part["doc_id"], column], ["doc_id", "ids"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", F.col("text").cast("string")).mapInArrow(run, f"doc_id {kind}, ids binary")


def decode(encoded: DataFrame, tokenizer: str) -> DataFrame:
    """``encoded`` with the decoded ``text`` in place of its ``ids``.

    Special tokens appear by name. Bytes that are no valid UTF-8, which only
    ids from elsewhere can give, become replacement characters.
    """
    shared = encoded.sparkSession.sparkContext.broadcast(tokenizer)
    others = [c for c in encoded.columns if c not in ("ids", "text")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_encoder(shared.value)
        for batch in batches:
            for part in slices(batch, "ids"):
                texts = [encoder.decode(np.frombuffer(ids.as_py() or b"", np.uint32)).decode(errors="replace") for ids in part["ids"]]
                yield pa.RecordBatch.from_arrays([*(part[c] for c in others), pa.array(texts, pa.string())], [*others, "text"])

    schema = encoded.select(*others).schema.add("text", "string")
    return encoded.select(*others, "ids").mapInArrow(run, schema)


def round_trip_documents(spark: SparkSession, source_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Encode and decode all documents; digests of the ids and of the decoded texts.

    The tokenizer file defaults to that in ``TOKENIZER_DIR``.
    """
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(tokenizer_file, encoding="utf-8") as file:
        tokenizer = file.read()
    encoded = encode(read(spark, source_dir, "documents"), tokenizer)
    digests = encoded.select("doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"), "ids")
    return decode(digests, tokenizer).select("doc_id", "n_tokens", "ids_sha256", F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"))
