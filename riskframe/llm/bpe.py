"""Byte-level BPE over whole texts as a tree reduction: encode halves, then join neighbours.

A text's encoding can be joined from the encodings of its halves, because the split pattern always starts a new
piece where white space follows another character, whatever stands before or after. Around each seam the
window grows to the nearest such place on either side; only the window is encoded again, and the tokens outside
it can't change.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Iterator

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession

#: The split pattern that the rank files are made for.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Well below the length of usual documents, so that these are split too.
LEAF_CHARS = 256
WINDOW_CHARS = 64


def load_ranks(path: str) -> dict[bytes, int]:
    """Token bytes to rank, from a file of base64 tokens and ranks."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class TreeCodec:
    """Encodes and decodes texts of any length; ``leaf`` is the longest text that is encoded in one go."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = PATTERN, leaf: int = LEAF_CHARS):
        self.encoding = tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
        self.size = {rank: len(token) for token, rank in ranks.items()}
        self.leaf = leaf

    def encode(self, text: str) -> list[int]:
        if len(text) <= self.leaf:
            return self.encoding.encode_ordinary(text)
        half = len(text) // 2
        return self.join(text[:half], self.encode(text[:half]), text[half:], self.encode(text[half:]))

    def join(self, left: str, left_ids: list[int], right: str, right_ids: list[int]) -> list[int]:
        """The encoding of ``left + right`` from the encodings of both."""
        a, b = _last_break(left), _first_break(right)
        window = self.encoding.encode_ordinary(left[a:] + right[:b])
        keep = len(left_ids) - self._tokens(reversed(left_ids), len(left[a:].encode()))
        skip = self._tokens(iter(right_ids), len(right[:b].encode()))
        return left_ids[:keep] + window + right_ids[skip:]

    def _tokens(self, ids: Iterator[int], n_bytes: int) -> int:
        count = 0
        while n_bytes > 0:
            n_bytes -= self.size[next(ids)]
            count += 1
        return count

    def decode(self, ids: list[int]) -> bytes:
        """Bytes of the ids, concatenated up the tree."""
        if len(ids) <= self.leaf:
            return self.encoding.decode_bytes(ids)
        half = len(ids) // 2
        return self.decode(ids[:half]) + self.decode(ids[half:])


def _space(char: str) -> bool:
    """White space as the split pattern has it: Python counts four control characters besides."""
    return char.isspace() and char not in "\x1c\x1d\x1e\x1f"


def _breaks(text: str, start: int, stop: int) -> Iterator[int]:
    return (i for i in range(max(start, 1), stop) if _space(text[i]) and not _space(text[i - 1]))


def _last_break(text: str) -> int:
    """Start of the last white space that follows another character, searched in growing windows; else 0."""
    width = WINDOW_CHARS
    while True:
        start = max(len(text) - width, 0)
        found = max(_breaks(text, start, len(text)), default=0)
        if found or not start:
            return found
        width *= 2


def _first_break(text: str) -> int:
    """Start of the first white space that follows another character; else the length."""
    return next(_breaks(text, 1, len(text)), len(text))


def encode_texts(docs: DataFrame, ranks_path: str, text: str = "text", key: str = "doc_id",
                 with_ids: bool = False) -> DataFrame:
    """Encode each whole text, decode the ids again, and return one row per document.

    Columns: the key, ``n_tokens``, ``ids_sha256`` (of the decimal ids joined by a space), ``decoded_sha256`` (of
    the decoded bytes) and, if asked for, the ``ids``. A null text counts as empty and has no tokens. The rank
    file is read once on the driver and has a fixed size.
    """
    spark: SparkSession = docs.sparkSession
    ranks = spark.sparkContext.broadcast(load_ranks(ranks_path))
    kind = docs.schema[key].dataType.simpleString()
    schema = f"`{key}` {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string" + ", ids array<int>" * with_ids

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = TreeCodec(ranks.value)
        names = {rank: str(rank) for rank in codec.size}
        for batch in batches:
            out: list[tuple] = []
            for value in batch.column(1):
                ids = codec.encode(value.as_py() or "")
                shown = " ".join(map(names.__getitem__, ids)).encode()
                digests = [hashlib.sha256(x).hexdigest() for x in (shown, codec.decode(ids))]
                out.append((len(ids), *digests, *([pa.array(ids, pa.int32())] if with_ids else [])))
            columns = list(zip(*out)) or [()] * (3 + with_ids)
            made = [pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.string()), pa.array(columns[2], pa.string())]
            if with_ids:
                ends = [0]
                for n in columns[0]:
                    ends.append(ends[-1] + n)
                flat = pa.concat_arrays(columns[3]) if columns[3] else pa.array([], pa.int32())
                made.append(pa.ListArray.from_arrays(pa.array(ends, pa.int32()), flat))
            yield pa.RecordBatch.from_arrays([batch.column(0), *made], names=[key, "n_tokens", "ids_sha256",
                                                                              "decoded_sha256", "ids"][: 4 + with_ids])
    return docs.select(key, text).mapInArrow(encoded, schema)


def default_ranks_path() -> str:
    """The 50k byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
