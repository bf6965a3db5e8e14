"""Byte-level BPE encoding and decoding with a pretrained vocabulary, for texts of any length.

Each text is split into overlapping chunks, which are pre-tokenised and encoded in parallel. The leading overlap
normally lets a chunk's pre-token boundaries align with those of the full text before its core (non-overlap) range
starts. Two chunks are merged only at a shared boundary. If there is none, as inside a very long pre-token, the text is
encoded sequentially from the last confirmed boundary until it aligns with a later chunk. The resulting token ids are
identical to those of the unchunked text.
"""

import base64
import hashlib
from array import array
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cache, lru_cache, partial
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripwright.llm import ragged
from tripwright.llm.tasks import (
    map_batches,
    prepare_workers,
    slice_by_size,
    slice_texts,
    sanitise_text,
)

# Pre-tokenisation pattern for the 50k byte-level vocabularies: contractions, letters, digits, symbols and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_REMEMBERED_PIECES = 100_000
_REMEMBERED_LENGTH = 40
_IDS_PER_BATCH = 1 << 18
_CHUNK_SCHEMA = "doc_id long, digest binary, number long, text string"
_ENCODED_CHUNK_SCHEMA = "doc_id long, digest binary, number long, copies long, head string, begins long, ends long, ids array<int>"


@dataclass(frozen=True)
class Vocabulary:
    """A BPE vocabulary: token bytes indexed by rank, and the pre-tokenisation pattern.

    The pattern must match every character and must not use capturing groups or lookbehind.
    """

    tokens: tuple[bytes, ...]
    pattern: str

    @classmethod
    def from_file(cls, ranks_file: str, pattern: str = SPLIT_PATTERN) -> "Vocabulary":
        """Load a vocabulary from a local file with a Base64-encoded token and its rank on each line."""
        lines = map(bytes.split, Path(ranks_file).read_bytes().splitlines())
        tokens_by_rank = {
            int(rank): base64.b64decode(token) for token, rank in filter(None, lines)
        }
        return cls(
            tuple(
                tokens_by_rank.get(rank, b"") for rank in range(max(tokens_by_rank) + 1)
            ),
            pattern,
        )


def encode_documents(
    documents: DataFrame,
    vocabulary: Vocabulary,
    chunk_size: int = 16_384,
    overlap: int = 128,
) -> DataFrame:
    """Tokenise each row's ``text`` and return its ``doc_id`` and token ``ids``, without special tokens.

    Chunks have ``chunk_size`` characters plus ``overlap`` on each side; neither affects the result. Single-chunk texts
    need no merging and are not shuffled. Null and empty texts produce no tokens. Rows with a null or duplicate
    ``doc_id`` are encoded normally, and other columns are ignored.
    """
    if chunk_size < 1 or overlap < 8:
        raise ValueError(
            "a chunk has at least one character and an overlap of at least eight"
        )
    encoder = _ChunkedEncoder(vocabulary, chunk_size, overlap)
    texts_df = documents.select(F.col("doc_id").cast("long"), "text")
    is_long = F.coalesce(F.octet_length("text"), F.lit(0)) > chunk_size
    short_df, long_df = (
        texts_df.filter(cond).withColumn("text", sanitise_text())
        for cond in (~is_long, is_long)
    )
    chunks_df = (
        map_batches(long_df, encoder.cut, _CHUNK_SCHEMA)
        .groupBy("doc_id", "digest", "number", "text")
        .count()
    )
    encoded_df = map_batches(chunks_df, encoder.encode_chunks, _ENCODED_CHUNK_SCHEMA)
    schema = "doc_id long, ids array<int>"
    merged_df = encoded_df.groupBy("doc_id", "digest").applyInArrow(
        lambda group: encoder.stitch(group), schema
    )
    return map_batches(short_df, encoder.encode_single_chunks, schema).union(merged_df)


def decode_documents(encoded_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add or replace a ``decoded`` column holding the concatenated bytes of the tokens in ``ids``.

    Cast it to a string to get the text. It is null if ``ids`` is null or contains a null or unknown id.
    """
    prepare_workers(encoded_df.sparkSession)

    def decode(ids: pa.Array) -> pa.Array:
        sizes = pc.list_value_length(ids).fill_null(0).to_numpy() + 1
        decode_slice = partial(
            _decode,
            tokens=pa.array(
                [token or None for token in vocabulary.tokens], pa.binary()
            ),
        )
        return pa.concat_arrays(
            [decode_slice(ids[rows]) for rows in slice_by_size(sizes, _IDS_PER_BATCH)]
        )

    return encoded_df.withColumn("decoded", F.arrow_udf(decode, "binary")("ids"))


def pack_token_ids(ids: Column) -> Column:
    """Pack token id arrays as little-endian uint32, the format trainers use for memory-mapped token files."""

    def pack(id_lists: pa.Array) -> pa.Array:
        values = id_lists.flatten().to_numpy().astype("<u4")
        offsets = id_lists.offsets.to_numpy()
        buffers = [None, pa.py_buffer((offsets - offsets[0]) * 4), pa.py_buffer(values)]
        return pa.Array.from_buffers(pa.binary(), len(id_lists), buffers)

    return F.arrow_udf(pack, "binary")(ids)


def _decode(ids: pa.Array, tokens: pa.Array) -> pa.Array:
    flat_ids = ids.flatten()
    valid_ids = pc.if_else(
        pc.and_(pc.greater_equal(flat_ids, 0), pc.less(flat_ids, len(tokens))),
        flat_ids,
        None,
    )
    offsets = ragged.bounds_from_lengths(
        pc.list_value_length(ids).fill_null(0).to_numpy()
    )
    return pc.if_else(
        ids.is_valid(),
        pc.binary_join(ragged.to_arrow(tokens.take(valid_ids), offsets), b""),
        None,
    )


class _PreTokenEncoder(dict):
    """A bounded cache mapping pre-tokens to packed token ids, encoding them on a cache miss."""

    def __init__(self, vocabulary: Vocabulary):
        super().__init__()
        ranks = {token: rank for rank, token in enumerate(vocabulary.tokens) if token}
        self.splitter = regex.compile(vocabulary.pattern)
        self._merger = tiktoken.Encoding(
            "piece", pat_str="(?s).+", mergeable_ranks=ranks, special_tokens={}
        )

    def __missing__(self, pretoken: str) -> bytes:
        ids = array("i", self._merger.encode_ordinary(pretoken)).tobytes()
        if len(self) >= _REMEMBERED_PIECES:
            self.clear()
        if len(pretoken) <= _REMEMBERED_LENGTH:
            self[pretoken] = ids
        return ids

    def encode(self, pretokens: Iterable[str]) -> bytes:
        """Encode consecutive pre-tokens as packed token ids."""
        return b"".join(map(self.__getitem__, pretokens))


_get_encoder = lru_cache(maxsize=1)(_PreTokenEncoder)


def _unpack_token_ids(packed: list[bytes]) -> pa.Array:
    offsets = ragged.bounds_from_lengths(np.array([len(ids) // 4 for ids in packed]))
    return ragged.to_arrow(np.frombuffer(b"".join(packed), np.int32), offsets)


@dataclass(frozen=True)
class _ChunkedEncoder:
    """The split, encode and merge steps, which must all use the same chunk boundaries."""

    vocabulary: Vocabulary
    size: int
    overlap: int

    def cut(self, batch: pa.RecordBatch) -> Iterator[dict]:
        """Split each text into overlapping chunks. A digest distinguishes different texts with the same ``doc_id``."""
        for row_index, value in enumerate(batch["text"]):
            text = value.as_py()
            starts = range(0, len(text), self.size)
            yield {
                "doc_id": pa.repeat(batch["doc_id"][row_index], len(starts)),
                "digest": [hashlib.blake2b(value.as_buffer(), digest_size=16).digest()]
                * len(starts),
                "number": np.arange(len(starts)),
                "text": [
                    text[
                        max(start - self.overlap, 0) : start + self.size + self.overlap
                    ]
                    for start in starts
                ],
            }

    def encode_single_chunks(self, batch: pa.RecordBatch) -> Iterator[dict]:
        """Encode texts that fit in a single chunk."""
        encoder = _get_encoder(self.vocabulary)
        for rows in slice_texts(batch["text"]):
            packed = [
                encoder.encode(encoder.splitter.findall(text))
                for text in batch["text"][rows].to_pylist()
            ]
            yield {"doc_id": batch["doc_id"][rows], "ids": _unpack_token_ids(packed)}

    def encode_chunks(self, batch: pa.RecordBatch) -> Iterator[dict]:
        """Encode the pre-tokens that start in each chunk's core range."""
        encoder = _get_encoder(self.vocabulary)
        for rows in slice_texts(batch["text"]):
            chunks = zip(
                batch["number"][rows].to_pylist(), batch["text"][rows].to_pylist()
            )
            prefixes, starts, ends, packed = zip(
                *(self._encode_chunk(encoder, *chunk) for chunk in chunks)
            )
            yield {
                **{name: batch[name][rows] for name in ("doc_id", "digest", "number")},
                "copies": batch["count"][rows],
                "head": pa.array(prefixes),
                "begins": pa.array(starts),
                "ends": pa.array(ends, pa.int64()),
                "ids": _unpack_token_ids(list(packed)),
            }

    def _encode_chunk(
        self, encoder: _PreTokenEncoder, index: int, text: str
    ) -> tuple[str, int, int | None, bytes]:
        """Encode one chunk and return its unencoded prefix, start and end offsets in the full text, and packed ids.

        The prefix precedes the first pre-token that starts in the core range. The end offset is ``None`` if it falls
        so far into the trailing overlap that the text after the chunk could change it.
        """
        core_start = min(index * self.size, self.overlap)
        offset = index * self.size - core_start
        core_end = min(core_start + self.size, len(text))
        pretokens = encoder.splitter.findall(text)
        bounds = [0, *accumulate(map(len, pretokens))]
        first = bisect_left(bounds, core_start)
        last = bisect_left(bounds, core_end)
        is_end_known = (
            len(text) < core_start + self.size + self.overlap
            or bounds[last] <= core_end + self.overlap // 2
        )
        end = offset + bounds[last] if is_end_known else None
        return (
            text[core_start : bounds[first]],
            offset + bounds[first],
            end,
            encoder.encode(pretokens[first:last]),
        )

    def stitch(self, chunks: pa.Table) -> pa.Table:
        """Merge one text's encoded chunks, emitting the full token ids once per matching input row."""
        chunks = chunks.sort_by("number")
        ids, offsets = ragged.from_arrow(chunks["ids"])
        ids_by_chunk, position, packed = np.split(ids, offsets[1:-1]), 0, []

        @cache
        def reconstruct_text() -> str:
            bodies = (
                b"".join(
                    map(self.vocabulary.tokens.__getitem__, chunk_ids.tolist())
                ).decode()
                for chunk_ids in ids_by_chunk
            )
            return "".join(
                (prefix + body)[: self.size]
                for prefix, body in zip(chunks["head"].to_pylist(), bodies)
            )

        def encode_until(position: int, target: int) -> int:
            encoder = _get_encoder(self.vocabulary)
            while position < target:
                match = encoder.splitter.match(reconstruct_text(), position)
                packed.append(encoder[match.group()])
                position = match.end()
            return position

        # The last chunk's end offset is always known, and no pre-token extends past it.
        for start, end, chunk_ids in zip(
            chunks["begins"].to_pylist(), chunks["ends"].to_pylist(), ids_by_chunk
        ):
            if position < start:
                position = encode_until(position, start)
            if position == start and end is not None:
                packed.append(chunk_ids.tobytes())
                position = end
        if position < end:
            encode_until(position, end)
        num_copies = chunks["copies"][0].as_py()
        merged_ids = _unpack_token_ids([b"".join(packed)] * num_copies)
        return pa.table(
            {"doc_id": pa.repeat(chunks["doc_id"][0], num_copies), "ids": merged_ids}
        )
