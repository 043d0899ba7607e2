"""SentencePiece encoding, using a lookup table of distinct chunks, and decoding.

SentencePiece replaces spaces with word boundary markers. If no piece has a marker after another
character, a text can be split into chunks (leading markers plus a word) whose token ids do not
depend on context. Each distinct chunk is therefore tokenized once, and its ids are joined back by
position.

The join does not shuffle the texts. Chunks that occur in multiple blocks are broadcast in a
size-limited lookup table. Any other chunk is tokenized once per block that contains it.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType
from sentencepiece import SentencePieceProcessor

from daybeam.llm.blocks import (
    iter_blocks,
    sizes_to_offsets,
    broadcast_model,
    with_batch_metrics,
)
from daybeam.llm.columns import named, sanitize_text
from daybeam.llm.groups import top_k_rows
from daybeam.schemas import INT, STRING, build_schema
from daybeam.session import materialized

WORD_BOUNDARY_MARKER = "▁"

_IDS_SCHEMA = build_schema(ids=ArrayType(INT))
_DECODED_SCHEMA = build_schema(decoded=STRING)
_BLOCK_BYTES = 2**22
_MAX_SHARED_CHUNK_BYTES = 32

# Protobuf fields appended to a serialized model override existing ones. These disable normalization:
# normalizer_spec {precompiled_charsmap: "", add_dummy_prefix: no, remove_extra_whitespaces: no}.
_IDENTITY_NORMALIZER_PROTO = b"\x1a\x06\x12\x00\x18\x00\x20\x00"


@dataclass(frozen=True)
class PieceModel:
    """A SentencePiece model whose pieces never cross a word boundary."""

    processor: SentencePieceProcessor
    segmenter: SentencePieceProcessor
    """The same model with normalization disabled, for text that is already normalized."""

    @classmethod
    def load(cls, path: Path | str) -> "PieceModel":
        """Load a `.model` file. Raise `ValueError` if chunks cannot be tokenized independently."""
        model_proto = Path(path).read_bytes()
        processor = SentencePieceProcessor(model_proto=model_proto)
        for piece in processor.id_to_piece(list(range(processor.vocab_size()))):
            if WORD_BOUNDARY_MARKER in piece.lstrip(WORD_BOUNDARY_MARKER):
                raise ValueError(
                    f"the piece {piece!r} of {path} crosses a white space marker"
                )
        return cls(
            processor,
            SentencePieceProcessor(
                model_proto=model_proto + _IDENTITY_NORMALIZER_PROTO
            ),
        )

    def split(self, texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
        """Split texts into a flat array of chunks, and return it with each text's offset into it."""
        normalized = [
            self.processor.normalize(text).encode() for text in texts.to_pylist()
        ]
        content = b"".join(normalized)
        text_offsets = sizes_to_offsets(np.fromiter(map(len, normalized), np.int64))
        data, (byte0, byte1, byte2) = (
            np.frombuffer(content, np.uint8),
            WORD_BOUNDARY_MARKER.encode(),
        )
        marker_offsets = np.flatnonzero(
            (data[:-2] == byte0) & (data[1:-1] == byte1) & (data[2:] == byte2)
        )
        is_chunk_start = np.zeros(len(data) + 1, bool)
        is_chunk_start[marker_offsets] = True
        is_chunk_start[marker_offsets + len(WORD_BOUNDARY_MARKER.encode())] = False
        is_chunk_start[text_offsets] = True
        chunk_offsets = np.flatnonzero(is_chunk_start)
        buffers = pa.py_buffer(chunk_offsets), pa.py_buffer(content)
        chunks = pa.LargeStringArray.from_buffers(len(chunk_offsets) - 1, *buffers)
        return chunks.dictionary_encode(), np.searchsorted(chunk_offsets, text_offsets)

    def segment(self, chunks: pa.Array) -> pa.ListArray:
        """Return the token ids of each chunk."""
        id_arrays = [
            pa.array(
                self.segmenter.encode(block.to_pylist(), num_threads=1),
                pa.list_(pa.int32()),
            )
            for block in iter_blocks([chunks], 2**16)
        ]
        return pa.chunked_array(id_arrays, pa.list_(pa.int32())).combine_chunks()


def build_chunk_table(
    docs: DataFrame, model: PieceModel, limit: int, text_col: str = "text"
) -> DataFrame:
    """Build a `chunk` to `ids` lookup table of the chunks that occur in more than one block.

    Only the top `limit` chunks by block count are kept. Each has at most 32 bytes and 32 ids, so a
    row is under 200 bytes.
    """
    model_bc = broadcast_model(docs.sparkSession, model)

    def extract_distinct_chunks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for texts in iter_blocks((batch[0] for batch in batches), _BLOCK_BYTES):
            chunks = model_bc.value.split(texts)[0].dictionary
            short_chunks = chunks.filter(
                pc.less_equal(pc.binary_length(chunks), _MAX_SHARED_CHUNK_BYTES)
            )
            yield pa.record_batch({"chunk": short_chunks.cast(texts.type)})

    def tokenize_chunks(blocks: Iterator[pa.Array]) -> Iterator[dict[str, pa.Array]]:
        return ({"ids": model_bc.value.segment(chunks)} for chunks in blocks)

    chunks_df = docs.select(sanitize_text(text_col).alias("text")).mapInArrow(
        extract_distinct_chunks, "chunk string"
    )
    shared_chunks_df = materialized(
        chunks_df.groupBy("chunk").count().filter("count > 1")
    )
    top_chunks_df = top_k_rows(shared_chunks_df, "count", "chunk", limit).select(
        "chunk"
    )
    return with_batch_metrics(
        top_chunks_df, F.col("chunk"), _IDS_SCHEMA, tokenize_chunks
    )


def _encode_texts(
    texts: pa.Array, model: PieceModel, chunk_table: pa.Table
) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of token ids, and each text's offset into it."""
    chunks, offsets = model.split(texts)
    match_indices = pc.index_in(
        chunk_table["chunk"].cast(chunks.dictionary.type), chunks.dictionary
    )
    hit_indices = match_indices.drop_null().to_numpy()
    miss_indices = np.delete(np.arange(len(chunks.dictionary)), hit_indices)
    cached_ids = (
        chunk_table["ids"].filter(match_indices.is_valid()).cast(pa.list_(pa.int32()))
    )
    ids = pa.concat_arrays(
        [*cached_ids.chunks, model.segment(chunks.dictionary.take(miss_indices))]
    )
    row_indices = np.argsort(np.concatenate([hit_indices, miss_indices]))
    ordered_ids = ids.take(row_indices[chunks.indices.to_numpy()])
    return ordered_ids.flatten().to_numpy(), ordered_ids.offsets.to_numpy()[offsets]


def _decode_ids(
    id_lists: pa.Array, processor: SentencePieceProcessor
) -> dict[str, list[str]]:
    rows = (row.values.drop_null().to_numpy().tolist() for row in id_lists)
    return {"decoded": [processor.decode(row) if row else "" for row in rows]}


def encode(
    docs: DataFrame,
    model: PieceModel,
    add_bos: bool = False,
    add_eos: bool = True,
    and_decode: bool = False,
    table_rows: int = 2**18,
    text_col: str = "text",
) -> DataFrame:
    """Add an `ids` column matching sentencepiece's encoding of each full text, without sampling.

    `and_decode` also adds the output of `decode`, which avoids a second Python worker per task.
    `table_rows` limits the size of the broadcast table and does not affect the ids. Null texts are
    treated as empty and get only the requested BOS and EOS ids. All rows are preserved, including
    duplicates, empty input gives empty output, and an existing `ids` column is overwritten.
    """
    chunk_table = build_chunk_table(docs, model, table_rows, text_col).toArrow()
    tokenizer_bc = broadcast_model(docs.sparkSession, (model, chunk_table))

    def encode_blocks(blocks: Iterator[pa.Array]) -> Iterator[dict[str, pa.Array]]:
        processor = tokenizer_bc.value[0].processor
        for texts in blocks:
            ids, offsets = _encode_texts(texts, *tokenizer_bc.value)
            offset_shifts = np.arange(len(offsets))
            if add_bos:
                ids = np.insert(ids, offsets[:-1], processor.bos_id())
                offsets = offsets + offset_shifts
            if add_eos:
                ids = np.insert(ids, offsets[1:], processor.eos_id())
                offsets = offsets + offset_shifts
            id_lists = pa.ListArray.from_arrays(offsets, ids)
            yield {"ids": id_lists} | (
                _decode_ids(id_lists, processor) if and_decode else {}
            )

    schema = (
        build_schema([*_IDS_SCHEMA, *_DECODED_SCHEMA]) if and_decode else _IDS_SCHEMA
    )
    return with_batch_metrics(
        docs, sanitize_text(text_col), schema, encode_blocks, _BLOCK_BYTES
    )


def decode(encoded_df: DataFrame, model: PieceModel, ids_col: str = "ids") -> DataFrame:
    """Decode each row's token ids into a `decoded` column, overwriting any existing one.

    Null ids are skipped, and a null list decodes to an empty string.
    """
    processor_bc = broadcast_model(encoded_df.sparkSession, model.processor)

    def decode_blocks(blocks: Iterator[pa.Array]) -> Iterator[dict[str, list[str]]]:
        return (_decode_ids(id_lists, processor_bc.value) for id_lists in blocks)

    ids_or_empty = F.coalesce(named(ids_col), F.array().cast("array<int>"))
    return with_batch_metrics(
        encoded_df, ids_or_empty, _DECODED_SCHEMA, decode_blocks, limit=2**19
    )
