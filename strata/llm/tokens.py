"""Token files: a corpus as token ids, in bit planes.

The ids of a part of the corpus are cut into chunks that end with a document.  A chunk
is cut into blocks of ``BLOCK`` ids, and each block is transposed: its first plane
holds the lowest bits of all its ids, its next plane the bits after them.  Planes
are compressed one by one with zstandard.  Ids of common tokens differ in few bits,
so most planes shrink to little or nothing.

A token table is a folder of two Parquet tables:

* ``chunks``: ``part``, ``chunk``, ``before`` (ids of the part before the chunk), ``keys`` and
  ``lengths`` of its documents, ``sizes`` (bytes of each plane, block by block) and ``planes``.
  The columns beside ``planes`` are the chunk index: they can be read alone to find a
  document, and ``sizes`` tells where each block of the chunk starts.
* ``parts``: ``part`` and ``start``, the number of ids in all parts before it.

Documents are in ascending order of their key.  Defined cases: null texts are empty
and get the end id alone.  Null keys come first.  Rows sharing a key are all written,
in a fixed order.  Other columns are ignored.  A task holds one chunk, or the longest
single document.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window
from tokenizers import Tokenizer, pre_tokenizers

from strata.llm import arrays
from strata.llm.tables import read
from strata.session import new_work_dir

#: Ids in a block and, about, in a chunk.
BLOCK, CHUNK = 1 << 16, 1 << 18
#: Bits in a plane: 1 makes bit planes, 8 byte planes.
PLANE_BITS = 8
#: Bytes of text that are tokenized at once.
TEXT_BLOCK = 16 << 20
STOPS = np.isin(np.arange(256), [ord(","), ord(".")])
#: Bytes of different words that are joined into one text.
JOINED = 1 << 16
ASCII_LETTERS = np.isin(np.arange(256), [*range(0x41, 0x5B), *range(0x61, 0x7B)])


def pack(ids: np.ndarray, bits: int = PLANE_BITS) -> list[bytes]:
    """Compressed planes of each block of ids, lowest bits first."""
    squeeze, out = zstandard.ZstdCompressor(level=3), []
    for start in range(0, len(ids), BLOCK):
        block = ids[start : start + BLOCK].astype("<u4").view(np.uint8).reshape(-1, 4)
        planes = block if bits == 8 else np.unpackbits(block, axis=1, bitorder="little")
        for plane in planes.T:
            out.append(squeeze.compress(np.ascontiguousarray(plane if bits == 8 else np.packbits(plane, bitorder="little"))))
    return out


def unpack(planes: memoryview, sizes: np.ndarray, n: int) -> np.ndarray:
    """The n ids whose compressed planes stand one after the other."""
    out, ends = np.zeros((n, 4), np.uint8), np.cumsum(sizes)
    expand, in_block = zstandard.ZstdDecompressor(), len(sizes) // max(1, -(-n // BLOCK))
    for i, (end, size) in enumerate(zip(ends.tolist(), sizes.tolist())):
        plane, start = np.frombuffer(expand.decompress(planes[end - size : end]), np.uint8), i // in_block * BLOCK
        block, at = out[start : start + BLOCK], i % in_block
        if in_block == 4:
            block[:, at] = plane
        else:
            block[:, at // 8] |= np.unpackbits(plane, count=len(block), bitorder="little") << np.uint8(at % 8)
    return out.view("<u4").ravel()


@lru_cache(maxsize=4)
def _tokenizer(definition: str) -> tuple[Tokenizer, np.ndarray | None]:
    """The tokenizer, and the bytes that each id stands for if words stand alone."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_str(definition)
    if not words_stand_alone(json.loads(definition)):
        return tokenizer, None
    vocabulary = tokenizer.get_vocab(with_added_tokens=True)
    width = np.zeros(max(vocabulary.values()) + 1, np.int64)
    width[list(vocabulary.values())] = [len(token) for token in vocabulary]
    return tokenizer, width


def words_stand_alone(definition: dict) -> bool:
    """Whether a tokenizer always starts a new piece at a space before an ASCII letter and
    at a comma or full stop after one, so that texts cut there have the same ids: byte-level
    tokenizers with their usual split pattern do, when no added token reaches over a cut."""
    split, added = definition["pre_tokenizer"] or {}, definition["added_tokens"]
    plain = split.get("type") == "ByteLevel" and split.get("use_regex", True) and not split["add_prefix_space"]
    complete = plain and set(pre_tokenizers.ByteLevel.alphabet()) <= definition["model"]["vocab"].keys()
    reaching = any(set(" ,.") & set(t["content"]) or not t["content"].isascii() or t["lstrip"] or t["rstrip"] or t["single_word"] for t in added)
    return complete and not reaching and not any(definition.get(k) for k in ("normalizer", "truncation", "padding"))


def _ids(tokenizer: Tokenizer, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all texts, one after the other, and the number of each text's ids."""
    ids = [np.array(e.ids, np.uint32) for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
    return np.concatenate([np.zeros(0, np.uint32), *ids]), np.array([len(x) for x in ids], np.int64)


def _word_ids(tokenizer: Tokenizer, width: np.ndarray, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """As _ids, of words that start with a space and a letter: they are tokenized in long
    texts and told apart by the bytes that their ids stand for."""
    ends = np.cumsum(pc.binary_length(words).to_numpy())
    edges = np.unique(np.append(np.searchsorted(ends, np.arange(0, ends[-1] if len(ends) else 0, JOINED)), len(ends)))
    joined = ["".join(words[a:b].to_pylist()) for a, b in zip(edges[:-1].tolist(), edges[1:].tolist())]
    ids, _ = _ids(tokenizer, joined)
    last = np.searchsorted(np.cumsum(width[ids]), ends) + 1
    return ids, np.diff(last, prepend=0)


def encode(column: pa.Array, definition: str, end_id: int) -> Iterator[np.ndarray]:
    """Ids of each text followed by the end id.

    Each different word of a block of texts (or each different text, where words don't
    stand alone) is tokenized once, and its ids are copied to wherever it occurs."""
    tokenizer, width = _tokenizer(definition)
    for block in arrays.blocks(column, TEXT_BLOCK):
        data, offsets = np.append(block.data, np.zeros(1, np.uint8)), block.offsets
        cut = np.zeros(len(data), bool)
        if width is not None:
            cut[:-1] = (data[:-1] == 0x20) & ASCII_LETTERS[data[1:]]
            cut[offsets - 1] = False  # the next byte is another text's
        word_start = cut.copy()
        if width is not None:
            cut[1:] |= ASCII_LETTERS[data[:-1]] & STOPS[data[1:]]
        cut[offsets] = True
        starts = np.flatnonzero(cut)
        coded = pa.LargeStringArray.from_buffers(len(starts) - 1, pa.py_buffer(starts), pa.py_buffer(data)).dictionary_encode()
        code, pieces = coded.indices.to_numpy(), coded.dictionary
        is_word = np.zeros(len(pieces), bool)
        is_word[code] = word_start[starts[:-1]]
        order = np.concatenate((np.flatnonzero(is_word), np.flatnonzero(~is_word)))
        words, others = pieces.filter(pa.array(is_word)), pieces.filter(pa.array(~is_word)).to_pylist()
        parts = [_word_ids(tokenizer, width, words) if len(words) else _ids(tokenizer, []), _ids(tokenizer, others)]
        known, sizes = (np.concatenate(x) for x in zip(*parts))
        first, size = np.empty((2, len(pieces)), np.int64)
        first[order], size[order] = np.cumsum(sizes) - sizes, sizes
        ends = np.concatenate(([0], np.cumsum(size[code])))
        ids = known[np.arange(ends[-1]) + np.repeat(first[code] - ends[:-1], size[code])]
        edges = ends[np.searchsorted(starts, offsets)]
        for start, end in zip(edges[:-1].tolist(), edges[1:].tolist()):
            yield np.append(ids[start:end], np.uint32(end_id))


def write_tokens(docs: DataFrame, path: str, tokenizer_file: str, key: str = "doc_id", text: str = "text", end_id: int = 2, plane_bits: int = PLANE_BITS) -> None:
    """Tokenize all texts and write their ids as a token table at ``path``."""
    spark = docs.sparkSession
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = spark.sparkContext.broadcast(f.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, chunk, before, n, keys, ids = TaskContext.get().partitionId(), 0, 0, 0, [], []

        def row(kind: pa.DataType) -> pa.RecordBatch:
            planes = pack(np.concatenate(ids), plane_bits)
            values = [part, chunk, before, keys, [len(x) for x in ids], [len(p) for p in planes], b"".join(planes)]
            kinds = [pa.int32(), pa.int32(), pa.int64(), pa.list_(kind), pa.list_(pa.int64()), pa.list_(pa.int32()), pa.binary()]
            return pa.record_batch([pa.array([v], k) for v, k in zip(values, kinds)], ["part", "chunk", "before", "keys", "lengths", "sizes", "planes"])

        for batch in batches:
            for own_key, document in zip(batch.column(0), encode(batch.column(1), definition.value, end_id)):
                keys.append(own_key.as_py())
                ids.append(document)
                n += len(document)
                if n >= CHUNK:
                    yield row(batch.schema.field(0).type)
                    chunk, before, n, keys, ids = chunk + 1, before + n, 0, [], []
        if ids:
            yield row(batch.schema.field(0).type)

    # The hash spreads rows that share a key over several parts.
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"), F.xxhash64(text).alias("tie"))
    ordered = rows.repartitionByRange("key", "tie").sortWithinPartitions("key", "tie", "text").select("key", "text")
    schema = f"part int, chunk int, before bigint, keys array<{_kind(docs, key)}>, lengths array<bigint>, sizes array<int>, planes binary"
    ordered.mapInArrow(run, schema).write.parquet(f"{path}/chunks")
    length = F.aggregate("lengths", F.lit(0).cast("bigint"), lambda n, x: n + x)
    parts = spark.read.parquet(f"{path}/chunks").groupBy("part").agg(F.sum(length).alias("n"))
    parts.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("start")).write.parquet(f"{path}/parts")


def _kind(df: DataFrame, column: str) -> str:
    return df.schema[column].dataType.simpleString()


def read_tokens(spark: SparkSession, path: str, key: str = "doc_id") -> DataFrame:
    """Documents of a token table: key, start (ids of all documents before it), n_tokens, and
    ids as little-endian unsigned 32-bit integers."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                part, before, keys, lengths, sizes, planes = (column[i] for column in batch.columns)
                lengths = lengths.values.to_numpy()
                ends = np.cumsum(lengths)
                ids = unpack(memoryview(planes.as_buffer()), sizes.values.to_numpy(), int(ends[-1]))
                own = [ids[end - n : end].tobytes() for end, n in zip(ends.tolist(), lengths.tolist())]
                yield pa.record_batch(
                    [pa.array([part.as_py()] * len(own), pa.int32()), keys.values, pa.array(before.as_py() + ends - lengths), pa.array(lengths), pa.array(own, pa.binary())],
                    ["part", "key", "at", "n_tokens", "ids"],
                )

    chunks = spark.read.parquet(f"{path}/chunks").select("part", "before", "keys", "lengths", "sizes", "planes")
    kind = chunks.schema["keys"].dataType.elementType.simpleString()
    documents = chunks.mapInArrow(run, f"part int, key {kind}, at bigint, n_tokens bigint, ids binary")
    parts = F.broadcast(spark.read.parquet(f"{path}/parts"))
    return documents.join(parts, "part").select(F.col("key").alias(key), (F.col("start") + F.col("at")).alias("start"), "n_tokens", "ids")


def token_files_query(spark: SparkSession, data_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Writes all documents as a token table and reads it back: place, length and checksum of each one's ids."""
    path = new_work_dir(spark, "tokens")
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    write_tokens(read(spark, data_dir, "documents"), path, tokenizer_file)
    return read_tokens(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
