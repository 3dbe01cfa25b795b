"""Corpora as token-id files: documents in id order, Huffman coded in blocks.

A token file is a folder with two Parquet tables:

* ``lengths`` -- ``id``, ``length``: the canonical code, one length per token id, built
  from the counts of the whole corpus.
* ``blocks``  -- ``shard``, ``first`` (tokens before the block within its shard),
  ``doc_ids``, ``sizes`` (tokens of each document), ``checkpoints`` (bit offset of every
  256th token) and ``packed`` (the bits). A block holds whole documents and can be
  decoded without any other. Shards follow each other in document order.

Every document ends with an end-of-document id, so no document is empty.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from terrastat.llm.chunks import ChunkMemory, held, text_slices
from terrastat.llm.huffman import Code, code_lengths
from terrastat.llm.storage import discard, landed
from terrastat.session import fresh_subdir
from terrastat.sources.tables import table

VOCABULARY = "byte_bpe_50k.json"
END_ID = 0
LONGEST_CODE = 18
BLOCK_TOKENS = 1 << 18
SLICE_CHARACTERS = 4_000_000
_BLOCKS = "shard int, first long, doc_ids array<long>, sizes array<int>, checkpoints array<int>, packed binary"


class IdEncoder:
    """Texts to little-endian id bytes, with the tokenizers library's ids."""

    def __init__(self, vocabulary: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.special = {t.content for t in self.tokenizer.get_added_tokens_decoder().values()}
        self.width = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        names = map(self.tokenizer.id_to_token, range(self.tokenizer.get_vocab_size()))
        #: Which ids start with a space, written as this letter in byte-level vocabularies.
        self.spaced = np.array([(name or "").startswith("\u0120") for name in names])
        self.plain = ChunkMemory(self.encode, encode_spaced=self.encode_spaced)

    def encode(self, strings: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(strings, add_special_tokens=False)
        return [np.array(e.ids, dtype=self.width).tobytes() for e in found]

    def encode_spaced(self, chunks: list[str]) -> list[bytes]:
        """The ids of each chunk with a space before it. The library encodes all of them as one
        text, in which every chunk's first id, and no other, starts with a space."""
        text = " " + " ".join(chunks)
        if not chunks or any(s in text for s in self.special):
            return self.encode([" " + c for c in chunks])
        found = self.tokenizer.encode_batch_fast([text], add_special_tokens=False)
        ids = np.array(found[0].ids, dtype=self.width)
        ends = np.append(np.flatnonzero(self.spaced[ids]), len(ids)) * self.width.itemsize
        held, ends = ids.tobytes(), ends.tolist()
        return [held[start:end] for start, end in pairwise(ends)]

    def __call__(self, texts: list[str]) -> list[bytes]:
        """A text that holds a special token's string goes to the library as a whole."""
        whole = [i for i, t in enumerate(texts) if any(s in t for s in self.special)]
        out = self.plain(["" if i in whole else t for i, t in enumerate(texts)] if whole else texts)
        for i, ids in zip(whole, self.encode([texts[i] for i in whole]), strict=True):
            out[i] = ids
        return out


def encode_ids(df: DataFrame, vocabulary: str, end_id: int = END_ID) -> DataFrame:
    """``doc_id`` and ``ids``: each text's token ids and the end id, as little-endian bytes."""
    shared = df.sparkSession.sparkContext.broadcast(vocabulary)

    @F.arrow_udf("binary")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = held(IdEncoder, shared.value)
        end = np.array([end_id], dtype=encoder.width).tobytes()
        for batch in batches:
            rows: list[bytes] = []
            for start, stop in text_slices(batch, SLICE_CHARACTERS):
                rows += [ids + end for ids in encoder([t or "" for t in batch[start:stop].to_pylist()])]
            yield pa.array(rows, pa.binary())

    return df.select("doc_id", encode("text").alias("ids"))


def id_counts(encoded: DataFrame, width: str) -> DataFrame:
    """How often each id occurs; every task sends one row per id it has seen."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, dtype=np.int64)
        for batch in batches:
            for ids in batch.column(0):
                seen = np.bincount(np.frombuffer(ids.as_buffer(), dtype=width))
                if len(seen) > len(total):
                    total = np.concatenate([total, np.zeros(len(seen) - len(total), dtype=np.int64)])
                total[:len(seen)] += seen
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["id", "n"])

    return encoded.select("ids").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))


def write_token_file(df: DataFrame, vocabulary_file: str, path: str, end_id: int = END_ID) -> None:
    """Encode the texts of ``df`` (``doc_id``, ``text``) into a new token file at ``path``.

    Documents are stored in ascending ``doc_id``, a null id first; repeated ids stay as
    separate documents. A null or empty text is a document with only the end id. The
    counts cover every document; only one number per vocabulary id reaches the driver.
    """
    spark = df.sparkSession
    with open(vocabulary_file, encoding="utf-8") as file:
        vocabulary = file.read()
    size = Tokenizer.from_str(vocabulary).get_vocab_size()
    width = "<u2" if size <= 1 << 16 else "<u4"
    encoded, staged = landed(encode_ids(df, vocabulary, end_id), "token-ids")

    counts = np.zeros(size, dtype=np.int64)
    found = id_counts(encoded, width).toPandas()
    counts[found.id] = found.n
    lengths = code_lengths(counts, LONGEST_CODE)
    used = np.flatnonzero(lengths)
    rows = pa.table({"id": used.astype(np.int32), "length": lengths[used].astype(np.int32)})
    spark.createDataFrame(rows).coalesce(1).write.parquet(f"{path}/lengths")
    shared = spark.sparkContext.broadcast(lengths)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code, shard, first = Code.of(shared.value), TaskContext.get().partitionId(), 0
        doc_ids: list[int | None] = []
        ids: list[np.ndarray] = []

        def block() -> pa.RecordBatch:
            packed, checkpoints = code.pack(np.concatenate(ids))
            return pa.RecordBatch.from_arrays(
                [pa.array([shard], pa.int32()), pa.array([first], pa.int64()), pa.array([doc_ids], pa.list_(pa.int64())),
                 pa.array([[len(x) for x in ids]], pa.list_(pa.int32())),
                 pa.array([checkpoints], pa.list_(pa.int32())), pa.array([packed], pa.binary())],
                names=["shard", "first", "doc_ids", "sizes", "checkpoints", "packed"])

        held = 0
        for batch in batches:
            for doc_id, document in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids.append(np.frombuffer(document.as_buffer(), dtype=width))
                doc_ids.append(doc_id)
                held += len(ids[-1])
                if held >= BLOCK_TOKENS:
                    yield block()
                    first, held, doc_ids, ids = first + held, 0, [], []
        if ids:
            yield block()

    (encoded.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(pack, _BLOCKS).write.option("compression", "none").parquet(f"{path}/blocks"))
    discard(spark, staged)


def read_token_file(spark: SparkSession, path: str) -> DataFrame:
    """The documents of a token file: ``doc_id``, ``start`` (tokens of all documents before
    it), ``n_tokens`` (with the end id) and ``ids`` (little-endian unsigned 32-bit).

    The code table has one row per vocabulary id; shards are as many as writing tasks.
    """
    code = spark.read.parquet(f"{path}/lengths").toPandas()
    lengths = np.zeros(code.id.max() + 1 if len(code) else 1, dtype=np.uint8)
    lengths[code.id] = code.length
    shared = spark.sparkContext.broadcast(lengths)
    blocks = spark.read.schema(_BLOCKS).parquet(f"{path}/blocks")
    tokens = F.aggregate("sizes", F.lit(0).cast("long"), lambda total, n: total + n)
    shards = blocks.groupBy("shard").agg(F.sum(tokens).alias("n"))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = shards.select("shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = Code.of(shared.value)
        for batch in batches:
            for row in range(batch.num_rows):
                start, doc_ids, sizes, checkpoints, packed = (c[row] for c in batch.columns)
                sizes = sizes.values.to_numpy()
                ids = decoder.unpack(packed.as_buffer(), checkpoints.values.to_numpy(), int(sizes.sum()))
                ends = np.cumsum(sizes, dtype=np.int64)
                documents = np.split(ids.astype("<u4"), ends[:-1])
                yield pa.RecordBatch.from_arrays(
                    [doc_ids.values, pa.array(start.as_py() + ends - sizes), pa.array(sizes.astype(np.int64)),
                     pa.array([d.tobytes() for d in documents], pa.binary())],
                    names=["doc_id", "start", "n_tokens", "ids"])

    return (blocks.join(F.broadcast(shards), "shard")
            .select((F.col("before") + F.col("first")).alias("start"), "doc_ids", "sizes", "checkpoints", "packed")
            .mapInArrow(unpack, "doc_id long, start long, n_tokens long, ids binary"))


def document_token_file(spark: SparkSession, base_dir: str, vocabulary_dir: str | None = None,
                        path: str | None = None) -> DataFrame:
    """Write all documents to a token file and return what the file gives back: per
    document its place, its size and a checksum of its ids."""
    path = path or fresh_subdir(spark, "token-file")
    vocabulary = os.path.join(vocabulary_dir or os.environ["TOKENIZER_DIR"], VOCABULARY)
    write_token_file(table(spark, base_dir, "documents"), vocabulary, path)
    return read_token_file(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
