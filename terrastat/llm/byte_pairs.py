"""Byte-level BPE by recursive queries, run by DuckDB on the rows of each partition.

A piece of text becomes rows of token positions. The recursive query joins neighbouring
tokens with the merge table and contracts the leftmost pair of lowest rank in every
piece, until no pair of any piece is left. Decoding joins ids with their bytes and
aggregates them in order.

The steps of a piece grow with its length, so a very long piece is encoded in stretches
that overlap. Two encodings may be joined at a place where both have a token's edge if
the two tokens that meet there encode to themselves again: an encoding is the only
sequence of tokens in which every neighbouring pair does.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terrastat.llm.chunks import ChunkMemory, held, slices, text_slices
from terrastat.sources.tables import table

RANKS = "byte_bpe_multi_50k.tiktoken"
SLICE_CHARACTERS = 2_000_000
SLICE_TOKENS = 1_000_000
STRETCH_BYTES = 128

#: ``merges`` has one row for each way to put a token together from two others: left_id,
#: right_id and id, which is its rank. Rank and place are packed into one number, so its
#: minimum is the leftmost pair of lowest rank. A token knows where the next one starts.
ENCODE_SQL = """
WITH RECURSIVE tokens(piece, place, next_place, id, finished) AS (
    SELECT piece, place, place + 1, id, false FROM bytes
    UNION ALL
    (
        WITH live AS MATERIALIZED (SELECT piece, place, next_place, id FROM tokens WHERE NOT finished),
        pairs AS (
            SELECT l.piece, l.place, r.next_place, m.id
            FROM live l
            JOIN live r ON r.piece = l.piece AND r.place = l.next_place
            JOIN merges m ON m.left_id = l.id AND m.right_id = r.id
        ),
        firsts AS (
            SELECT piece, min(id::BIGINT << 32 | place) AS best,
                   arg_min(next_place, id::BIGINT << 32 | place) AS next_place
            FROM pairs GROUP BY piece
        )
        SELECT l.piece, l.place,
               CASE WHEN l.place = best & 4294967295 THEN f.next_place ELSE l.next_place END,
               CASE WHEN l.place = best & 4294967295 THEN (best >> 32)::INTEGER ELSE l.id END,
               best IS NULL
        FROM live l LEFT JOIN firsts f USING (piece)
        WHERE best IS NULL OR l.place <= best & 4294967295 OR l.place >= f.next_place
    )
)
SELECT piece, list(id ORDER BY place) AS ids FROM tokens WHERE finished GROUP BY piece ORDER BY piece
"""

#: Bytes travel as Latin-1 text, one character each.
DECODE_SQL = """
SELECT document, string_agg(bytes, '' ORDER BY place) AS bytes
FROM ids JOIN vocabulary USING (id) GROUP BY document ORDER BY document
"""


def read_ranks(path: str) -> dict[bytes, int]:
    """A rank file: per line a token in base 64 and its rank, which is also its id."""
    with open(path, "rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}


class BytePairs:
    """One vocabulary's merge table in an in-memory database of this process."""

    def __init__(self, tokens: tuple[tuple[bytes, int], ...]):
        ranks = dict(tokens)
        merges = [(ranks[t[:i]], ranks[t[i:]], rank) for t, rank in ranks.items()
                  for i in range(1, len(t)) if t[:i] in ranks and t[i:] in ranks]
        left, right, merged = np.array(merges, dtype=np.int32).reshape(-1, 3).T
        self.bytes = np.array([ranks[bytes([b])] for b in range(256)], dtype=np.int32)
        self.spelled = {rank: token for token, rank in ranks.items()}
        self.own_ids = {token: np.int32(rank).tobytes() for token, rank in ranks.items()}
        self.db = duckdb.connect(config={"threads": 1, "memory_limit": "400MB"})
        self.create("merges", left_id=left, right_id=right, id=merged)
        self.create("vocabulary", id=np.fromiter(ranks.values(), np.int32), bytes=[t.decode("latin-1") for t in ranks])
        self.encode = ChunkMemory(self.encode_pieces)

    def create(self, name: str, **columns) -> None:
        self.db.register("given", pa.table(columns))
        self.db.execute(f"CREATE TABLE {name} AS FROM given")
        self.db.unregister("given")

    def query(self, sql: str, name: str, **columns) -> pa.Table:
        self.db.register(name, pa.table(columns))
        found = self.db.sql(sql).to_arrow_table()
        self.db.unregister(name)
        return found

    def encode_pieces(self, pieces: list[str]) -> list[bytes]:
        """The ids of each piece as native 32-bit integers."""
        strings = [p.encode() for p in pieces]
        found = list(map(self.own_ids.get, strings))  # a token encodes to itself
        rest = [i for i, ids in enumerate(found) if ids is None]
        short = [i for i in rest if len(strings[i]) <= 4 * STRETCH_BYTES]
        for i, ids in zip(short, self.contract([strings[i] for i in short]), strict=True):
            found[i] = ids.tobytes()
        long = [i for i in rest if found[i] is None]
        for i, ids in zip(long, self.encode_long([strings[i] for i in long]), strict=True):
            found[i] = ids.tobytes()
        return found

    def contract(self, strings: list[bytes]) -> list[np.ndarray]:
        """The ids of each string, by the recursive query."""
        out = [np.zeros(0, dtype=np.int32)] * len(strings)
        lengths = [len(s) for s in strings]
        for start, end in slices(lengths, SLICE_TOKENS):
            sizes = np.array(lengths[start:end])
            text = np.frombuffer(b"".join(strings[start:end]), dtype=np.uint8)
            place = np.arange(len(text)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            found = self.query(ENCODE_SQL, "bytes", piece=np.repeat(np.arange(start, end, dtype=np.int32), sizes),
                               place=place.astype(np.int32), id=self.bytes[text])
            ids = found["ids"].combine_chunks()
            flat, ends = ids.values.to_numpy().astype(np.int32), ids.offsets.to_numpy().tolist()
            for piece, a, b in zip(found["piece"].to_pylist(), ends, ends[1:]):
                out[piece] = flat[a:b]
        return out

    def encode_long(self, texts: list[bytes]) -> list[np.ndarray]:
        """The ids of very long pieces, joined from overlapping stretches. The stretches of all
        pieces are contracted together, and then the pairs at all their seams."""
        starts = [range(0, len(text) - STRETCH_BYTES, STRETCH_BYTES) for text in texts]
        parts = iter(self.contract([text[s:s + 2 * STRETCH_BYTES] for text, own in zip(texts, starts) for s in own]))
        joins = [self.seams([next(parts) for _ in own], own) for own in starts]
        again = iter(self.contract([self.spelled[a] + self.spelled[b] for join in joins if join for a, b in join[1]]))
        held = [join is not None and all([tuple(next(again)) == pair for pair in join[1]]) for join in joins]
        whole = iter(self.contract([text for text, good in zip(texts, held) if not good]))
        return [join[0] if good else next(whole) for join, good in zip(joins, held)]

    def seams(self, parts: list[np.ndarray], starts: range) -> tuple[np.ndarray, list[tuple[int, int]]] | None:
        """The ids joined where neighbouring stretches share a token's edge, and the pairs of
        ids that meet there. None if some share no edge."""
        edges = [s + np.cumsum([0, *(len(self.spelled[i]) for i in ids.tolist())]) for s, ids in zip(starts, parts)]
        seams, pairs = [0], []
        for k in range(len(parts) - 1):
            shared = np.intersect1d(edges[k][1:-1], edges[k + 1][1:-1])
            if not len(shared) or shared[len(shared) // 2] <= seams[-1]:
                return None
            seams.append(shared[len(shared) // 2])
            pairs.append((parts[k][np.searchsorted(edges[k], seams[-1]) - 1],
                          parts[k + 1][np.searchsorted(edges[k + 1], seams[-1])]))
        limits = [*seams, edges[-1][-1]]
        return np.concatenate([ids[(edge[:-1] >= low) & (edge[:-1] < high)]
                               for ids, edge, low, high in zip(parts, edges, limits, limits[1:])]), pairs

    def decode(self, documents: pa.ListArray) -> list[bytes]:
        """The bytes of each list of ids."""
        out = [b""] * len(documents)
        sizes = documents.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
        for start, end in slices(sizes.tolist(), SLICE_TOKENS):
            ids = documents[start:end].flatten().to_numpy()
            found = self.query(DECODE_SQL, "ids", document=np.repeat(np.arange(start, end), sizes[start:end]),
                               place=np.arange(len(ids)), id=ids)
            for document, text in zip(found["document"].to_pylist(), found["bytes"].to_pylist()):
                out[document] = text.encode("latin-1")
        return out


def encoded(pairs: BytePairs, texts: pa.Array) -> pa.ListArray:
    """The ids of each text; a null one has none."""
    rows: list[bytes] = []
    for start, end in text_slices(texts, SLICE_CHARACTERS):
        rows += pairs.encode(texts[start:end].fill_null("").to_pylist())
    ends = np.cumsum([0, *(len(r) // 4 for r in rows)], dtype=np.int32)
    return pa.ListArray.from_arrays(ends, np.frombuffer(b"".join(rows), dtype=np.int32))


def with_token_ids(df: DataFrame, ranks: dict[bytes, int], text: str = "text", name: str = "token_ids") -> DataFrame:
    """``df`` with the ids of each text as an array column ``name``, without special tokens.

    Null and empty texts give an empty array. Every row is encoded by itself; an
    existing column ``name`` is replaced.
    """
    shared = df.sparkSession.sparkContext.broadcast(tuple(ranks.items()))

    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        pairs = held(BytePairs, shared.value)
        for batch in batches:
            yield encoded(pairs, batch)

    return df.withColumn(name, encode(F.col(text)))


def with_decoded_bytes(df: DataFrame, ranks: dict[bytes, int], ids: str = "token_ids",
                       name: str = "decoded") -> DataFrame:
    """``df`` with the bytes that the ids of each row stand for as a binary column ``name``.

    Null and empty arrays give no bytes. An id outside the vocabulary adds nothing.
    """
    shared = df.sparkSession.sparkContext.broadcast(tuple(ranks.items()))

    @F.arrow_udf("binary")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        pairs = held(BytePairs, shared.value)
        for batch in batches:
            yield pa.array(pairs.decode(batch), pa.binary())

    return df.withColumn(name, decode(F.col(ids)))


def with_round_trip(df: DataFrame, ranks: dict[bytes, int], text: str = "text", name: str = "coded") -> DataFrame:
    """``df`` with a struct column ``name``: the ``ids`` of each text and the bytes that these
    decode to as ``decoded``. One process does both, with one copy of the vocabulary."""
    shared = df.sparkSession.sparkContext.broadcast(tuple(ranks.items()))

    @F.arrow_udf("struct<ids:array<int>,decoded:binary>")
    def code(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        pairs = held(BytePairs, shared.value)
        for batch in batches:
            ids = encoded(pairs, batch)
            yield pa.StructArray.from_arrays([ids, pa.array(pairs.decode(ids), pa.binary())], names=["ids", "decoded"])

    return df.withColumn(name, code(F.col(text)))


def encoding_digests(df: DataFrame, vocabulary_dir: str | None = None) -> DataFrame:
    """Encode and decode the texts of ``df``: token count, digest of the ids and digest of
    the decoded bytes, which equals that of the text."""
    ranks = read_ranks(os.path.join(vocabulary_dir or os.environ["TOKENIZER_DIR"], RANKS))
    return with_round_trip(df.select("doc_id", "text"), ranks).select(
        "doc_id",
        F.size("coded.ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("coded.ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("coded.decoded", 256).alias("decoded_sha256"),
    )


def document_encodings(spark: SparkSession, base_dir: str, vocabulary_dir: str | None = None) -> DataFrame:
    """Every document encoded and decoded again, as digests."""
    return encoding_digests(table(spark, base_dir, "documents"), vocabulary_dir)
