"""Token counts of texts by a finite-state transducer compiled from the vocabulary.

Encoding a piece of text with merges looks like a search, but the encoding of every
prefix is determined by the token that ends there: it is the one token whose pair with
the token before it survives re-encoding. Reading a piece byte by byte, it is therefore
enough to know, for each place where a still growing token may have started, which
token ended there and how many tokens came before. That knowledge is the state of a
deterministic transducer; each transition is annotated with the change in the number
of tokens. States are compiled when a text first reaches them.

Long texts are cut into chunks. A chunk's effect on the count is a map from what stands
before it to what stands after it, and these maps compose associatively, so the chunks
of a text are combined pairwise, as in a parallel prefix scan.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from terrastat.llm.chunks import ChunkMemory, held, text_slices
from terrastat.sources.tables import table

VOCABULARY = "byte_bpe_50k.json"
#: Texts are cut into chunks of so many characters, and so much text is worked on at once.
CHUNK_CHARACTERS = 65_536
SLICE_CHARACTERS = 1_000_000
_CUT = re.compile(r"(?<=\S)(?= \S)")
_LAST_CUT = re.compile(r"(?s:.*)(?<=\S)(?= \S)")


def byte_alphabet() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies:
    itself where Latin-1 prints it, else the next free character from U+0100 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    free = iter(range(0x100, 0x200))
    return [chr(b if b in printable else next(free)) for b in range(256)]


class CountingTransducer:
    """A byte transducer whose transitions carry the change in the number of tokens.

    A state is a tuple of open starts ``(grown, before, behind)``: the bytes since the
    start, the token that ended there (None at the start of the piece), and the number
    of tokens up to there minus the number up to now.
    """

    def __init__(self, tokenizer: Tokenizer):
        self.model = tokenizer.model
        special = {t.content for t in tokenizer.get_added_tokens_decoder().values()}
        self.tokens = {t for t in tokenizer.get_vocab(with_added_tokens=False) if t not in special}
        self.prefixes = {t[:i] for t in self.tokens for i in range(1, len(t))}
        self.letters = byte_alphabet()
        self.kept: dict[tuple[str | None, str], bool] = {}
        self.states = [(("", None, 0),)]
        self.numbers = {self.states[0]: 0}
        self.keys = np.zeros(0, dtype=np.int64)  # state * 256 + byte, ascending
        self.targets = np.zeros(0, dtype=np.int32)
        self.changes = np.zeros(0, dtype=np.int16)

    def survives(self, before: str | None, token: str) -> bool:
        """Whether encoding ``before + token`` gives these two tokens back."""
        pair = (before, token)
        if pair not in self.kept:
            again = [t.value for t in self.model.tokenize((before or "") + token)]
            self.kept[pair] = again == ([token] if before is None else [before, token])
        return self.kept[pair]

    def compile(self, state: int, byte: int) -> tuple[int, int]:
        """The transition of ``state`` on ``byte``: next state and change in tokens."""
        letter = self.letters[byte]
        grown = [(part + letter, before, behind) for part, before, behind in self.states[state]]
        token, change = next((part, behind + 1) for part, before, behind in grown
                             if part in self.tokens and self.survives(before, part))
        after = tuple((part, before, behind - change) for part, before, behind in grown
                      if part in self.prefixes) + (("", token, 0),)
        if after not in self.numbers:
            self.numbers[after] = len(self.states)
            self.states.append(after)
        return self.numbers[after], change

    def add(self, keys: np.ndarray) -> None:
        new = [self.compile(k >> 8, k & 255) for k in keys.tolist()]
        at = np.searchsorted(self.keys, keys)
        self.keys = np.insert(self.keys, at, keys)
        self.targets = np.insert(self.targets, at, [t for t, _ in new])
        self.changes = np.insert(self.changes, at, [c for _, c in new])

    def count(self, strings: list[bytes]) -> np.ndarray:
        """The number of tokens of each string; all strings advance one byte a step."""
        lengths = np.fromiter(map(len, strings), dtype=np.int64, count=len(strings))
        order = np.argsort(-lengths, kind="stable")
        starts = (np.cumsum(lengths) - lengths)[order]
        text = np.frombuffer(b"".join(strings), dtype=np.uint8)
        running = np.searchsorted(-lengths[order], -np.arange(lengths.max(initial=0)), side="left")
        state, total = np.zeros(len(strings), dtype=np.int64), np.zeros(len(strings), dtype=np.int64)
        for step, n in enumerate(running.tolist()):
            keys = state[:n] * 256 + text[starts[:n] + step]
            at = np.searchsorted(self.keys, keys)
            missing = keys[self.keys[np.minimum(at, len(self.keys) - 1)] != keys] if len(self.keys) else keys
            if len(missing):
                self.add(np.unique(missing))
                at = np.searchsorted(self.keys, keys)
            state[:n] = self.targets[at]
            total[:n] += self.changes[at]
        out = np.empty_like(total)
        out[order] = total
        return out


class TokenCounter:
    """Counts the tokens of texts as the vocabulary's library does by default."""

    def __init__(self, vocabulary: str):
        tokenizer = Tokenizer.from_str(vocabulary)
        transducer = CountingTransducer(tokenizer)
        self.special = re.compile("|".join(map(re.escape, sorted(
            (t.content for t in tokenizer.get_added_tokens_decoder().values()), reverse=True))) or r"(?!)")
        self.count = ChunkMemory(lambda new: transducer.count([p.encode() for p in new]).tolist(), numbers=True)

    def __call__(self, texts: list[str]) -> list[int]:
        """Texts are cut at special tokens, which count as one each, and then into chunks."""
        totals, maps, owners = [0] * len(texts), [], []
        for i, text in enumerate(texts):
            parts = self.special.split(text)
            totals[i] = len(parts) - 1
            for part in parts:
                maps.append([chunk_map(part[at:at + CHUNK_CHARACTERS])
                             for at in range(0, max(len(part), 1), CHUNK_CHARACTERS)])
                owners.append(i)
        flat = [m for row in maps for m in row]
        inner = iter(self.count([middle for _, middle, _ in flat]))
        rows = [[(head, next(inner), tail) for head, _, tail in row] for row in maps]
        while any(len(row) > 1 for row in rows):
            rows = self.halve(rows)
        ends = self.count([head if tail is None else tail for (head, _, tail), in rows])
        starts = self.count(["" if tail is None else head for (head, _, tail), in rows])
        for i, ((_, n, _),), first, last in zip(owners, rows, starts, ends, strict=True):
            totals[i] += n + first + last
        return totals

    def halve(self, rows: list[list[tuple]]) -> list[list[tuple]]:
        """One level of the scan: neighbouring maps of every text become one map."""
        seams, out = [], []
        for row in rows:
            pairs = list(zip(row[::2], row[1::2]))
            seams += [left[2] + right[0] if left[2] is not None and right[2] is not None else ""
                      for left, right in pairs]
            out.append((pairs, row[len(pairs) * 2:]))
        counted = iter(self.count(seams))
        return [[compose(left, right, next(counted)) for left, right in pairs] + rest for pairs, rest in out]


def chunk_map(chunk: str) -> tuple[str, str, str | None]:
    """A chunk as (head, middle, tail), cut where a piece starts whatever stands around
    the chunk: before a space between two non-space characters. Without two such places
    the whole chunk is open: (chunk, "", None)."""
    first, last = _CUT.search(chunk), _LAST_CUT.search(chunk)
    if not first or not last or last.end() <= first.start():
        return chunk, "", None
    return chunk[:first.start()], chunk[first.start():last.end()], chunk[last.end():]


def compose(left: tuple, right: tuple, seam: int) -> tuple:
    """The map of two neighbouring chunks; ``seam`` counts the tokens where they meet."""
    if left[2] is None:
        return (left[0] + right[0], right[1], right[2])
    if right[2] is None:
        return (left[0], left[1], left[2] + right[0])
    return (left[0], left[1] + seam + right[1], right[2])


def with_token_counts(df: DataFrame, vocabulary_file: str, text: str = "text", name: str = "n_tokens") -> DataFrame:
    """``df`` with the number of tokens of each text as a new column ``name``.

    Counts equal those of the tokenizers library for the byte-level vocabulary in
    ``vocabulary_file``, without tokens added at the ends. Null and empty texts have 0
    tokens. Repeated rows are counted each; an existing column ``name`` is replaced.
    """
    with open(vocabulary_file, encoding="utf-8") as file:
        shared = df.sparkSession.sparkContext.broadcast(file.read())

    @F.arrow_udf("long")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = held(TokenCounter, shared.value)
        for batch in batches:
            totals: list[int] = []
            for start, end in text_slices(batch, SLICE_CHARACTERS):
                totals += counter([t or "" for t in batch[start:end].to_pylist()])
            yield pa.array(totals, pa.int64())

    return df.withColumn(name, count(F.col(text)))


def document_token_counts(spark: SparkSession, base_dir: str, vocabulary_dir: str | None = None,
                          limit: int = 1024) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of ``limit`` tokens."""
    path = os.path.join(vocabulary_dir or os.environ["TOKENIZER_DIR"], VOCABULARY)
    counted = with_token_counts(table(spark, base_dir, "documents").select("doc_id", "text"), path)
    return counted.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > limit).alias("over_limit"),
    )
