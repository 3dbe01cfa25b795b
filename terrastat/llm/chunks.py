"""Splitting texts as byte-level tokenizers do, with repeated words handled once.

Byte-level BPE vocabularies cut a text with one pattern and encode every piece on its
own. Most of a corpus consists of the same few million words, so a task remembers
what each word became and only works on words it has not met yet.
"""

from __future__ import annotations

import functools
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import chain
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute
import regex

#: The split pattern of the byte-level vocabularies.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_PIECES = regex.compile(SPLIT_PATTERN)
#: Marks the first chunk of a text, which no space precedes. No valid text holds it.
_FIRST = "\ud800"


def pieces(text: str) -> list[str]:
    """The pieces of a text that a byte-level vocabulary encodes separately."""
    return _PIECES.findall(text)


def slices(lengths: Sequence[int], most: int) -> Iterator[tuple[int, int]]:
    """Consecutive index ranges whose lengths add up to about ``most``, so that memory
    does not depend on how many rows an Arrow batch holds. One longer row stands alone."""
    start = total = 0
    for i, n in enumerate(lengths):
        if total and total + n > most:
            yield start, i
            start, total = i, 0
        total += n
    if start < len(lengths):
        yield start, len(lengths)


def text_slices(texts: pa.Array, most: int) -> Iterator[tuple[int, int]]:
    """``slices`` of an Arrow array of texts by their characters."""
    return slices(pa.compute.utf8_length(texts).fill_null(0).to_pylist(), most)


@functools.lru_cache(maxsize=1)
def held(build: Callable[..., Any], *given: Any) -> Any:
    """``build(*given)``, kept for the next tasks of this process until it is asked for
    anything else, so that a worker never holds the tables of two operators."""
    return build(*given)


class ChunkMemory:
    """Encodes texts piece by piece, each distinct piece and space-delimited chunk once.

    The split pattern always cuts before a space that follows a non-space character,
    so the pieces of `` word`` do not depend on its neighbours. Only runs of white
    space can reach across a space; a text with a chunk that is empty or ends in white
    space is therefore split as a whole.

    ``encode`` takes a list of pieces and returns bytes for each, which are joined for a
    text, or with ``numbers`` a number, which are added up. Values are remembered in two
    generations of about ``limit`` strings: when the younger one is full, the older one is
    forgotten, but for what is met again. That changes no result.

    ``encode_spaced``, if given, encodes space-delimited chunks at once, each with the space
    before it, so that they need not be cut into pieces here.
    """

    def __init__(self, encode: Callable[[list[str]], Sequence[Any]], numbers: bool = False, limit: int = 200_000,
                 encode_spaced: Callable[[list[str]], Sequence[Any]] | None = None):
        self.encode, self.numbers, self.limit, self.encode_spaced = encode, numbers, limit, encode_spaced
        self.join: Callable[[Iterable[Any]], Any] = sum if numbers else b"".join
        self.known: dict[str, Any] = {}  # a string without the space before it, or with _FIRST where none is
        self.older: dict[str, Any] = {}

    def __call__(self, texts: list[str]) -> list[Any]:
        """The joined value of each text. Python looks at distinct chunks only; Arrow cuts the
        texts and puts their values together."""
        rows = pa.compute.split_pattern(pa.array(texts, pa.string()), " ")
        found = rows.values.dictionary_encode()
        places, starts = found.indices.to_numpy().copy(), rows.offsets.to_numpy()
        chunks = found.dictionary.to_numpy(zero_copy_only=False).tolist()
        heads: dict[str, int] = {}
        places[starts[:-1]] = [heads.setdefault(chunks[i], len(chunks) + len(heads)) for i in places[starts[:-1]].tolist()]
        chunks += [_FIRST + head for head in heads]
        if len(self.known) > self.limit:
            self.known, self.older = {}, self.known
        self.learn(set(chunks))
        values = list(map(self.known.get, chunks))
        unclear = np.fromiter((v is None for v in values), bool, len(values))[places]
        out = self.joined(values, places, starts)
        if unclear.any():
            whole = np.unique(np.searchsorted(starts, np.flatnonzero(unclear), side="right") - 1).tolist()
            for i, value in zip(whole, self.values([texts[i] for i in whole]), strict=True):
                out[i] = value
        return out

    def joined(self, values: list[Any], places: np.ndarray, starts: np.ndarray) -> list[Any]:
        """The values at ``places``, put together for each range between two ``starts``."""
        if self.numbers:
            sums = np.cumsum(np.array([v or 0 for v in values], np.int64)[places])
            return np.diff(np.concatenate([[0], sums])[starts]).tolist()
        parts = pa.array(values, pa.large_binary()).fill_null(b"").take(pa.array(places))
        return pa.compute.binary_join(pa.ListArray.from_arrays(pa.array(starts), parts), pa.scalar(b"", parts.type)).to_pylist()

    def learn(self, chunks: set[str]) -> None:
        """Find the values of all chunks that do not depend on what stands beside them."""
        fresh = self.unknown(chunks)
        if self.encode_spaced:
            spaced = [c for c in fresh if c and c[0] != _FIRST and not c[-1].isspace()]
            self.known.update(zip(spaced, self.encode_spaced(spaced), strict=True))
            fresh.difference_update(spaced)
        words = [c for c in fresh if c.isalpha()]  # one piece each
        others = [c for c in fresh if c and not c.isalpha() and not c[-1].isspace()]
        self.known.update(zip(others, self.values([as_text(c) for c in others], words), strict=True))

    def unknown(self, strings: set[str]) -> set[str]:
        """Those of ``strings`` that have no value yet, after looking at the older generation."""
        fresh = strings.difference(self.known)
        again = self.older.keys() & fresh
        self.known.update((s, self.older[s]) for s in again)
        return fresh - again

    def values(self, strings: list[str], words: Iterable[str] = ()) -> list[Any]:
        """The joined value of each string's pieces. ``words`` are single pieces to learn as well."""
        parts = [[p[1:] if p[0] == " " and not p[-1].isspace() else _FIRST + p for p in pieces(s)] for s in strings]
        fresh = list(self.unknown(set(chain(words, chain.from_iterable(parts)))))
        if fresh:
            self.known.update(zip(fresh, self.encode([as_text(s) for s in fresh]), strict=True))
        value = self.known.__getitem__
        return [self.join(map(value, row)) for row in parts]


def as_text(chunk: str) -> str:
    """A remembered string as it stands in a text."""
    return chunk[1:] if chunk[0] == _FIRST else " " + chunk
