"""Byte-level BPE encoding and decoding by dynamic programming over prefixes.

For every prefix of a byte string exactly one token can end its encoding: the
one that, set after the last token of the shorter prefix, survives the merge
rules. Storing that token for each prefix gives the whole encoding by walking
back, makes appending exact, and lets an edit recompute only the prefixes near
it.

Defined cases: a null text is an empty text and has no tokens; very long words
take time in proportion to their length; null ids decode to no bytes; rows,
ids and other columns are carried along unchanged, so repeated rows stay
repeated and an empty table stays empty.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.llm.tables import ROWS_HELD, text_values

#: Pieces that merges never cross, as the public rank files expect them.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Words whose ids a worker remembers before it starts afresh.
REMEMBERED = 300_000
#: Lengths of the tokens that any string may end in.
SHORTEST = (3, 2, 1)
#: Bytes up to which a piece's prefixes are remembered across words.
SHORT = 48


class SpaceRun(Exception):
    """A text where white space follows a space cannot be cut at its spaces."""


class Words(dict):
    """Ids of words; one that is asked for the first time is encoded and remembered."""

    def __init__(self, encode):
        super().__init__()
        self.encode = encode

    def __missing__(self, word: bytes) -> bytes:
        ids = self[word] = self.encode(word)
        return ids


class Decoder:
    """The bytes that token ids stand for under a table of merge ranks (token bytes to id)."""

    def __init__(self, ranks: dict[bytes, int]):
        by_id = sorted(ranks, key=ranks.get)
        self.sizes = np.zeros(max(ranks.values(), default=-1) + 1, np.int64)
        self.sizes[[ranks[t] for t in by_id]] = [len(t) for t in by_id]
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.bytes = np.frombuffer(b"".join(by_id), np.uint8)

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes that an array of ids stands for."""
        sizes = self.sizes[ids]
        at = np.repeat(self.starts[ids] - (np.cumsum(sizes) - sizes), sizes)
        return self.bytes[at + np.arange(len(at))].tobytes()


class Encoder(Decoder):
    """Tokens of byte strings under a table of merge ranks."""

    def __init__(self, ranks: dict[bytes, int], split: str = SPLIT):
        super().__init__(ranks)
        self.ranks = ranks
        self.split = split
        self.pieces = regex.compile(split)
        self.packed = {t: np.int32(i).tobytes() for t, i in ranks.items()}
        self.edges: dict[bytes, tuple[list[bytes], list[bytes]]] = {}
        self.tokens = {i: t for t, i in self.packed.items()}
        self.fits: dict[bytes, bool] = {}
        self.known: dict[bytes, bytes] = {}
        self.words = Words(self._encode_cut)
        self.spaced: dict[str, bytes] = {}
        self.longest = max(map(len, ranks), default=0)
        lengths: dict[bytes, set[int]] = {}
        for token in ranks:
            lengths.setdefault(token[-4:], {1, 2, 3}).add(len(token))
        #: Token lengths, longest first, by the four bytes that a string ends in.
        self.lengths = {end: tuple(sorted(sizes, reverse=True)) for end, sizes in lengths.items() if len(end) == 4}

    def __reduce__(self):
        return Encoder, (self.ranks, self.split)

    def _edges(self, token: bytes) -> tuple[list[bytes], list[bytes]]:
        """What stands at the left and at the right end of a token while it is merged."""
        if (known := self.edges.get(token)) is None:
            parts = [token[i : i + 1] for i in range(len(token))]
            while len(parts) > 2:
                at = min(range(len(parts) - 1), key=lambda i: self.ranks.get(parts[i] + parts[i + 1], 1 << 60))
                parts[at : at + 2] = [parts[at] + parts[at + 1]]
            inner = len(parts) > 1
            known = self.edges[token] = (
                [*(self._edges(parts[0])[0] if inner else ()), token],
                [*(self._edges(parts[-1])[1] if inner else ()), token],
            )
        return known

    def follows(self, left: bytes, right: bytes) -> bool:
        """Whether ``left`` then ``right`` is how their joint bytes are encoded.

        It isn't if, while both are being merged, what stands on either side
        of the border would be merged first.
        """
        ranks, never, known = self.ranks, 1 << 60, None
        ends, heads = iter(self._edges(left)[1]), iter(self._edges(right)[0])
        end, head = next(ends), next(heads)
        next_end, next_head = next(ends, None), next(heads, None)
        while known is None:
            end_at, head_at = ranks.get(next_end, never), ranks.get(next_head, never)
            across = ranks.get(end + head, never)
            if across < end_at and across <= head_at and across < never:
                known = False
            elif end_at == head_at == never:
                known = True
            elif end_at <= head_at:
                end, next_end = next_end, next(ends, None)
            else:
                head, next_head = next_head, next(heads, None)
        self.fits[self.packed[left] + self.packed[right]] = known
        return known

    def prefix(self, data: bytes) -> bytes:
        """Ids of ``data``, packed as 32-bit integers; the last one is the token that ends its encoding.

        They are remembered for ``data`` and for the shorter prefixes they rest on.
        """
        size, packed, known, fits = len(data), self.packed, self.known, self.fits
        for length in self.lengths.get(data[-4:], SHORTEST):
            token = packed.get(data[-length:])
            if token and length <= size:
                if length == size:
                    ids = token
                    break
                before = known.get(data[:-length]) or self.prefix(data[:-length])
                fit = fits.get(before[-4:] + token)
                if fit or fit is None and self.follows(self.tokens[before[-4:]], data[-length:]):
                    ids = before + token
                    break
        known[data] = ids
        return ids

    def encode_piece(self, data: bytes) -> bytes:
        """Ids of a string that merges may cross throughout, as packed 32-bit integers."""
        if len(data) > SHORT:
            return self.packed.get(data) or b"".join([self.packed[t] for t in Prefixes(self, data).tokens()])
        return self.known.get(data) or self.prefix(data)

    def encode_word(self, word: bytes) -> bytes:
        """Ids of one word with the space before it."""
        text = word.decode()
        letters = text[1:] if text[0] == " " else text
        if letters.isalpha():
            return self.encode_piece(word)
        if letters[:-1].isalpha() and letters[-1] in ".,":
            return self.encode_piece(word[:-1]) + self.packed[word[-1:]]
        return b"".join([self.encode_piece(p.encode()) for p in self.pieces.findall(text)])

    def encode(self, text: bytes) -> np.ndarray:
        """Ids of a whole text: each piece of the split pattern is encoded by itself.

        No piece crosses the start of a space that a word follows, so texts
        are cut there and every distinct word is encoded once.
        """
        if not text:
            return np.empty(0, np.int32)
        for known in (self.words, self.spaced, self.known):
            if len(known) > REMEMBERED:
                known.clear()
        if len(self.fits) > 4 * REMEMBERED:
            self.fits.clear()
        parts = text.replace(b" ", b"\0 ").split(b"\0") if b"\0" not in text else [text]
        try:
            return np.frombuffer(b"".join(map(self.words.__getitem__, parts)), np.int32)
        except SpaceRun:
            return self._encode_spaced(text)

    def _encode_cut(self, part: bytes) -> bytes:
        """Ids of a part of a text that was cut before each space."""
        if part[:1] == b" " and not part[1:].decode()[:1].strip():
            raise SpaceRun
        return self.encode_word(part) if part else b""

    def _encode_spaced(self, text: bytes) -> np.ndarray:
        """Like ``encode``, for texts where white space follows a space."""
        spaced, out = self.spaced, []
        for part in regex.findall(r" ?\S+|\s+(?!\S)|\s+", text.decode()):
            ids = spaced.get(part)
            if ids is None:
                ids = spaced[part] = self.encode_word(part.encode())
            out.append(ids)
        return np.frombuffer(b"".join(out), np.int32)

    def forget(self) -> None:
        """Give back the memory of all that was remembered."""
        for known in (self.words, self.spaced, self.known, self.fits):
            known.clear()


class Prefixes:
    """A byte string with the last token of each of its prefixes.

    The string is encoded as one piece: callers that split texts keep one
    table for each piece.
    """

    def __init__(self, encoder: Encoder, data: bytes = b""):
        self.encoder = encoder
        self.data = b""
        self.last = [b""]
        self.append(data)

    def append(self, more: bytes) -> Prefixes:
        """Add bytes at the end; what is stored stays valid."""
        start, self.data = len(self.data), self.data + more
        for end in range(start + 1, len(self.data) + 1):
            self.last.append(self._token_at(end))
        return self

    def replace(self, start: int, stop: int, new: bytes) -> int:
        """Put ``new`` in place of bytes ``start`` to ``stop``; returns how many prefixes were redone.

        A prefix depends on at most the longest token's length of entries
        before it, so once that many in a row come out as before, so do the rest.
        """
        old, shift = self.last, len(new) - (stop - start)
        self.data = self.data[:start] + new + self.data[stop:]
        self.last, same = old[: start + 1], 0
        for end in range(start + 1, len(self.data) + 1):
            token = self._token_at(end)
            self.last.append(token)
            same = same + 1 if end > start + len(new) and token == old[end - shift] else 0
            if same > self.encoder.longest:
                self.last += old[end - shift + 1 :]
                return end - start
        return len(self.data) - start

    def _token_at(self, end: int) -> bytes:
        for length in self.encoder.lengths.get(self.data[max(0, end - 4) : end], SHORTEST):
            start, token = end - length, self.data[max(0, end - length) : end]
            if start >= 0 and token in self.encoder.ranks and (not start or self._follows(self.last[start], token)):
                return token
        raise ValueError("the vocabulary lacks single bytes")

    def _follows(self, left: bytes, right: bytes) -> bool:
        known = self.encoder.fits.get(self.encoder.packed[left] + self.encoder.packed[right])
        return self.encoder.follows(left, right) if known is None else known

    def tokens(self) -> list[bytes]:
        """The encoding of the whole string, as the tokens' bytes."""
        tokens, end = [], len(self.data)
        while end:
            tokens.append(self.last[end])
            end -= len(self.last[end])
        return tokens[::-1]


def read_ranks(path: str) -> dict[bytes, int]:
    """A rank file: one base64 token and its id per line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(i) for token, i in map(bytes.split, lines)}


def _encoded(encoder: Encoder, texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Token ids of each text, for few texts at a time; the encoder forgets the words of each batch."""
    for text in texts:
        for start in range(0, len(text), ROWS_HELD):
            ids, ends = bytearray(), [0]
            for t in text_values(text.slice(start, ROWS_HELD)):
                ids += encoder.encode(t).data
                ends.append(len(ids) // 4)
            flat = pa.Array.from_buffers(pa.int32(), ends[-1], [None, pa.py_buffer(ids)])
            yield pa.ListArray.from_arrays(pa.array(ends, pa.int32()), flat)
        encoder.forget()


def _decoded(decoder: Decoder, ids: pa.Array) -> pa.Array:
    """The bytes that each list of ids stands for; a null list stands for none."""
    data, ends, nothing = bytearray(), [0], np.empty(0, np.int32)
    for row in ids:
        data += decoder.decode(row.values.to_numpy() if row.is_valid else nothing)
        ends.append(len(data))
    offsets = pa.py_buffer(np.array(ends, np.int32))
    return pa.Array.from_buffers(pa.binary(), len(ids), [None, offsets, pa.py_buffer(data)])


def encode_texts(docs: DataFrame, ranks: dict[bytes, int], *, text_col: str = "text", ids_col: str = "ids") -> DataFrame:
    """``docs`` with the token ids of every whole text as an array column."""
    shared = docs.sparkSession.sparkContext.broadcast(Encoder(ranks))

    @F.arrow_udf("array<int>")
    def encode(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return _encoded(shared.value, texts)

    return docs.withColumn(ids_col, encode(F.col(text_col)))


def decode_ids(docs: DataFrame, ranks: dict[bytes, int], *, ids_col: str = "ids", bytes_col: str = "decoded") -> DataFrame:
    """``docs`` with the bytes that the token ids stand for as a binary column."""
    shared = docs.sparkSession.sparkContext.broadcast(Decoder(ranks))

    @F.arrow_udf("binary")
    def decode(ids: pa.Array) -> pa.Array:
        return _decoded(shared.value, ids)

    return docs.withColumn(bytes_col, decode(F.col(ids_col)))


def encode_and_decode(docs: DataFrame, ranks: dict[bytes, int], *, text_col: str = "text") -> DataFrame:
    """``docs`` with ``ids`` and the bytes that they decode to as ``decoded``.

    One call does both, as Spark would encode a second time to feed a decoder
    while the ids are also kept.
    """
    shared = docs.sparkSession.sparkContext.broadcast(Encoder(ranks))

    @F.arrow_udf("struct<ids:array<int>,decoded:binary>")
    def both(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for ids in _encoded(shared.value, texts):
            yield pa.StructArray.from_arrays([ids, _decoded(shared.value, ids)], names=["ids", "decoded"])

    found = both(F.col(text_col))
    return docs.withColumns({"ids": found["ids"], "decoded": found["decoded"]})
