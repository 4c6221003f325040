"""Byte-level BPE encoding and decoding by dynamic programming over prefixes.

For any byte string exactly one token can end its encoding.  That last token is
stored for every prefix of the string, so an encoding is read off backwards and
a longer string only adds prefixes.
"""

from __future__ import annotations

import base64
import os
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, StructField, StructType

# How the vocabularies split a text before encoding each match by itself.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# Entries that each of an encoder's tables holds before it starts afresh.
REMEMBERED = 700_000
# Words go by generations of this many: one that is not met again during the next generation is forgotten.
REMEMBERED_WORDS = 200_000
TEXTS_AT_A_TIME = 500


class BytePairEncoder:
    """Encodes and decodes with a vocabulary of token bytes and their ranks, which are the ids."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        # Finds all tokens in a string; those that end at one place come longest first.
        self.finder = ahocorasick.Automaton()
        for token, rank in ranks.items():
            self.finder.add_word(token.decode("latin-1"), (len(token), rank))
        self.finder.make_automaton()
        self.pieces = regex.compile(SPLIT_PATTERN)
        # A single space between two other characters always begins a match, so a text can be cut there.
        self.cut = regex.compile(r"(?<=\S) (?=\S)")
        self.beside: dict[tuple[int, int], bool] = {}
        self.edges: dict[tuple[bytes, int], list[tuple[bytes, int]]] = {}
        self.words: dict[str, bytes] = {}
        self.older_words: dict[str, bytes] = {}

    def encode(self, text: str) -> list[int]:
        return [x for piece in self.pieces.findall(text) for x in self.encode_piece(piece.encode())]

    def encode_column(self, texts: pa.Array) -> pa.ListArray:
        """The ids of each text; each distinct word is encoded once."""
        texts = texts.fill_null("")
        words = pc.split_pattern(texts, " ")
        coded = words.flatten().dictionary_encode()
        distinct, ends = coded.dictionary.to_pylist(), words.offsets.to_numpy() - words.offsets[0].as_py()
        # A text where a space has white space beside it can't be cut at each space: it is encoded whole, in place of its first word.
        opens = np.array([word[:1].isspace() or not word for word in distinct], bool)
        closes = np.array([word[-1:].isspace() or not word for word in distinct], bool)
        place, first, last = coded.indices.to_numpy().astype(np.int64), ends[:-1], ends[1:] - 1
        bad = opens[place] | closes[place]
        bad[first] = closes[place[first]] & (first != last)
        bad[last] = np.where(first != last, opens[place[last]], False)
        whole = np.add.reduceat(bad, first) > 0 if len(first) else bad
        starts = [text.as_py() if w else distinct[place[at]] for text, at, w in zip(texts, first, whole)]
        place[np.repeat(whole, np.diff(ends))] = len(distinct) + len(starts)
        place[first] = len(distinct) + np.arange(len(starts))
        packed = [*self._packed_words(distinct), *(array("i", self.encode(start)).tobytes() for start in starts), b""]
        bounds = np.cumsum([0, *map(len, packed)]) // 4
        taken = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), np.frombuffer(b"".join(packed), np.int32)).take(pa.array(place))
        return pa.ListArray.from_arrays(taken.offsets.take(pa.array(ends)), taken.values)

    def _packed_words(self, words: list[str]) -> list[bytes]:
        """The ids of each word with a space before it, as 32-bit integers."""
        if len(self.words) > REMEMBERED_WORDS:
            self.words, self.older_words = {}, self.words
        known, older = self.words, self.older_words
        for word in words:
            if word not in known:
                known[word] = older[word] if word in older else array("i", self.encode(" " + word)).tobytes()
        return [known[word] for word in words]

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))

    def replace(self, text: str, ids: list[int], start: int, stop: int, new: str) -> list[int]:
        """Ids of ``text`` with ``text[start:stop]`` replaced by ``new``, given its present ``ids``.

        Only what lies around the edit is encoded again.  To append, replace
        the empty range at the end.
        """
        begin = max((m.start() for m in self.cut.finditer(text, 0, start) if m.start() + 1 < start), default=0)
        after = next((m.start() for m in self.cut.finditer(text, stop) if m.start() > stop), len(text))
        ends = list(accumulate((len(self.tokens[x]) for x in ids), initial=0))
        keep, resume = ends.index(len(text[:begin].encode())), ends.index(len(text[:after].encode()))
        return ids[:keep] + self.encode(text[begin:start] + new + text[stop:after]) + ids[resume:]

    def encode_piece(self, piece: bytes) -> list[int]:
        """Encode one match of the split pattern; a match that is a token is that token."""
        if piece in self.ranks:
            return [self.ranks[piece]]
        last, beside, done = [-1] * (len(piece) + 1), self.beside, -1
        for place, (size, rank) in self.finder.iter(piece.decode("latin-1")):
            if place == done:
                continue
            left = last[place + 1 - size]
            fits = size == place + 1 or beside.get((left, rank))
            if fits or (fits is None and self._fits(left, rank)):
                last[place + 1], done = rank, place
        ids, end = [], len(piece)
        while end:
            ids.append(last[end])
            end -= len(self.tokens[last[end]])
        return ids[::-1]

    def _fits(self, left: int, right: int) -> bool:
        """Whether ``right`` can follow ``left`` in an encoding: no merge across their border comes first.

        A merge across the border joins a token on the way to ``left`` with one
        on the way to ``right``, before either is merged further on its own side.
        """
        if len(self.beside) >= REMEMBERED:
            self.beside.clear()
        never = len(self.ranks)
        fits = self.beside[left, right] = not any(
            (rank := self.ranks.get(a + b, never)) < until_a and rank <= until_b and rank < never
            for a, until_a in self._edge(self.tokens[left], -1)
            for b, until_b in self._edge(self.tokens[right], 0)
        )
        return fits

    def _edge(self, token: bytes, side: int) -> list[tuple[bytes, int]]:
        """The tokens that stand at one end of ``token`` while it is merged, each with the rank of the merge that ends it."""
        edge = self.edges.get((token, side))
        if edge is None:
            edge, until, part = [], len(self.ranks), token
            while part:
                edge.append((part, until))
                until, part = self.ranks[part], self._halves(part)[side] if len(part) > 1 else b""
            self.edges[token, side] = edge
        return edge

    def _halves(self, token: bytes) -> list[bytes]:
        """The two tokens whose merge makes ``token``."""
        parts = [token[i : i + 1] for i in range(len(token))]
        while len(parts) > 2:
            _, i = min((self.ranks.get(a + b, len(self.ranks)), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return parts


@lru_cache(maxsize=2)
def _encoder(rank_file: bytes) -> BytePairEncoder:
    return BytePairEncoder({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_file.splitlines())})


def read_ranks(spark: SparkSession, path: str | None = None) -> bytes:
    """Read a rank file (a base64 token and its rank on each line).

    ``path`` may lie in any store that Spark reads; by default it is the
    multilingual vocabulary in the folder that TOKENIZER_DIR names.
    """
    if path is None:
        path = "file://" + os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    if path.startswith("file://"):
        with open(path.removeprefix("file://"), "rb") as file:
            return file.read()
    return bytes(spark.read.format("binaryFile").load(path).select("content").first()[0])


def encode_texts(docs: DataFrame, rank_file: bytes, text_column: str = "text", ids_column: str = "token_ids") -> DataFrame:
    """Add the token ids of each whole text; a null text counts as empty and has none.

    Replaces ``ids_column`` if it is there.  The vocabulary (under a megabyte) is
    broadcast once; each Python worker keeps bounded tables of what it has encoded.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(rank_file)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(ranks.value)
        for rows in _slices(batches):
            yield _with_column(rows, ids_column, encoder.encode_column(rows.column(text_column)))

    return docs.mapInArrow(encode, _schema_with(docs, StructField(ids_column, ArrayType(IntegerType(), False))))


def decode_ids(docs: DataFrame, rank_file: bytes, ids_column: str = "token_ids", bytes_column: str = "decoded") -> DataFrame:
    """Add the bytes that each row's token ids stand for; null ids count as none.

    Replaces ``bytes_column`` if it is there.  An id outside the vocabulary fails the job.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(rank_file)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _encoder(ranks.value).tokens
        tokens = pa.array([known.get(i) for i in range(max(known) + 1)], pa.large_binary())
        for rows in _slices(batches):
            ids = rows.column(ids_column)
            joined = tokens.take(ids.flatten())
            if joined.null_count:
                raise ValueError("an id lies outside the vocabulary")
            # The taken tokens lie one after the other, so a text is the stretch of all its tokens.
            ends = np.cumsum([0, *pc.fill_null(pc.list_value_length(ids), 0).to_numpy()])
            places = np.frombuffer(joined.buffers()[1], np.int64)[ends] if len(joined) else ends
            texts = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(rows), [None, pa.py_buffer(places), joined.buffers()[2]])
            yield _with_column(rows, bytes_column, texts.cast(pa.binary()))

    return docs.mapInArrow(decode, _schema_with(docs, StructField(bytes_column, BinaryType())))


def encoding_digests(docs: DataFrame, rank_file: bytes) -> DataFrame:
    """Encode and decode every text: ``doc_id``, ``n_tokens``, and SHA-256 of the ids and of the decoded bytes."""
    coded = decode_ids(encode_texts(docs.select("doc_id", "text"), rank_file).drop("text"), rank_file)
    return coded.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, TEXTS_AT_A_TIME):
            yield batch.slice(start, TEXTS_AT_A_TIME)


def _with_column(rows: pa.RecordBatch, name: str, values: pa.Array) -> pa.RecordBatch:
    kept = [(n, c) for n, c in zip(rows.schema.names, rows.columns) if n != name]
    return pa.RecordBatch.from_arrays([c for _, c in kept] + [values], [n for n, _ in kept] + [name])


def _schema_with(docs: DataFrame, field: StructField) -> StructType:
    return StructType([f for f in docs.schema if f.name != field.name] + [field])
