"""Byte-level BPE encoding and decoding of texts.

A text is split by a pattern, and each match is encoded on its own.  Within a
match the encoder keeps, for every byte prefix, the one token that the
encoding of that prefix ends with.  A token may follow another only if byte
pair merging would leave both as they are, and of the tokens that end at a
byte exactly one follows the last token of what stands before it.  The work
is linear in the bytes, the tokens are read off backwards, appending goes on
from the stored prefixes, and after an edit only the prefixes near it change.
"""

from __future__ import annotations

import base64
import os
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructField, StructType

from callmetrics.llm.common import table

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
"""Where the rank files' vocabularies divide a text."""

CACHED_WORDS, CACHED_PIECES = 600_000, 150_000
"""Encoded words, and matches of the split pattern, that a Python worker remembers before it starts anew."""

CACHED_PAIRS = 500_000
"""Pairs of tokens for which a Python worker remembers whether they can stand side by side."""


def read_ranks(rank_file: bytes) -> dict[bytes, int]:
    lines = (line.split() for line in rank_file.splitlines() if line)
    return {base64.b64decode(token): int(rank) for token, rank in lines}


class _Apart(dict):
    """For pairs of tokens: whether merging the bytes of both gives these two tokens."""

    def __init__(self, ranks: dict[bytes, int], edges: dict[bytes, tuple]):
        self._ranks, self._edges = ranks, edges

    def __missing__(self, pair: tuple[bytes, bytes]) -> bool:
        if len(self) > CACHED_PAIRS:
            self.clear()
        ranks, never = self._ranks, 1 << 60
        left, right = self._edges[pair[0]][1], self._edges[pair[1]][0]
        i = j = 0
        while True:
            next_left = ranks[left[i + 1]] if i + 1 < len(left) else never
            next_right = ranks[right[j + 1]] if j + 1 < len(right) else never
            across = ranks.get(left[i] + right[j], never)
            # Lower ranks merge first, and of equal ones the leftmost.
            if across < next_left and across <= next_right and across < never:
                found = False
                break
            if next_left == next_right == never:
                found = True
                break
            if next_left <= next_right:
                i += 1
            else:
                j += 1
        self[pair] = found
        return found


class Vocabulary:
    """Tokens by rank, and which tokens byte pair merging leaves side by side.

    ``edges`` has, for each token that merging can make, what stands at its
    left and right end meanwhile, from single bytes to the token itself.
    """

    def __init__(self, rank_file: bytes):
        self.ranks = read_ranks(rank_file)
        self.longest = max(map(len, self.ranks))
        self.edges: dict[bytes, tuple[list[bytes], list[bytes]]] = {}
        for token in sorted(self.ranks, key=len):
            parts = self._parts(token)
            if len(parts) == 1:
                self.edges[token] = ([token], [token])
            elif len(parts) == 2 and parts[0] in self.edges and parts[1] in self.edges:
                self.edges[token] = ([*self.edges[parts[0]][0], token], [*self.edges[parts[1]][1], token])
        self.apart = _Apart(self.ranks, self.edges)

    def _parts(self, token: bytes) -> list[bytes]:
        """The two parts whose merge makes ``token``; more if merging never makes it."""
        parts = [token[i : i + 1] for i in range(len(token))]
        while len(parts) > 2:
            rank, at = min((self.ranks.get(parts[i] + parts[i + 1], 1 << 60), i) for i in range(len(parts) - 1))
            if rank == 1 << 60:
                break
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts


class Prefixes:
    """The encoding of a growing or edited run of bytes, by its prefixes.

    ``last[n]`` is the last token of the first ``n`` bytes.
    """

    def __init__(self, vocabulary: Vocabulary, data: bytes = b""):
        self.vocabulary, self.data, self.last = vocabulary, b"", [b""]
        self.append(data)

    def append(self, data: bytes) -> None:
        self.data += data
        self._extend(len(self.data))

    def _extend(self, stop: int) -> None:
        """Store the last tokens of the prefixes up to ``stop`` bytes."""
        data, last, longest = self.data, self.last, self.vocabulary.longest
        edges, apart = self.vocabulary.edges, self.vocabulary.apart
        for end in range(len(last), stop + 1):
            for start in range(end - 1, end - longest - 1 if end > longest else -1, -1):
                token = data[start:end]
                if token in edges and (not start or apart[last[start], token]):
                    last.append(token)
                    break

    def replace(self, start: int, stop: int, data: bytes) -> int:
        """Put ``data`` in place of bytes ``start`` to ``stop``; returns how many prefixes were encoded again."""
        old, moved = self.last, len(data) - (stop - start)
        self.data = self.data[:start] + data + self.data[stop:]
        self.last = old[: start + 1]
        alike = 0
        for end in range(start + 1, len(self.data) + 1):
            self._extend(end)
            was = end - moved
            alike = alike + 1 if was > stop and old[was] == self.last[end] else 0
            if alike >= self.vocabulary.longest:  # nothing further back has a say in what follows
                self.last += old[was + 1 :]
                return end - start
        return len(self.data) - start

    def tokens(self) -> list[int]:
        out, end = [], len(self.data)
        while end:
            out.append(self.vocabulary.ranks[self.last[end]])
            end -= len(self.last[end])
        return out[::-1]


class _Pieces(dict):
    """Token ids (32-bit integers, packed) by piece of text, encoded when first asked for."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary

    def __missing__(self, piece: str) -> bytes:
        data = piece.encode()
        whole = self.vocabulary.ranks.get(data)
        ids = [whole] if whole is not None else Prefixes(self.vocabulary, data).tokens()
        packed = self[piece] = array("i", ids).tobytes()
        return packed


class _Words(dict):
    """Packed token ids by what stands between two spaces, the space before it included."""

    def __init__(self, encoder: TextEncoder):
        self.encoder = encoder

    def __missing__(self, word: str) -> bytes:
        if not word or word[0].isspace() or word[-1].isspace():
            raise KeyError(word)  # white space of more than one space: the pattern has to see all of it
        packed = self[word] = self.encoder.by_pattern(" " + word)
        return packed


class TextEncoder:
    """Encodes texts, remembering a bounded number of words and pieces.

    With ``words_stand_alone`` the split pattern must end a match before every
    single space that has other characters on both sides and start the next
    one with it, whatever stands further off, as ``SPLIT_PATTERN`` does.
    """

    def __init__(self, rank_file: bytes, pattern: str = SPLIT_PATTERN, words_stand_alone: bool = True):
        self.vocabulary = Vocabulary(rank_file)
        self._split = regex.compile(pattern).findall
        self._pieces, self._words = _Pieces(self.vocabulary), _Words(self)
        self._by_word = words_stand_alone

    def by_pattern(self, text: str) -> bytes:
        return b"".join([self._pieces[piece] for piece in self._split(text)])

    def encode(self, text: str | None) -> bytes:
        """The text's token ids as packed 32-bit integers."""
        first, *rest = (text or "").split(" ") if self._by_word else [text or ""]
        words = self._words
        if rest and first[-1:].isspace():
            words = {}
        try:
            packed = self.by_pattern(first) + b"".join([words[word] for word in rest])
        except KeyError:
            packed = self.by_pattern(text)
        for cache, most in ((self._pieces, CACHED_PIECES), (self._words, CACHED_WORDS)):
            if len(cache) > most:
                cache.clear()
        return packed

    def forget(self, keep: int = 0) -> None:
        """Free the words, pieces and pairs remembered, if there are more than ``keep`` words."""
        if len(self._words) + len(self._pieces) > keep:
            for cache in (self._pieces, self._words, self.vocabulary.apart):
                cache.clear()


@lru_cache(maxsize=2)
def _encoder(rank_file: bytes, pattern: str) -> TextEncoder:
    return TextEncoder(rank_file, pattern, words_stand_alone=pattern == SPLIT_PATTERN)


@lru_cache(maxsize=2)
def _tokens(rank_file: bytes) -> pa.Array:
    by_rank = {rank: token for token, rank in read_ranks(rank_file).items()}
    return pa.array([by_rank.get(i) for i in range(max(by_rank) + 1)], pa.binary())


def _encode(rank_file: bytes, pattern: str, texts: pa.Array) -> pa.Array:
    encoder = _encoder(rank_file, pattern)
    ids = [encoder.encode((text.as_py() or b"").decode("utf-8", "replace")) for text in texts]
    ends = np.cumsum([0, *map(len, ids)]) // 4
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(ids), dtype=np.int32)))


def _decode(rank_file: bytes, lists: pa.Array) -> pa.Array:
    flat = _tokens(rank_file).take(lists.flatten().cast(pa.int32()))
    if flat.null_count:
        raise ValueError("token id outside the vocabulary")
    sizes = np.fromiter((len(x) if x.is_valid else 0 for x in lists), dtype=np.int64, count=len(lists))
    ends = np.concatenate(([0], np.cumsum(sizes)))
    _, offsets, data = flat.buffers()
    # The taken tokens lie one after another: the texts are spans of that buffer.
    at = np.frombuffer(offsets, dtype=np.int32)[: len(flat) + 1][ends] if len(flat) else np.zeros(len(ends), np.int32)
    texts = pa.Array.from_buffers(pa.binary(), len(lists), [None, pa.py_buffer(at.astype(np.int32)), data or pa.py_buffer(b"")])
    return pa.compute.if_else(lists.is_valid(), texts, None)


class Codec:
    """Encodes text columns to token ids and decodes them, by a rank file.

    The file's content (about a megabyte for 50,000 tokens) is broadcast, so
    only the driver needs to see the path.
    """

    def __init__(self, spark: SparkSession, rank_file: str, pattern: str = SPLIT_PATTERN):
        with open(rank_file, "rb") as f:
            self._file = spark.sparkContext.broadcast(f.read())
        self._pattern = pattern

    def encode(self, text: Column) -> Column:
        """``array<int>`` of token ids; empty for null and empty texts.  Bytes that aren't UTF-8 count as replacement characters."""
        file, pattern = self._file, self._pattern

        @F.arrow_udf("array<int>")
        def bpe_encode(texts: pa.Array) -> pa.Array:
            return _encode(file.value, pattern, texts)

        # Said to vary so that Spark doesn't encode once more for each use of the ids.
        return bpe_encode.asNondeterministic()(text.cast("binary"))

    def encode_rows(self, rows: DataFrame, text: str = "text", name: str = "token_ids", portion: int = 512, words: int = 150_000) -> DataFrame:
        """``rows`` with token ids in a column ``name`` instead of ``text``, for work that shares executors with other steps.

        Rows leave the worker in portions, so that memory doesn't grow with the size of Spark's batches, and the
        worker remembers at most about ``words`` words, and none once its rows are done.
        """
        file, pattern, texts = self._file, self._pattern, rows.columns.index(text)

        def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for start in range(0, batch.num_rows, portion):
                    part = batch.slice(start, portion)
                    columns = part.columns
                    columns[texts] = _encode(file.value, pattern, columns[texts])
                    yield pa.RecordBatch.from_arrays(columns, names=names)
                    _encoder(file.value, pattern).forget(keep=words)
            _encoder(file.value, pattern).forget()

        fields = [StructField(name, ArrayType(IntegerType())) if f.name == text else f for f in rows.schema]
        names = [f.name for f in fields]
        return rows.withColumn(text, F.col(text).cast("binary")).mapInArrow(encode, StructType(fields))

    def decode(self, ids: Column) -> Column:
        """The bytes that token ids stand for; null for null, an error for an unknown id."""
        file = self._file

        @F.arrow_udf("binary")
        def bpe_decode(lists: pa.Array) -> pa.Array:
            return _decode(file.value, lists)

        return bpe_decode(ids)

    def round_trip(self, text: Column) -> Column:
        """``struct<ids, decoded>``: token ids and the bytes decoded from them.

        Both steps share a Python worker; as two columns they would take two
        workers for each task, each with its own vocabulary.
        """
        file, pattern = self._file, self._pattern

        @F.arrow_udf("struct<ids:array<int>,decoded:binary>")
        def bpe_round_trip(texts: pa.Array) -> pa.Array:
            ids = _encode(file.value, pattern, texts)
            return pa.StructArray.from_arrays([ids, _decode(file.value, ids)], ["ids", "decoded"])

        return bpe_round_trip.asNondeterministic()(text.cast("binary"))


def default_rank_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def digests(docs: DataFrame, codec: Codec) -> DataFrame:
    """Per document: number of tokens, SHA-256 of the ids (decimal, joined by commas) and of the decoded bytes."""
    return docs.select("doc_id", codec.round_trip(F.col("text")).alias("both")).select("doc_id", "both.*").select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts and digests of every document's encoding and of the text decoded from it."""
    return digests(table(spark, tables_dir, "documents"), Codec(spark, default_rank_file()))
