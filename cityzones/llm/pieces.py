"""SentencePiece encoding and decoding of whole columns by suffix-array matching.

The new words of a batch are joined into one text and its suffixes sorted.  A
binary search finds, for every piece of the vocabulary at once, the range of
suffixes that begin with it; each is an edge from a position over the piece's
length.  Filed by position, the edges answer which neighbours form a piece, and
each word is relaxed along them by joining its best pair again and again.  The
model is a byte-pair model, so this order of joining gives the same pieces as the
model's own library.

A piece never holds a blank after another character, nor a line break, so words
with the blanks before them can be encoded one by one and kept for later texts.
"""

from __future__ import annotations

import heapq
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from cityzones.llm.text import slices

BLANK = "▁"  # stands for a blank in pieces
WORD = re.compile(r"\n| *[^ \n]+| +")
CHARS_AT_ONCE = 1 << 18  # in one suffix array
WORDS_KEPT = 300_000
LONG_WORD = 200  # characters; longer words are joined one at a time
_NONE = np.int64(1) << 31


@dataclass
class Vocabulary:
    """Pieces with their ranks, packed for searching, and what each stands for."""

    ids: np.ndarray  # of the pieces that text can match
    packed: np.ndarray  # their characters' numbers, four in each of four columns
    length: np.ndarray
    rank: np.ndarray  # by id: the best piece has rank 0
    alphabet: np.ndarray  # sorted code points that occur in pieces
    single: np.ndarray  # id of each of them as a piece, or -1
    byte_ids: np.ndarray
    spelled: np.ndarray  # all pieces' bytes, one after another
    begin: np.ndarray  # per id, and one more

    @classmethod
    def read(cls, path: str) -> Vocabulary:
        """Read a byte-pair model with byte fallback from a SentencePiece model file."""
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        every = range(model.get_piece_size())
        texts = [model.id_to_piece(k) for k in every]
        plain = [k for k in every if not (model.is_byte(k) or model.is_control(k) or model.is_unknown(k) or model.is_unused(k))]
        if any("\n" in texts[k] or BLANK in texts[k].lstrip(BLANK) or len(texts[k]) > 16 for k in plain):
            raise ValueError("pieces must keep to one word and 16 characters")
        alphabet = np.array(sorted({ord(c) for k in plain for c in texts[k]}), np.uint32)
        number = {int(c): k + 1 for k, c in enumerate(alphabet)}
        codes = np.zeros((len(plain), 16), np.uint64)
        for row, k in zip(codes, plain, strict=True):
            row[: len(texts[k])] = [number[ord(c)] for c in texts[k]]
        known = {texts[k]: k for k in plain}
        rank = np.empty(len(texts), np.int64)
        rank[sorted(every, key=lambda k: -model.get_score(k))] = np.arange(len(texts))
        bytes_ = {int(texts[k][1:-1], 16): k for k in every if model.is_byte(k)}
        spelled = [bytes([int(texts[k][1:-1], 16)]) if model.is_byte(k) else b"" if model.is_control(k) else texts[k].replace(BLANK, " ").encode() for k in every]
        return cls(
            ids=np.array(plain),
            packed=_pack(codes),
            length=np.array([len(texts[k]) for k in plain]),
            rank=rank,
            alphabet=alphabet,
            single=np.array([known.get(chr(c), -1) for c in alphabet]),
            byte_ids=np.array([bytes_[b] for b in range(256)]),
            spelled=np.frombuffer(b"".join(spelled), np.uint8),
            begin=np.r_[0, np.cumsum([len(x) for x in spelled])],
        )


def _pack(codes: np.ndarray) -> np.ndarray:
    """Rows of 16 character numbers as rows of 4 numbers that sort alike."""
    four = codes.reshape(len(codes), 4, 4)
    return (four[:, :, 0] << np.uint64(48)) | (four[:, :, 1] << np.uint64(32)) | (four[:, :, 2] << np.uint64(16)) | four[:, :, 3]


def find_pieces(vocabulary: Vocabulary, codes: np.ndarray) -> np.ndarray:
    """For each position and length, the rank of the piece that stands there; ``_NONE`` where there is none."""
    n = len(codes)
    c = np.concatenate([codes, np.zeros(16, np.uint64)])
    four = (c[:-3] << np.uint64(48)) | (c[1:-2] << np.uint64(32)) | (c[2:-1] << np.uint64(16)) | c[3:]
    values, place = np.unique(four, return_inverse=True)
    eight = (place[:n].astype(np.int64) << 32) | place[4 : n + 4]
    order = np.argsort(eight)
    suffixes = eight[order]

    def bounds(part: np.ndarray, length: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places among ``values`` of all that begin with the first ``length`` characters of ``part``."""
        rest = (np.uint64(16) * (4 - np.clip(length, 0, 4)).astype(np.uint64)).astype(np.uint64)
        last = np.where(length <= 0, np.uint64(2**64 - 1), part | ((np.uint64(1) << np.minimum(rest, np.uint64(63))) - np.uint64(1)))
        return np.searchsorted(values, part, "left"), np.searchsorted(values, last, "right")

    low, high = bounds(vocabulary.packed[:, 0], vocabulary.length)
    next_low, next_high = bounds(vocabulary.packed[:, 1], vocabulary.length - 4)
    short = vocabulary.length <= 4
    begin = np.searchsorted(suffixes, np.where(short, low << 32, (low << 32) | next_low), "left")
    end = np.searchsorted(suffixes, np.where(short, high << 32, (low << 32) | next_high), "left")
    count = np.where(high > low, np.maximum(end - begin, 0), 0)
    piece = np.repeat(np.arange(len(count)), count)
    at = order[np.arange(len(piece)) - np.repeat(np.cumsum(count) - count - begin, count)]
    for column in (2, 3):  # what of a long piece lies beyond the sorted depth
        beyond = np.flatnonzero(vocabulary.length[piece] > 4 * column)
        size = np.minimum(vocabulary.length[piece[beyond]] - 4 * column, 4)
        cut = np.uint64(16) * (4 - size).astype(np.uint64)
        there = np.append(four, np.zeros(16, np.uint64))[at[beyond] + 4 * column]
        wrong = np.zeros(len(piece), bool)
        wrong[beyond] = (there >> cut) != (vocabulary.packed[piece[beyond], column] >> cut)
        piece, at = piece[~wrong], at[~wrong]
    edges = np.full((n, 17), _NONE, np.int64)
    edges[at, vocabulary.length[piece]] = vocabulary.rank[vocabulary.ids[piece]]
    return edges


def _join_long(edges: np.ndarray, start: int, end: int) -> list[int]:
    """Where the pieces of one long word begin."""
    after = list(range(1, end - start + 1))
    before = list(range(-1, end - start - 1))
    size = end - start

    def pair(k: int) -> tuple[int, int, int] | None:
        j = after[k]
        stop = after[j] if j < size else size
        rank = edges[start + k, stop - k] if j < size and stop - k <= 16 else _NONE
        return (int(rank), k, stop) if rank < _NONE else None

    heap = [p for k in range(size) if (p := pair(k))]
    heapq.heapify(heap)
    gone = bytearray(size)
    while heap:
        rank, k, stop = heapq.heappop(heap)
        if gone[k] or pair(k) != (rank, k, stop):
            continue
        gone[after[k]] = 1
        after[k] = stop
        if stop < size:
            before[stop] = k
        for j in (k, before[k]):
            if j >= 0 and (p := pair(j)):
                heapq.heappush(heap, p)
    return [start + k for k in range(size) if not gone[k]]


def _join(edges: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Where pieces begin in words that begin at ``first``; in each round every word joins its best pair."""
    length = np.diff(first)
    begins = [np.array(_join_long(edges, first[k], first[k + 1]), np.int64) for k in np.flatnonzero(length > LONG_WORD)]
    words = np.flatnonzero((length > 0) & (length <= LONG_WORD))
    size = length[words]
    start = np.repeat(first[words], size) + np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
    word = np.repeat(words, size)
    while len(start):
        new = np.r_[True, word[1:] != word[:-1]]
        stop = np.where(np.r_[new[1:], True], first[word + 1], np.r_[start[1:], 0])
        both = np.r_[stop[1:], 0] - start
        can = ~np.r_[new[1:], True] & (both <= 16)
        rank = np.where(can, edges[start, np.where(can, both, 0)], _NONE)
        key = (rank << 31) | np.arange(len(start))
        heads = np.flatnonzero(new)
        best = np.minimum.reduceat(key, heads)
        open_ = (best >> 31) < _NONE
        active = np.repeat(open_, np.diff(np.r_[heads, len(start)]))
        begins.append(start[~active])
        active[(best[open_] & ((1 << 31) - 1)) + 1] = False  # joined to the symbol before
        start, word = start[active], word[active]
    return np.sort(np.concatenate([np.zeros(0, np.int64), *begins]))


def encode_words(vocabulary: Vocabulary, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Piece ids of all words, and how many each word has."""
    points = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
    points = np.where(points == 32, np.uint32(ord(BLANK)), points)
    first = np.r_[0, np.cumsum([len(x) for x in words])].astype(np.int64)
    number = np.minimum(np.searchsorted(vocabulary.alphabet, points), len(vocabulary.alphabet) - 1)
    known = vocabulary.alphabet[number] == points
    edges = find_pieces(vocabulary, np.where(known, number + 1, 65535).astype(np.uint64))
    begin = _join(edges, first)
    word = np.searchsorted(first, begin, "right") - 1
    size = np.r_[begin[1:], len(points)] - begin
    by_rank = np.empty(len(vocabulary.rank), np.int64)
    by_rank[vocabulary.rank] = np.arange(len(by_rank))
    single = np.where(known[begin], vocabulary.single[number[begin]], -1)
    ids = np.where(size > 1, by_rank[np.minimum(edges[begin, np.minimum(size, 16)], len(by_rank) - 1)], single)
    spelled = np.flatnonzero(ids < 0)  # characters without a piece become their bytes
    if len(spelled):
        spellings = [vocabulary.byte_ids[list(chr(c).encode())] for c in points[begin[spelled]]]
        count = np.ones(len(ids), np.int64)
        count[spelled] = [len(x) for x in spellings]
        word, ids = np.repeat(word, count), np.repeat(ids, count)
        ids[ids < 0] = np.concatenate(spellings)
    return ids.astype(np.int32), np.bincount(word, minlength=len(words))


class _Numbers(dict):
    """Numbers words in the order in which they are first looked up."""

    def __missing__(self, word: str) -> int:
        self[word] = number = len(self)
        return number


class Encoder:
    """Encodes texts and keeps the words it has met, up to ``WORDS_KEPT``."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.forget()

    def forget(self) -> None:
        self.known = _Numbers()
        self.ids, self.count = np.zeros(0, np.int32), np.zeros(0, np.int64)

    def _learn(self, words: list[str]) -> None:
        ids, counts, at = [self.ids], [self.count], 0
        while at < len(words):
            end, size = at, 0
            while end < len(words) and (end == at or size + len(words[end]) <= CHARS_AT_ONCE):
                size += len(words[end])
                end += 1
            more, count = encode_words(self.vocabulary, words[at:end])
            ids.append(more)
            counts.append(count)
            at = end
        self.ids, self.count = np.concatenate(ids), np.concatenate(counts)

    def encode(self, texts: list[str]) -> pa.ListArray:
        if len(self.known) > WORDS_KEPT:
            self.forget()
        known, old = self.known, len(self.known)
        found = [WORD.findall(" " + x.replace(BLANK, " ")) if x else [] for x in texts]
        word = np.fromiter(map(known.__getitem__, chain.from_iterable(found)), np.int64)
        if len(known) > old:
            self._learn(list(islice(known, old, None)))
        count = self.count[word]
        ends = np.r_[0, np.cumsum(count)]
        begin = np.cumsum(self.count) - self.count
        ids = self.ids[np.arange(ends[-1]) + np.repeat(begin[word] - ends[:-1], count)]
        return pa.ListArray.from_arrays(pa.array(ends[np.r_[0, np.cumsum([len(x) for x in found])].astype(int)].astype(np.int32)), pa.array(ids))


def decode(vocabulary: Vocabulary, ids: pa.ListArray) -> list[str]:
    """The texts that the pieces spell, without the blank that encoding puts in front."""
    count = pc.fill_null(pc.list_value_length(ids), 0).to_numpy(zero_copy_only=False)
    flat = ids.flatten().to_numpy(zero_copy_only=False)
    size = np.diff(vocabulary.begin)[flat]
    ends = np.r_[0, np.cumsum(size)]
    data = vocabulary.spelled[np.arange(ends[-1]) + np.repeat(vocabulary.begin[flat] - ends[:-1], size)].tobytes()
    cut = ends[np.r_[0, np.cumsum(count)]]
    return [data[a:b].decode("utf-8", "replace").removeprefix(" ") for a, b in zip(cut[:-1], cut[1:], strict=True)]


def encode_texts(docs: DataFrame, model: str) -> DataFrame:
    """``docs`` with ``piece_ids``, the pieces of ``text``; all columns and rows stay.

    A null or empty text has no pieces.  ``model`` is the path of a SentencePiece
    file, read once by the caller's process and sent to the tasks.
    """
    vocabulary = Vocabulary.read(model)

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(vocabulary)
        for batch in batches:
            for part in slices(batch, "text"):
                pieces = encoder.encode(pc.fill_null(part["text"], "").to_pylist())
                yield pa.RecordBatch.from_arrays([*part.columns, pieces], [*part.schema.names, "piece_ids"])

    rows = docs.drop("piece_ids").withColumn("text", F.col("text").cast("string"))
    return rows.mapInArrow(encoded, StructType([*rows.schema, StructField("piece_ids", ArrayType(IntegerType()))]))


def decode_texts(rows: DataFrame, model: str) -> DataFrame:
    """``rows`` with ``decoded``, the text that ``piece_ids`` spell; null pieces spell nothing."""
    vocabulary = Vocabulary.read(model)

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(decode(vocabulary, part["piece_ids"]), pa.string())], [*part.schema.names, "decoded"])

    rows = rows.drop("decoded")
    return rows.mapInArrow(decoded, StructType([*rows.schema, StructField("decoded", StringType())]))


def default_model() -> str:
    """The SentencePiece model in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def document_pieces(spark: SparkSession, data_dir: str, model: str | None = None) -> DataFrame:
    """All documents as piece ids, and whether decoding them gives the text back."""
    model = model or default_model()
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    rows = decode_texts(encode_texts(docs, model), model)
    text = F.translate(F.coalesce("text", F.lit("")), BLANK, " ")
    return rows.select("doc_id", F.size("piece_ids").alias("n_pieces"), (F.col("decoded") == text).alias("restored"), "piece_ids")
