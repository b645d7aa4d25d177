"""Pack documents into training sequences along a space-filling curve.

Every document becomes a point of a few dimensions: the mean of a random
vector per hashed token.  Sorting by the point's place on a Hilbert curve puts
documents of similar wording side by side, and consecutive ones fill the
sequences, cut wherever a sequence is full, so none is padded.  Each
range of the curve is packed by one task.  Its last tokens go to sequences
whose lengths are powers of two, which need no padding either.
"""

from collections import deque
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadwatch.llm.common import id_and_text, read_table
from roadwatch.llm.word_tokens import ID_TYPE, TEXTS_AT_ONCE, tokenizer_file, word_encoder

SEQUENCE_TOKENS = 4096
END_ID = 2
DIMENSIONS = 4
AXIS_BITS = 10
TIE_BITS = 20
HASHED_TOKENS = 1 << 16
RANGE_DOCUMENTS = 5000
RANGE_SAMPLE = 30
SAMPLE_DOCUMENTS = 50_000
PIECES = ("doc_id string, start bigint, length bigint, ids binary, doc_tokens bigint, "
          "sequence_id bigint, offset bigint")


def hilbert_index(points: np.ndarray, bits: int) -> np.ndarray:
    """Place on the Hilbert curve of integer points (rows) of ``bits`` bits per axis."""
    axes = points.T.astype(np.int64).copy()
    for bit in range(bits - 1, 0, -1):  # undo the turns of each level, coarsest first
        half = (1 << bit) - 1
        for axis in axes:
            swap = np.where(axis >> bit & 1, 0, (axes[0] ^ axis) & half)
            flip = np.where(axis >> bit & 1, half, 0)
            axes[0] ^= swap | flip
            axis ^= swap
    for i in range(1, len(axes)):
        axes[i] ^= axes[i - 1]
    turn = np.zeros_like(axes[0])
    for bit in range(bits - 1, 0, -1):
        turn ^= np.where(axes[-1] >> bit & 1, (1 << bit) - 1, 0)
    axes ^= turn
    place = np.zeros_like(turn)
    for bit in range(bits - 1, -1, -1):
        for axis in axes:
            place = place << 1 | (axis >> bit & 1)
    return place


def curve_places(ids: list[np.ndarray]) -> np.ndarray:
    """Place on the curve for the token ids of each document; 0 dimensions of
    an empty document put it at the centre."""
    directions = np.random.default_rng(7).standard_normal((HASHED_TOKENS, DIMENSIONS))
    points = np.array([directions[i % HASHED_TOKENS].mean(axis=0) if len(i) else
                       np.zeros(DIMENSIONS) for i in ids]).reshape(len(ids), DIMENSIONS)
    points /= np.maximum(np.linalg.norm(points, axis=1, keepdims=True), 1e-12)
    return hilbert_index(((points + 1) / 2 * ((1 << AXIS_BITS) - 1)).astype(np.int64), AXIS_BITS)


class SequenceFiller:
    """Lays a stream of documents into sequences of exactly ``size`` tokens."""

    def __init__(self, size: int):
        self.size, self.held, self.waiting = size, 0, deque()

    def add(self, doc_id: str | None, ids: np.ndarray) -> Iterator[list[tuple]]:
        """Sequences that this document completes, as lists of pieces."""
        self.waiting.append((doc_id, ids, 0))
        self.held += len(ids)
        while self.held >= self.size:
            yield self._take(self.size)

    def finish(self) -> Iterator[list[tuple]]:
        """The tokens left, in sequences whose lengths are powers of two."""
        while self.held:
            yield self._take(1 << self.held.bit_length() - 1)

    def _take(self, size: int) -> list[tuple]:
        self.held -= size
        pieces, offset = [], 0
        while offset < size:
            doc_id, ids, start = self.waiting.popleft()
            length = min(len(ids) - start, size - offset)
            pieces.append((doc_id, start, length, ids[start:start + length].tobytes(),
                           len(ids), offset))
            offset += length
            if start + length < len(ids):
                self.waiting.appendleft((doc_id, ids, start + length))
        return pieces


def pack_documents(docs: DataFrame, definition: str, size: int = SEQUENCE_TOKENS,
                   end_id: int = END_ID, range_documents: int = RANGE_DOCUMENTS) -> DataFrame:
    """Pieces of all ``docs`` (``doc_id``, ``text``) in sequences of ``size`` tokens.

    A document's tokens are those of its text by the tokenizer ``definition``,
    then ``end_id``; null and empty texts have only that one.  Per piece:
    ``doc_id``, ``start`` (tokens of its document before it), ``length``,
    ``ids`` (unsigned little-endian 32-bit), ``doc_tokens``, ``sequence_id`` and
    ``offset`` in the sequence.  A null or repeated ``doc_id`` is carried
    along.  The ranges' bounds come from a sample of about
    ``RANGE_SAMPLE`` documents a range, at most ``SAMPLE_DOCUMENTS``, and decide only
    how evenly tasks are loaded.
    Equal documents are told apart by a hash of ``doc_id``, so a large group of
    copies spreads over several ranges.
    """
    def tokenize(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode, end = word_encoder(definition), np.array([end_id], ID_TYPE).tobytes()
        for frame in frames:
            for at in range(0, len(frame), TEXTS_AT_ONCE):
                rows = frame.iloc[at:at + TEXTS_AT_ONCE]
                ids = encode(rows["text"].tolist())
                places = (curve_places([np.frombuffer(i, ID_TYPE) for i in ids]) << TIE_BITS
                          | rows["tie"].to_numpy())
                yield pd.DataFrame({"doc_id": rows["doc_id"], "ids": [i + end for i in ids], "place": places,
                                    "range": np.searchsorted(bounds, places, side="right")})

    texts = id_and_text(docs).withColumn("tie", F.pmod(F.xxhash64("doc_id"), F.lit(1 << TIE_BITS)))
    schema = "doc_id string, ids binary, place bigint, range int"
    total = docs.count()
    ranges = max(1, total // range_documents)
    bounds = np.array([], np.int64)
    if ranges > 1:
        wanted = min(SAMPLE_DOCUMENTS, RANGE_SAMPLE * ranges)
        sample = texts.sample(min(1.0, wanted / total), 7).mapInPandas(tokenize, schema)
        places = np.sort([0, *(row.place for row in sample.select("place").collect())])
        bounds = places[np.arange(1, ranges) * len(places) // ranges]

    def fill(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        filler, at, number = SequenceFiller(size), None, 0

        def numbered(sequences: Iterator[list[tuple]]) -> Iterator[tuple]:
            nonlocal number
            for pieces in sequences:
                for *piece, offset in pieces:
                    yield *piece, (at << 32) + number, offset
                number += 1

        columns = [c.split()[0] for c in PIECES.split(", ")]
        for frame in frames:
            rows = []
            for doc_id, ids, part in zip(frame["doc_id"], frame["ids"], frame["range"]):
                if part != at:
                    rows += numbered(filler.finish())
                    at, number = int(part), 0
                rows += numbered(filler.add(doc_id, np.frombuffer(ids, ID_TYPE)))
            yield pd.DataFrame(rows, columns=columns)
        yield pd.DataFrame(list(numbered(filler.finish())), columns=columns)

    return (texts.mapInPandas(tokenize, schema)
            .repartitionById(ranges, F.col("range"))
            .sortWithinPartitions("range", "place", "doc_id").mapInPandas(fill, PIECES)
            .withColumn("doc_id", F.col("doc_id").cast("bigint")))


def packed_pieces(docs: DataFrame, definition: str) -> DataFrame:
    """:func:`pack_documents` with a CRC-32 of each piece's ids in place of them."""
    return pack_documents(docs, definition).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
        "sequence_id", "offset")


def packed_pieces_job(spark: SparkSession, folder: str) -> DataFrame:
    """The whole ``documents`` table packed into sequences of 4096 tokens."""
    return packed_pieces(read_table(spark, folder, "documents"),
                         tokenizer_file("word_bpe_49k.json").read_text())
