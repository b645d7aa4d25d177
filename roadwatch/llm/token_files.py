"""Token ids packed into rows of equal length, as training jobs read them.

Documents are packed by best fit decreasing: longest first, each into the open
row with the least room that still holds it.  A segment tree over
the amounts of room finds that row in logarithmic time.  Documents longer than a row
are cut into full rows and a rest, so no token is lost.  Each task packs
what it reads, in batches of bounded size; nothing is shuffled.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadwatch.llm.common import id_and_text, read_table
from roadwatch.llm.word_tokens import ID_TYPE, TEXTS_AT_ONCE, tokenizer_file, word_encoder
from roadwatch.session import work_path

ROW_TOKENS = 4096
END_ID = 2
PAD_ID = 0
BATCH_TOKENS = 1 << 24
MATRICES = ("first_doc_id string, n_tokens int, input_ids binary, cu_lengths array<int>, "
            "position_resets array<int>, doc_ids array<string>, doc_starts array<bigint>")


class RoomIndex:
    """Open rows by room left; finds the least room that holds a length."""

    def __init__(self, most: int):
        self.leaves = 1 << most.bit_length()
        self.rows: list[list[int]] = [[] for _ in range(self.leaves)]
        self.filled = [False] * (2 * self.leaves)

    def _mark(self, room: int) -> None:
        node = room + self.leaves
        self.filled[node] = bool(self.rows[room])
        while node > 1:
            node //= 2
            self.filled[node] = self.filled[2 * node] or self.filled[2 * node + 1]

    def put(self, row: int, room: int) -> None:
        self.rows[room].append(row)
        if len(self.rows[room]) == 1:
            self._mark(room)

    def take(self, length: int) -> tuple[int, int] | None:
        """Remove and return (row, room) of the best fit for ``length``."""
        node = length + self.leaves
        while not self.filled[node]:
            while node & 1:  # a right child: nothing larger below this parent
                node //= 2
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node if self.filled[2 * node] else 2 * node + 1
        room = node - self.leaves
        row = self.rows[room].pop()
        if not self.rows[room]:
            self._mark(room)
        return row, room


def best_fit_decreasing(lengths: list[int], size: int) -> list[list[int]]:
    """Indexes of ``lengths`` (each up to ``size``) per row."""
    index, rows = RoomIndex(size), []
    for i in sorted(range(len(lengths)), key=lambda i: (-lengths[i], i)):
        row, room = index.take(lengths[i]) or (len(rows), size)
        if row == len(rows):
            rows.append([])
        rows[row].append(i)
        index.put(row, room - lengths[i])
    return rows


def pack_matrices(docs: DataFrame, definition: str, size: int = ROW_TOKENS,
                  end_id: int = END_ID, pad_id: int = PAD_ID,
                  batch_tokens: int = BATCH_TOKENS) -> DataFrame:
    """Rows of ``size`` token ids that hold all ``docs`` (``doc_id``, ``text``).

    Per row: ``first_doc_id``; ``n_tokens`` before the padding; ``input_ids``,
    ``size`` unsigned little-endian 32-bit ids; ``cu_lengths``, the segments'
    cumulative lengths from 0; ``position_resets``, the offsets where positions
    start again at 0 (each segment and the padding); ``doc_ids`` and
    ``doc_starts``, the document of each segment and its tokens before it.
    Null and empty texts are one ``end_id``; null and repeated ids are kept.
    """
    def rows_of(pieces: list[tuple]) -> pd.DataFrame:
        out = []
        for chosen in best_fit_decreasing([len(p[2]) for p in pieces], size):
            own = [pieces[i] for i in chosen]
            ends = np.cumsum([0, *(len(ids) for _, _, ids in own)]).tolist()
            padding = np.full(size - ends[-1], pad_id, ID_TYPE)
            out.append((own[0][0], ends[-1],
                        np.concatenate([*(ids for _, _, ids in own), padding]).tobytes(), ends,
                        ends if len(padding) else ends[:-1],
                        [d for d, _, _ in own], [s for _, s, _ in own]))
        columns = ["first_doc_id", "n_tokens", "input_ids", "cu_lengths", "position_resets",
                   "doc_ids", "doc_starts"]
        return pd.DataFrame(out, columns=columns)

    def pack(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode, end = word_encoder(definition), np.array([end_id], ID_TYPE).tobytes()
        pieces, held = [], 0
        for frame in frames:
            for at in range(0, len(frame), TEXTS_AT_ONCE):
                rows = frame.iloc[at:at + TEXTS_AT_ONCE]
                ids_of_rows = [np.frombuffer(i + end, ID_TYPE) for i in encode(rows["text"].tolist())]
                for doc_id, ids in zip(rows["doc_id"], ids_of_rows):
                    pieces += [(doc_id, s, ids[s:s + size]) for s in range(0, len(ids), size)]
                    held += len(ids)
                if held >= batch_tokens:
                    yield rows_of(pieces)
                    pieces, held = [], 0
        yield rows_of(pieces)

    return id_and_text(docs).mapInPandas(pack, MATRICES).withColumns({
        "first_doc_id": F.col("first_doc_id").cast("bigint"),
        "doc_ids": F.col("doc_ids").cast("array<bigint>")})


def write_matrices(matrices: DataFrame, path: str | None = None) -> DataFrame:
    """Write the rows of ``pack_matrices`` as Parquet files and return them as read back.

    ``path`` is a new folder; without one the files go to a new folder below the
    shared one.  A folder that exists is left as it is and raises an error.
    """
    spark = matrices.sparkSession
    path = path or work_path(spark, "token-matrices")
    matrices.write.parquet(path)
    return spark.read.parquet(path)


def pack_matrices_job(spark: SparkSession, folder: str) -> DataFrame:
    """The whole ``documents`` table as files of rows of 4096 token ids."""
    return write_matrices(pack_matrices(read_table(spark, folder, "documents"),
                                        tokenizer_file("word_bpe_49k.json").read_text()))
