"""Byte-level BPE through a sentencepiece model made from a vocabulary of ranks.

The model needs no training: each vocabulary entry becomes a piece whose bytes
are mapped to one character each and whose score is its negative rank, so
sentencepiece merges in the order of the ranks.  Normalisation is off.  Texts are
split as the vocabulary expects and every part is encoded by itself.
"""

import base64
import re
from collections.abc import Callable, Iterator
from hashlib import sha256

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto

from roadwatch.llm.common import id_and_text, read_table
from roadwatch.llm.word_tokens import tokenizer_file

# How texts are split for byte_bpe_50k and byte_bpe_multi_50k.
SPLIT = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# Unicode white space, as \s in SPLIT has it; Python's own \s has four more.
SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
KNOWN_PARTS = 300_000  # about 70 MB in a worker
KNOWN_CHARACTERS = 64
PARTS_AT_ONCE = 5000
MAPPED = [chr(256 + byte) for byte in range(256)]


def read_ranks(lines: str) -> list[bytes]:
    """Vocabulary entries by rank, from lines of base64 bytes and a rank."""
    ranks = {int(rank): base64.b64decode(entry)
             for entry, rank in (line.split() for line in lines.splitlines() if line)}
    return [ranks[i] for i in range(len(ranks))]


def bpe_model(entries: list[bytes]) -> bytes:
    """The serialised sentencepiece model whose ids are the ranks of ``entries``."""
    model = ModelProto()
    for rank, entry in enumerate(entries):
        model.pieces.add(piece="".join(MAPPED[b] for b in entry), score=-rank)
    model.pieces.add(piece="<unk>", score=0, type=ModelProto.SentencePiece.UNKNOWN)
    model.trainer_spec.model_type = 2  # BPE
    model.trainer_spec.vocab_size = len(model.pieces)
    model.trainer_spec.unk_id = len(entries)
    model.trainer_spec.bos_id = model.trainer_spec.eos_id = model.trainer_spec.pad_id = -1
    model.normalizer_spec.name = "identity"
    model.normalizer_spec.add_dummy_prefix = False
    model.normalizer_spec.remove_extra_whitespaces = False
    model.normalizer_spec.escape_whitespaces = False
    return model.SerializeToString()


def bpe_encoder(model: bytes, entries: list[bytes], pattern: str = SPLIT,
                known_parts: int = KNOWN_PARTS) -> Callable[[list[str]], list[np.ndarray]]:
    """A function from texts to their ids by the ``model`` made of ``entries``.

    ``pattern`` must put a boundary between white space and what follows it, but
    for one space, as byte-level vocabularies do.  So a text first falls into
    words with their space.  The first ``known_parts`` different ones are remembered, but for
    long ones; the others are encoded for each call.
    """
    processor = SentencePieceProcessor(model_proto=model)
    split = regex.compile(pattern)
    parts_of = re.compile(f" ?[^{SPACE}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+").findall
    table = {byte: MAPPED[byte] for byte in range(256)}
    rank_of = {entry: rank for rank, entry in enumerate(entries)}
    known: dict[str, bytes] = {}

    def learn(parts: list[str]) -> None:
        pieces = [[p.encode() for p in split.findall(part)] for part in parts]
        new = list(set().union(*pieces).difference(rank_of))
        mapped = [piece.decode("latin-1").translate(table) for piece in new]
        ids = dict(zip(new, processor.encode(mapped, num_threads=1)))
        for part, own in zip(parts, pieces):
            known[part] = np.array([i for p in own for i in ([rank_of[p]] if p in rank_of
                                                             else ids[p])], np.int32).tobytes()

    def encode(texts: list[str]) -> list[np.ndarray]:
        split_texts = [parts_of(text) for text in texts]
        new = list(set().union(*split_texts).difference(known))
        for at in range(0, len(new), PARTS_AT_ONCE):
            learn(new[at:at + PARTS_AT_ONCE])
        ids = [np.frombuffer(b"".join(map(known.__getitem__, parts)), np.int32)
               for parts in split_texts]
        full = len(known) > known_parts
        for part in new:
            if full or len(part) > KNOWN_CHARACTERS:
                del known[part]
        return ids

    return encode


def encode_documents(docs: DataFrame, ranks: str) -> DataFrame:
    """``doc_id`` and ``token_ids`` (array of int) of every document.

    ``ranks`` is the text of a rank file.  Null and empty texts have no ids;
    null and repeated values of ``doc_id`` stay as they are.
    """
    model = bpe_model(read_ranks(ranks))

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = bpe_encoder(model, read_ranks(ranks))
        for frame in frames:
            for at in range(0, len(frame), 1000):
                rows = frame.iloc[at:at + 1000]
                yield pd.DataFrame({"doc_id": rows["doc_id"],
                                    "token_ids": encode(rows["text"].tolist())})

    return id_and_text(docs).mapInPandas(run, "doc_id string, token_ids array<int>").withColumn(
        "doc_id", F.col("doc_id").cast("bigint"))


def decode(token_ids: np.ndarray, entries: list[bytes]) -> bytes:
    """The bytes that token ids stand for."""
    return b"".join(map(entries.__getitem__, token_ids.tolist()))


def token_digests(docs: DataFrame, ranks: str) -> DataFrame:
    """Per document: ``doc_id``, ``n_tokens``, ``ids_sha256`` over the decimal ids
    joined by a space, and ``decoded_sha256`` over the bytes decoded from them.
    Null and empty texts have no ids; null and repeated values of ``doc_id`` stay as they are."""
    model = bpe_model(read_ranks(ranks))

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        entries = read_ranks(ranks)
        encode, decimals = bpe_encoder(model, entries), [str(i) for i in range(len(entries))]
        for frame in frames:
            for at in range(0, len(frame), 1000):
                rows = frame.iloc[at:at + 1000]
                ids = encode(rows["text"].tolist())
                yield pd.DataFrame({
                    "doc_id": rows["doc_id"], "n_tokens": list(map(len, ids)),
                    "ids_sha256": [sha256(" ".join(map(decimals.__getitem__, i.tolist())).encode()).hexdigest()
                                   for i in ids],
                    "decoded_sha256": [sha256(decode(i, entries)).hexdigest() for i in ids]})

    return id_and_text(docs).mapInPandas(
        run, "doc_id string, n_tokens bigint, ids_sha256 string, decoded_sha256 string").withColumn(
        "doc_id", F.col("doc_id").cast("bigint"))


def token_digests_job(spark: SparkSession, folder: str) -> DataFrame:
    """The whole ``documents`` table encoded and decoded again."""
    return token_digests(read_table(spark, folder, "documents"),
                         tokenizer_file("byte_bpe_50k.tiktoken").read_text())
