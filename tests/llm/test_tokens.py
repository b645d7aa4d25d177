import hashlib
import os
import sys
import zlib
from collections import defaultdict
from itertools import product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from tokenizers import Tokenizer

from roadwatch.llm import byte_bpe, curve_packing, token_files
from roadwatch.llm.word_tokens import ID_TYPE, tokenizer_file, word_encoder

WORDS = tokenizer_file("word_bpe_49k.json").read_text()
RANKS = tokenizer_file("byte_bpe_50k.tiktoken").read_text()


@pytest.fixture(scope="module")
def expected_ids(odd_docs):
    """Ids of each whole text by the tokenizer itself, with the end id."""
    tokenizer = Tokenizer.from_str(WORDS)
    tokenizer.encode_special_tokens = True
    return sorted(((r.doc_id, tokenizer.encode(r.text or "", add_special_tokens=False).ids + [2])
                   for r in odd_docs.collect()), key=repr)


def joined(pieces):
    """Documents put together again from (doc_id, start, total, ids) pieces;
    those that share an id are told apart by their order of pieces."""
    docs = defaultdict(list)
    for doc_id, start, total, ids in pieces:
        docs[doc_id, total].append((start, list(ids)))
    for (doc_id, total), own in docs.items():
        own.sort()
        while own:
            ids = []
            while len(ids) < total:
                at = next(i for i, (start, _) in enumerate(own) if start == len(ids))
                ids += own.pop(at)[1]
            yield doc_id, ids


@pytest.mark.parametrize("range_documents", [7, 5000])
def test_packed_pieces_hold_every_token_once(odd_docs, expected_ids, range_documents):
    rows = curve_packing.pack_documents(odd_docs, WORDS, size=256,
                                        range_documents=range_documents).collect()
    ids = [np.frombuffer(r.ids, "<u4").tolist() for r in rows]
    assert [len(i) for i in ids] == [r.length for r in rows]
    assert sorted(joined((r.doc_id, r.start, r.doc_tokens, i) for r, i in zip(rows, ids)),
                  key=repr) == expected_ids
    sequences = defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
    for pieces in sequences.values():
        pieces.sort()
        ends = np.cumsum([length for _, length in pieces])
        assert [o for o, _ in pieces] == [0, *ends[:-1]]
        assert ends[-1] <= 256 and ends[-1] & (ends[-1] - 1) == 0  # full, or a power of two


def test_piece_digests(odd_docs):
    pieces = {(r.doc_id, r.start, r.sequence_id, r.offset): zlib.crc32(r.ids)
              for r in curve_packing.pack_documents(odd_docs, WORDS).collect()}
    assert pieces == {(r.doc_id, r.start, r.sequence_id, r.offset): r.ids_crc32
                      for r in curve_packing.packed_pieces(odd_docs, WORDS).collect()}


@pytest.mark.parametrize("dimensions, bits", [(2, 4), (3, 3), (4, 2)])
def test_curve_visits_neighbours(dimensions, bits):
    points = np.array(list(product(range(1 << bits), repeat=dimensions)))
    places = curve_packing.hilbert_index(points, bits)
    assert sorted(places) == list(range(len(points)))
    steps = np.abs(np.diff(points[np.argsort(places)], axis=0)).sum(axis=1)
    assert (steps == 1).all()


def test_matrices_hold_every_token_once(odd_docs, expected_ids):
    rows = token_files.pack_matrices(odd_docs, WORDS, size=256).collect()
    totals = defaultdict(list)
    for doc_id, ids in expected_ids:
        totals[doc_id].append(ids)
    found = defaultdict(list)
    for r in rows:
        ids = np.frombuffer(r.input_ids, "<u4").tolist()
        assert len(ids) == 256 and r.cu_lengths[-1] == r.n_tokens and r.first_doc_id == r.doc_ids[0]
        assert set(ids[r.n_tokens:]) <= {0}
        assert r.position_resets == [o for o in r.cu_lengths if o < 256]
        for doc_id, start, a, b in zip(r.doc_ids, r.doc_starts, r.cu_lengths, r.cu_lengths[1:]):
            found[doc_id].append((start, ids[a:b]))
    for doc_id, texts in totals.items():
        assert sorted(found[doc_id]) == sorted((s, ids[s:s + 256]) for ids in texts
                                               for s in range(0, len(ids), 256))
    assert sum(r.n_tokens for r in rows) > 0.9 * 256 * (len(rows) - 8)


def test_matrices_are_written_to_files(spark, odd_docs, tmp_path):
    path = str(tmp_path / "matrices")
    rows = token_files.pack_matrices(odd_docs, WORDS, size=256)
    back = token_files.write_matrices(rows, path)
    assert back.inputFiles() and all(path in f for f in back.inputFiles())
    assert sorted(map(repr, spark.read.parquet(path).collect())) == sorted(map(repr, rows.collect()))
    assert token_files.write_matrices(rows).inputFiles()


def test_best_fit_matches_a_plain_search():
    rng = np.random.default_rng(1)
    lengths = rng.integers(1, 101, 500).tolist()
    rooms = []
    for length in sorted(lengths, reverse=True):
        fits = [r for r in rooms if r >= length]
        if fits:
            rooms.remove(min(fits))
        rooms.append((min(fits) if fits else 100) - length)
    packed = token_files.best_fit_decreasing(lengths, 100)
    assert sorted(i for row in packed for i in row) == list(range(500))
    assert sorted(100 - sum(lengths[i] for i in row) for row in packed) == sorted(rooms)


def test_byte_tokens_are_those_of_tiktoken(odd_docs):
    entries = byte_bpe.read_ranks(RANKS)
    encoding = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT, special_tokens={},
                                 mergeable_ranks={e: i for i, e in enumerate(entries)})
    sha = lambda b: hashlib.sha256(b).hexdigest()
    expected = []
    for r in odd_docs.collect():
        ids = encoding.encode_ordinary(r.text or "")
        expected.append((r.doc_id, len(ids), sha(" ".join(map(str, ids)).encode()),
                         sha((r.text or "").encode())))
    got = [tuple(r) for r in byte_bpe.token_digests(odd_docs, RANKS).collect()]
    assert sorted(got, key=repr) == sorted(expected, key=repr)


def test_empty_table(odd_docs):
    none = odd_docs.where("false")
    assert curve_packing.packed_pieces(none, WORDS).collect() == []
    assert token_files.pack_matrices(none, WORDS).collect() == []
    assert byte_bpe.token_digests(none, RANKS).collect() == []


def test_words_are_learned_once_whatever_marks_follow():
    texts = ["Zurblquax### zurblquax!! ZURBLQUAX.\x0bzurblquax?!", "É. it's!! it'!! e\u0301?! 3. A., x$%\u0301 <|endoftext|>.", ""]
    tokenizer = Tokenizer.from_str(WORDS)
    tokenizer.encode_special_tokens = True
    found = [np.frombuffer(ids, ID_TYPE).tolist() for ids in word_encoder(WORDS)(texts)]
    assert found == [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    known = vars(sys.modules["_known_words"])[str(hash(WORDS))]
    assert [word for word in map(str, known) if "zurblquax" in word] == ["zurblquax"]


def test_encoding_keeps_no_unused_memory():
    """What encoding took beside the known words is free for the tasks that follow."""
    def resident() -> int:
        return int(Path("/proc/self/statm").read_text().split()[1]) * os.sysconf("SC_PAGE_SIZE")

    pool, encode = pa.default_memory_pool(), word_encoder(WORDS)
    encode([" ".join(f"word{i % 50}" for i in range(2000))] * 2000)
    held = resident()
    pool.release_unused()
    assert held - resident() < 20_000_000
