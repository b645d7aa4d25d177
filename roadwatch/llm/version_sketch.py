"""Fingerprints of document versions that can be subtracted from each other.

A text is a set of passages, each known by a 64-bit digest.  Its fingerprint is an
invertible Bloom lookup table (Goodrich and Mitzenmacher, 2011): every digest is
added to one cell in each of three groups.  Subtracting two tables cancels what
the versions share, and peeling cells that hold a single digest recovers
those they do not.  When too many differ for the table, it is built larger
and tried again.
"""

import base64
import re
from collections import Counter
from collections.abc import Iterator
from itertools import cycle

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CELLS = 24
PASSAGE_WORDS = 4
PLACE_BITS = np.uint64(2**21 - 1)
PLUS, MINUS = np.uint64(1), np.uint64(2**64 - 1)
SENTENCE = re.compile(r"(?<=[.!?\n])\s+")


def passage_digests(text: str, passage_words: int = PASSAGE_WORDS) -> np.ndarray:
    """Digests of the passages of a text: its lines, cut after sentences and then
    every ``passage_words`` words, so an edit changes only passages near it.
    The n-th copy of a passage has a digest of its own."""
    passages = []
    for sentence in SENTENCE.split(text):
        words = sentence.split()
        passages += [" ".join(words[i:i + passage_words])
                     for i in range(0, len(words), passage_words)]
    digests = list(map(xxhash.xxh64_intdigest, passages))
    if len(set(digests)) < len(digests):
        seen: Counter[int] = Counter()
        for i, digest in enumerate(digests):
            seen[digest] += 1
            if seen[digest] > 1:
                digests[i] = xxhash.xxh64_intdigest(f"{digest} {seen[digest]}")
    return np.array(digests, np.uint64)


def _mixed(values: np.ndarray, salt: np.ndarray) -> np.ndarray:
    values = (values + salt * np.uint64(0x9E3779B97F4A7C15)) * np.uint64(0xFF51AFD7ED558CCD)
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return values ^ (values >> np.uint64(33))


def _checks(digests: np.ndarray) -> np.ndarray:
    return _mixed(digests, np.zeros(1, np.uint64))


def _add(tables: np.ndarray, widths: np.ndarray, owners: np.ndarray, digests: np.ndarray,
         signs: np.ndarray) -> None:
    """Add digests (or take them off, where the sign is 2**64 - 1) to the tables
    of their ``owners``.

    ``tables`` has three sums (number, digests, checks) of three groups of cells.
    In each group the tables lie end to end, each with its width of cells.
    """
    width, start = widths[owners], (np.cumsum(widths) - widths)[owners]
    places = _mixed(digests, width + np.uint64(1))
    values = (signs, digests * signs, _checks(digests) * signs)
    for group in range(3):
        at = ((places >> np.uint64(21 * group) & PLACE_BITS) % width + start).view(np.int64)
        for sums, value in zip(tables, values):
            np.add.at(sums[group], at, value)


def _add_sets(tables: np.ndarray, widths: np.ndarray, sets: list[np.ndarray],
              sign: np.uint64) -> None:
    """Add a set of digests to each table, or take it off."""
    digests = np.concatenate(sets)
    _add(tables, widths, np.repeat(np.arange(len(sets)), list(map(len, sets))), digests,
         np.full(len(digests), sign))


def _peel(tables: np.ndarray, widths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Take single digests out of the tables until none is left; the digests and
    their owners.  Within a group a digest has one cell, so none is found twice."""
    owner_of = np.repeat(np.arange(len(widths)), widths.view(np.int64))
    found, owners, idle = [np.array([], np.uint64)], [np.array([], np.int64)], 0
    for group in cycle(range(3)):
        number, total, check = tables[:, group]
        at = np.flatnonzero((number == 1) | (number == MINUS))
        digests = total[at] * number[at]
        pure = _checks(digests) == check[at] * number[at]
        at, digests = at[pure], digests[pure]
        idle = 0 if len(at) else idle + 1
        if idle == 3:
            return np.concatenate(found), np.concatenate(owners)
        found.append(digests)
        owners.append(owner_of[at])
        _add(tables, widths, owners[-1], digests, number[at] * MINUS)


def sketch(digests: np.ndarray, cells: int = CELLS) -> np.ndarray:
    """The table of a set of digests; ``cells`` is a multiple of 3."""
    table = np.zeros((3, 3, cells // 3), np.uint64)
    _add_sets(table, np.array([cells // 3], np.uint64), [digests], PLUS)
    return table


def differing_digests(difference: np.ndarray) -> np.ndarray | None:
    """Digests on one side only, from the difference of two tables; None when
    there are too many for its size."""
    table = difference.copy()
    found, _ = _peel(table, np.array([table.shape[2]], np.uint64))
    return None if table.any() else found


def n_differing(ours: list[np.ndarray], theirs: list[np.ndarray],
                cells: int = CELLS) -> np.ndarray:
    """How many digests the versions of each pair do not share.

    All pairs are subtracted and peeled side by side; those that differ in too
    much for their tables try again with larger ones.
    """
    differ, left = np.zeros(len(ours), np.int64), np.arange(len(ours))
    widths = np.full(len(ours), cells // 3, np.uint64)
    while len(left):
        tables = np.zeros((3, 3, int(widths.sum())), np.uint64)
        _add_sets(tables, widths, [ours[i] for i in left], PLUS)
        _add_sets(tables, widths, [theirs[i] for i in left], MINUS)
        # Each digest left puts 1 or -1 in a cell of each group, so the spread of the
        # numbers about their mean tells about how many there are.
        starts = (np.cumsum(widths) - widths).view(np.int64)
        surplus = np.array([len(ours[i]) - len(theirs[i]) for i in left])
        squares = np.add.reduceat((tables[0].view(np.int64) ** 2).sum(axis=0), starts)
        expected = (squares / 3 - surplus ** 2 / widths).astype(np.uint64)
        found, owners = _peel(tables, widths)
        differ[left] = np.bincount(owners, minlength=len(left))
        more = np.add.reduceat(tables.any(axis=(0, 1)), starts, dtype=np.int64) > 0
        widths = np.maximum(2 * widths, expected // np.uint64(2))[more]
        left = left[more]
    return differ


def likeness(ours: list[np.ndarray], theirs: list[np.ndarray], cells: int = CELLS) -> np.ndarray:
    """For each pair of versions, the passages shared over all their passages; 1 if
    both are empty."""
    total = np.array([len(a) + len(b) for a, b in zip(ours, theirs)], np.int64)
    differ = n_differing(ours, theirs, cells)
    return np.where(total > 0, (total - differ) / np.maximum(total + differ, 1), 1.0)


def fingerprints(sets: list[np.ndarray], cells: int = CELLS) -> list[str]:
    """The table of each set as printable text: 32-bit numbers and checks, 64-bit sums."""
    tables = np.zeros((3, 3, len(sets) * (cells // 3)), np.uint64)
    if sets:
        _add_sets(tables, np.full(len(sets), cells // 3, np.uint64), sets, PLUS)
    parts = [sums.reshape(3, len(sets), cells // 3).swapaxes(0, 1).astype(kind)
             for sums, kind in zip(tables, ("<u4", "<u8", "<u4"))]
    return [base64.b64encode(b"".join(part.tobytes() for part in own)).decode()
            for own in zip(*parts)]


def compare_versions(versions: DataFrame, base: str, others: list[str],
                     cells: int = CELLS) -> DataFrame:
    """``versions`` with a fingerprint of each text column and the likeness of
    ``base`` to each other one.

    Adds ``<column>_fingerprint`` for ``base`` and ``others`` and
    ``<column>_likeness`` (0 to 1) for ``others``; columns that already have
    such a name are replaced.  Null texts count as empty.
    """
    def compare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for texts in frames:
            # A text often stands in two columns: as itself and beside its neighbour.
            place = {text: i for i, text in enumerate(set().union(*map(texts.get, texts)))}
            known = list(map(passage_digests, place))
            printed = fingerprints(known, cells)
            places = [[place[text] for text in texts[i]] for i in texts]
            digests = [[known[at] for at in own] for own in places]
            out = {f"f{i}": [printed[at] for at in own] for i, own in enumerate(places)}
            for i, own in enumerate(digests[1:]):
                out[f"l{i + 1}"] = likeness(digests[0], own, cells)
            yield pd.DataFrame(out)

    columns = [base, *others]
    fields = [f"f{i} string" for i in range(len(columns))] \
        + [f"l{i} double" for i in range(1, len(columns))]
    found = F.pandas_udf(compare, f"struct<{','.join(fields).replace(' ', ':')}>")(
        F.struct(*[F.coalesce(c, F.lit("")).alias(f"t{i}") for i, c in enumerate(columns)]))
    added = {f"{c}_fingerprint": f"f{i}" for i, c in enumerate(columns)} \
        | {f"{c}_likeness": f"l{i}" for i, c in enumerate(columns) if i}
    kept = [c for c in versions.columns if c not in added]
    return (versions.select(F.struct(*kept).alias("row"), found.alias("found"))
            .select("row.*", *[F.col("found")[field].alias(name) for name, field in added.items()]))
