"""Helpers shared by the operations on documents."""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadwatch.sources.tables import table_path


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Table ``name`` of a folder of Parquet tables, with all its columns."""
    return spark.read.parquet(table_path(folder, name))


def text_key(text: str | Column = "text") -> Column:
    """A 128-bit digest that equal texts share; a null text counts as empty.

    Results worked out once per distinct text are joined back to documents by
    this key, so copies cost nothing, and null or repeated ids do no harm.
    """
    column = F.col(text) if isinstance(text, str) else text
    return F.md5(F.coalesce(column, F.lit("")))


def id_and_text(docs: DataFrame) -> DataFrame:
    """``doc_id`` as text, which pandas keeps exact beside nulls, and ``text``
    with null as empty."""
    return docs.select(F.col("doc_id").cast("string").alias("doc_id"),
                       F.coalesce("text", F.lit("")).alias("text"))


def sorted_groups(frames: Iterator[pd.DataFrame], key: str) -> Iterator[dict[str, np.ndarray]]:
    """The columns of each key's rows, from frames that arrive sorted by it.

    Holds one group at a time, whatever the size of the partition.
    """
    held: list[dict[str, np.ndarray]] = []
    for frame in frames:
        if not len(frame):
            continue
        columns = {name: frame[name].to_numpy() for name in frame}
        keys = columns[key]
        cuts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist(), len(keys)]
        for start, end in zip(cuts, cuts[1:]):
            if held and (start or keys[0] != held[-1][key][0]):
                yield _joined(held)
                held = []
            held.append({name: column[start:end] for name, column in columns.items()})
    if held:
        yield _joined(held)


def _joined(parts: list[dict[str, np.ndarray]]) -> dict[str, np.ndarray]:
    if len(parts) == 1:
        return parts[0]
    return {name: np.concatenate([part[name] for part in parts]) for name in parts[0]}
