"""Near-duplicate embeddings: spherical k-means cells, blocked products inside.

Vectors are compared only within one label.  Spherical k-means cuts the
directions into cells; each vector lives in the cell of its nearest centre and
visits every other cell that could hold a vector similar enough, a bound that
follows from the distance to the plane between the two centres, so no pair
is lost.  Within a cell, products of blocks of vectors give all cosines in
double precision.  Equal vectors are compared once, whatever their number.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadwatch.llm.common import read_table
from roadwatch.llm.components import connected_components
from roadwatch.session import cut_lineage

MIN_COSINE = 0.93
CELL_ROWS = 4096
MAX_CELLS = 1024
TRAINING_ROWS = 100_000
KEY = "concat(hex(xxhash64(label, embedding)), hex(xxhash64(embedding, label)))"
USABLE = ("label is not null and size(embedding) > 0 and exists(embedding, x -> x != 0) and "
          "forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))")


def _unit(vectors: pd.Series) -> np.ndarray:
    rows = np.stack(vectors.to_numpy()).astype(np.float64)
    rows /= np.abs(rows).max(axis=1, keepdims=True)  # keeps squares of extreme values finite
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def cell_centres(vectors: DataFrame, cells: int, training_rows: int = TRAINING_ROWS) -> np.ndarray:
    """Unit centres fitted on a sample of about ``training_rows`` vectors; they
    steer where vectors are compared, never which pairs are linked."""
    total = vectors.count()
    sample = vectors.select(array_to_vector(F.col("embedding").cast("array<double>"))
                            .alias("features")).sample(min(1.0, training_rows / max(1, total)), 7)
    model = KMeans(k=cells, distanceMeasure="cosine", maxIter=10, seed=7).fit(sample)
    centres = np.array(model.clusterCenters())
    return centres / np.maximum(np.linalg.norm(centres, axis=1, keepdims=True), 1e-12)


def cells_to_visit(vectors: np.ndarray, centres: np.ndarray,
                   min_cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """Home cell of each unit vector, and a matrix of the cells where vectors
    with at least ``min_cosine`` to it may live."""
    near = vectors @ centres.T
    home = near.argmax(axis=1)
    reach = np.sqrt(max(0.0, 2 - 2 * min_cosine)) + 1e-9
    apart = np.sqrt(np.maximum(0, 2 - 2 * centres @ centres.T))
    return home, near.max(axis=1, keepdims=True) - near <= reach * apart[home] + 1e-9


def _links_in_cell(rows: pd.DataFrame, min_cosine: float, block: int = 1024) -> pd.DataFrame:
    """For the rows that compare: copies they link with among the rows compared,
    and one member of their group."""
    units, copies = _unit(rows["embedding"]), rows["copies"].to_numpy()
    ours, theirs = (np.flatnonzero(rows[c].to_numpy()) for c in ("compares", "compared"))
    linked, group = np.zeros(len(rows), np.int64), np.arange(len(rows))
    for own in np.split(ours, range(block, len(ours), block)):
        for other in np.split(theirs, range(block, len(theirs), block)):
            near = (units[own] @ units[other].T >= min_cosine) & (own[:, None] != other)
            linked[own] += near @ copies[other]
            for i in np.flatnonzero(near.any(axis=1)):
                met = np.unique(np.append(group[other[near[i]]], group[own[i]]))
                if len(met) > 1:
                    group[np.isin(group, met)] = met[0]
    shown = np.flatnonzero((linked > 0) | (group != np.arange(len(rows))))
    keys = rows["key"].to_numpy()
    return pd.DataFrame({"key": keys[shown], "linked": linked[shown], "member": keys[group[shown]]})


def vector_links(vectors: DataFrame, min_cosine: float = MIN_COSINE, cell_rows: int = CELL_ROWS,
                 ) -> DataFrame:
    """``(key, linked, member)``: per distinct vector and cell, the number of
    vectors linked with it there and one member of its group.

    ``vectors`` holds distinct usable vectors: ``key``, ``label``,
    ``embedding``, ``copies``.  Cells of a label with more than ``cell_rows``
    vectors are compared in parts, each two parts in a task of their own.
    """
    largest = vectors.groupBy("label", F.size("embedding")).count().agg(F.max("count")).first()[0]
    size = vectors.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count")).first()
    if size is None:
        return vectors.selectExpr("key", "copies as linked", "key as member")
    cells = min(MAX_CELLS, max(2, -(-largest // cell_rows)))
    centres = cell_centres(vectors.where(F.size("embedding") == size["n"]), cells)

    def visit(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for length, rows in frame.groupby(frame["embedding"].map(len)):
                if length == centres.shape[1]:
                    home, visits = cells_to_visit(_unit(rows["embedding"]), centres, min_cosine)
                    row, cell = np.nonzero(visits)
                else:
                    home, row = np.zeros(len(rows), np.int64), np.arange(len(rows))
                    cell = home
                out = rows.iloc[row].copy()
                out["cell"], out["home"], out["length"] = cell, home[row] == cell, length
                yield out

    placed = vectors.mapInPandas(visit, "key string, label bigint, embedding array<float>, "
                                 "copies bigint, cell int, home boolean, length int")
    cell = ["label", "length", "cell"]
    parts = F.ceil(F.col("n") / cell_rows).cast("int")
    spread = (placed.join(placed.groupBy(*cell).agg(F.count("*").alias("n")), cell)
              .withColumn("part", F.pmod(F.xxhash64("key"), parts).cast("int"))
              .withColumn("x", F.explode(F.sequence(F.lit(0), parts - 1)))
              .select("*", F.inline(F.expr("""array(
                  struct(part as own, x as other, home as compares, x = part as compared),
                  struct(x as own, part as other, false as compares, x != part as compared))""")))
              .where("compares or compared"))

    def link(rows: pd.DataFrame) -> pd.DataFrame:
        return _links_in_cell(rows, min_cosine)

    return (spread.groupBy(*cell, "own", "other")
            .applyInPandas(link, "key string, linked bigint, member string"))


def vector_groups(vectors: DataFrame, min_cosine: float = MIN_COSINE,
                  cell_rows: int = CELL_ROWS) -> DataFrame:
    """Per row of ``vectors`` (``vec_id``, ``embedding``, ``label``): ``vec_id``,
    ``n_links`` (other rows with equal label and a cosine of at least
    ``min_cosine``), ``component_id`` (smallest ``vec_id`` that links reach) and
    ``kept``, true for that one.

    Vectors that are null, empty, zero or hold null or non-finite components,
    and those without a label, link with nothing.  Vectors of different
    lengths never link.  A repeated ``vec_id`` stays a row of its own.
    """
    rows = vectors.select("vec_id", F.col("label").cast("bigint").alias("label"),
                          F.col("embedding").cast("array<float>").alias("embedding"))
    marked = rows.select("vec_id", F.expr(f"case when {USABLE} then {KEY} end").alias("key"))
    distinct = cut_lineage(rows.where(USABLE).groupBy("label", "embedding")
                           .agg(F.count("*").alias("copies"))
                           .selectExpr(f"{KEY} as key", "label", "embedding", "copies"))
    links = cut_lineage(vector_links(distinct, min_cosine, cell_rows))
    roots = connected_components(links.select("key", "member"))
    groups = (distinct.select("key", "copies")
              .join(links.groupBy("key").agg(F.sum("linked").alias("linked")), "key", "left")
              .join(roots.withColumnRenamed("node", "key"), "key", "left")
              .select("key", (F.coalesce("linked", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                      F.coalesce("root", "key").alias("root")))
    linked = marked.join(groups, "key", "left")
    least = linked.where("root is not null").groupBy("root").agg(F.min("vec_id").alias("least"))
    component = F.coalesce("least", "vec_id")
    return linked.join(least, "root", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"),
        component.alias("component_id"), F.col("vec_id").eqNullSafe(component).alias("kept"))


def vector_groups_job(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of the whole ``embeddings`` table."""
    return vector_groups(read_table(spark, folder, "embeddings"))
