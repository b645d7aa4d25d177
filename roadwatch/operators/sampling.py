"""Deterministic Bernoulli sampling per stratum.

Each row is kept with probability ``fraction``, decided by a 64-bit hash of
the seed, the stratum and the row key.  Unlike ``rand()``, the decision does
not depend on how the data is partitioned, so runs with the same seed keep
the same rows on any cluster.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_SCALE = 1 << 30


def bernoulli_sample(df: DataFrame, fraction: float, key: Sequence[str],
                     strata: Sequence[str] = (), seed: int = 0) -> DataFrame:
    """Rows of ``df``, each kept independently with probability ``fraction``."""
    if not 0.0 <= fraction <= 1.0:
        raise ValueError("fraction must lie in [0, 1]")
    draw = F.pmod(F.xxhash64(F.lit(seed), *[F.col(c) for c in (*strata, *key)]), F.lit(_SCALE))
    return df.where(draw < F.lit(int(round(fraction * _SCALE))))
