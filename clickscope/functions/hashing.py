"""Deterministic, partition-independent pseudo-random draws.

Spark's ``sample``/``randomSplit`` depend on how rows are partitioned, so a
re-run on another cluster layout draws other rows.  Every seeded draw in this
package instead ranks rows by a hash of a salt and the row key:

    h(salt, key) = first 13 hex digits of md5("<seed>:<salt>:<key>") as bigint

which is a uniform 52-bit integer, reproducible anywhere (the same formula
runs in DuckDB or Python).  ``h('split', 1) == 395564748546502`` for seed 42.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_SEED = 42
HASH_RANGE = float(2**52)


def _as_col(c) -> Column:
    return c if isinstance(c, Column) else F.col(c)


def seeded_hash(salt, key, seed: int = DEFAULT_SEED) -> Column:
    """h(salt, key) as a bigint column.

    ``salt`` is a Python string or a string column (for per-model salts);
    ``key`` is a column name or column, rendered in decimal.
    """
    if isinstance(salt, Column):
        text = F.concat(F.lit(f"{seed}:"), salt, F.lit(":"), _as_col(key).cast("string"))
    else:
        text = F.concat(F.lit(f"{seed}:{salt}:"), _as_col(key).cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 13), 16, 10).cast("bigint")


def uniform01(salt, key, seed: int = DEFAULT_SEED) -> Column:
    """A uniform draw in [0, 1) from h(salt, key)."""
    return seeded_hash(salt, key, seed) / F.lit(HASH_RANGE)


def python_hash(salt: str, key, seed: int = DEFAULT_SEED) -> int:
    """The same h(salt, key) computed in plain Python (for tests and checks)."""
    import hashlib

    return int(hashlib.md5(f"{seed}:{salt}:{key}".encode()).hexdigest()[:13], 16)
