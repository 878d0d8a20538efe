"""Bounded-size sampling for model fitting."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kindred.plans.scratch import materialize

HASH_RANGE = 1 << 52


def hash_sample(df: DataFrame, key: str, sample_size: int) -> DataFrame:
    """Return the `sample_size` rows with the smallest hash of their unique `key`, or all rows if there are fewer.

    A hash threshold first filters the input to about twice the sample size, which bounds the rows read by
    the final top-k task regardless of the number of partitions.
    """
    key_hash = F.pmod(F.xxhash64(F.lit("sample"), key), F.lit(HASH_RANGE))
    fraction = min(1.0, (2 * sample_size + 100) / max(1, df.count()))
    return materialize(
        df.filter(key_hash < fraction * HASH_RANGE)
        .orderBy(key_hash, key)
        .limit(sample_size)
    )
