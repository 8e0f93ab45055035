"""Joins for skewed data with a hot key, such as a placeholder document ID or an imputed value."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod


def salted_join(
    df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str], salt_by: str
) -> DataFrame:
    """Left-join a lookup table with one row per key, salting to spread hot keys across tasks.

    The salt is a hash of the ``salt_by`` column, and each lookup row is replicated only for the salts
    that occur with its key. ``df`` is read twice, so it should be stored or checkpointed.
    Null keys never match.
    """
    n_salts = 4 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted_df = df.withColumn("_salt", pmod(F.hash(salt_by), lit(n_salts)))
    salted_lookup_df = (
        salted_df.select(*join_keys, "_salt")
        .distinct()
        .join(lookup_df, list(join_keys))
    )
    return salted_df.join(salted_lookup_df, [*join_keys, "_salt"], "left").drop("_salt")
