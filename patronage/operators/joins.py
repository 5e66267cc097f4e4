"""Join helpers that handle large tables and skewed keys."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DOMINANT_SHARE = 0.01
MAX_BROADCAST_ROWS = 1_000_000


def broadcast_if_small(df: DataFrame, n_rows: int) -> DataFrame:
    """Hint a broadcast join for a narrow table if `n_rows` is small, else a sort-merge join where AQE handles skew."""
    return df.hint("broadcast" if n_rows <= MAX_BROADCAST_ROWS else "merge")


def lookup_join(
    rows: DataFrame, table: DataFrame, key: str, n_table_rows: int | None = None
) -> DataFrame:
    """Inner join `rows` with a lookup `table` that has one row per join key.

    The table is broadcast if its row count is known and small. Otherwise one scan of the key column finds at most
    100 candidate hot keys, including every key with over 1% of the rows. Their rows are salted by source partition
    ID, which is stable across retries, and the matching row of `table` is replicated once per salt.
    """
    if n_table_rows is not None and n_table_rows <= MAX_BROADCAST_ROWS:
        return rows.join(F.broadcast(table), key)
    (hot_keys,) = (
        rows.filter(F.col(key).isNotNull()).freqItems([key], DOMINANT_SHARE).first()
    )
    is_hot = F.col(key).isin(hot_keys)
    n_salts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted = rows.withColumn(
        "_salt", F.when(is_hot, F.spark_partition_id() % n_salts).otherwise(0)
    )
    replicated = table.withColumn(
        "_salt",
        F.explode(F.sequence(F.lit(0), F.when(is_hot, n_salts - 1).otherwise(0))),
    )
    return salted.join(replicated, [key, "_salt"]).drop("_salt")
