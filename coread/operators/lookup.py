"""Many-to-one lookup joins that tolerate arbitrarily skewed join keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coread.operators.grouping import find_hot_keys
from coread.operators.reshaping import flatten_struct, make_unique_column_name
from coread.storage.scratch import materialize_with_metrics

MAX_BROADCAST_BYTES = 4 << 20
ROW_OVERHEAD_BYTES = 16
ROWS_PER_SALT = 20_000


class LookupTable:
    """A materialized lookup table whose ``key`` column must be unique.

    The table is broadcast if its measured size is small. Otherwise lookups use a shuffle join, with each
    hot key salted across several tasks and its entry replicated for every salt.
    """

    def __init__(
        self,
        table: DataFrame,
        max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
        rows_per_salt: int = ROWS_PER_SALT,
    ) -> None:
        row_bytes = (
            F.octet_length(F.struct(*table.columns).cast("string")) + ROW_OVERHEAD_BYTES
        )
        self._table, metrics = materialize_with_metrics(table, n_bytes=F.sum(row_bytes))
        self._is_small = (metrics["n_bytes"] or 0) <= max_broadcast_bytes
        self._rows_per_salt = rows_per_salt

    def attach(self, df: DataFrame, key: Column) -> DataFrame:
        """Left join the table's non-key columns onto ``df``, replacing same-named columns. Unmatched rows get nulls.

        :param df: may be scanned twice, so it should be a materialized table or a cheap view of one.
        """
        key_col, entry, n_salts, salt = (
            make_unique_column_name(df, name)
            for name in ("key", "entry", "n_salts", "salt")
        )
        values = F.struct(*self._table.drop("key").columns)
        entries = self._table.select(F.col("key").alias(key_col), values.alias(entry))
        df, join_keys = df.withColumn(key_col, key), [key_col]
        if self._is_small:
            entries = F.broadcast(entries)
        elif (salt_counts := self._salts(df, key_col)) is not None:
            is_hot = F.xxhash64(key_col) == F.col(salt)
            salt_count = F.coalesce(n_salts, F.lit(1))
            df, entries = (
                side.join(salt_counts.toDF(salt, n_salts), is_hot, "left")
                for side in (df, entries)
            )
            df = df.withColumn(salt, F.spark_partition_id() % salt_count).drop(n_salts)
            entries = entries.withColumn(
                salt, F.explode(F.sequence(F.lit(0), salt_count - 1))
            ).drop(n_salts)
            join_keys.append(salt)
        return flatten_struct(
            df.join(entries, join_keys, "left").drop(*join_keys), entry
        )

    def _salts(self, df: DataFrame, key: str) -> DataFrame | None:
        """Return each hot key's hash and salt count. Hashes are fixed-size and are defined for null keys too."""
        hot_keys = find_hot_keys(
            df.groupBy(F.xxhash64(key).alias("hash")).count(),
            F.col("count"),
            self._rows_per_salt,
        )
        return (
            None
            if hot_keys is None
            else hot_keys.select("hash", F.ceil(F.col("count") / self._rows_per_salt))
        )


def lookup(df: DataFrame, key: Column, table: DataFrame) -> DataFrame:
    """Run a one-off lookup join against ``table``. See :meth:`LookupTable.attach`."""
    return LookupTable(table).attach(df, key)
