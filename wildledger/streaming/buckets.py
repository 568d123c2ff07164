"""Incremental table updates whose cost depends on the buckets a batch affects rather than on the table size.

A bucket is a small integer derived from a row's key. Sightings arrive roughly in id and date order, so
bucketing by id range or year lets a batch skip most of a table.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wildledger.session import materialise
from wildledger.sources.versions import DatasetIds
from wildledger.sources.warehouse import Transaction

# Bucket numbers are taken modulo this value, which caps the folders per write regardless of the keys.
N_BUCKETS = 1024
_ID_RANGE_BITS = 20


def bucket_by_id(source_id: Column | str) -> Column:
    """Bucket by source id range. Null ids, such as those that failed to parse, go to bucket 0."""
    return F.coalesce(
        F.pmod(F.shiftright(source_id, _ID_RANGE_BITS), F.lit(N_BUCKETS)), F.lit(0)
    )


def bucket_by_year(date_col: str) -> Column:
    """Bucket by calendar year."""
    return F.pmod(F.year(date_col), F.lit(N_BUCKETS))


def get_affected_buckets(df: DataFrame, bucket: Column) -> list[int]:
    """Return the distinct bucket numbers of the rows in ``df``."""
    return df.agg(F.collect_set(bucket)).first()[0]


def deduplicate_and_append(
    txn: Transaction, table: str, df: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Deduplicate on ``key_cols``, which must include ``id_obs``, then append and return the rows with new keys.

    Unlike Spark's streaming deduplication, this reduces large numbers of duplicates before the shuffle, and
    keeps the keys in the warehouse rather than in a state store that would grow without bound.
    """
    existing_df = txn.read(
        table, buckets=get_affected_buckets(df, bucket_by_id("id_obs"))
    )
    new_df = materialise(
        df.distinct()
        .join(existing_df, list(key_cols), "anti")
        .dropDuplicates(list(key_cols))
    )
    txn.append(table, new_df, bucket=bucket_by_id("id_obs"))
    return new_df


def upsert(
    txn: Transaction,
    table: str,
    df: DataFrame,
    key_cols: Sequence[str],
    bucket: Column,
    datasets: DatasetIds | None = None,
    retired: DataFrame | None = None,
) -> None:
    """Upsert ``df`` with a null-safe match on ``key_cols``, also deleting existing rows whose key is in ``retired``.

    ``bucket`` must be derived from the key. If no existing row matches, this is an append. Otherwise the affected
    buckets are rewritten, along with any part of the table or ``datasets`` that is not yet bucketed.
    """
    keys_df = (
        df.select(*key_cols)
        if retired is None
        else df.select(*key_cols).union(retired.select(*key_cols))
    )
    buckets = get_affected_buckets(keys_df, bucket)
    existing_df = txn.read(table, datasets, buckets).withColumn(
        "_key", F.struct(*key_cols)
    )
    keys_df = keys_df.select(F.struct(*key_cols).alias("_key"))
    if existing_df.join(keys_df, "_key", "semi").isEmpty():
        txn.append(table, df, datasets, bucket)
    else:
        merged_df = (
            existing_df.join(keys_df, "_key", "anti").drop("_key").unionByName(df)
        )
        txn.replace_buckets(table, buckets, merged_df, bucket, datasets)
