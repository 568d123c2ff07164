"""Shared input cleaning rules for document tables.

Every operator applies these rules first:

* Rows with a null id are dropped, because results cannot reference them.
* Rows are deduplicated by id, keeping the row whose text sorts last.
* Null text is treated as an empty string.
* Extra columns never affect an operator, regardless of their names.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wildledger.operators.skew import broadcast_if_small, find_duplicate_keys
from wildledger.session import materialise


def deduplicate_by_id(
    df: DataFrame, key: str = "doc_id", content_col: str = "text"
) -> DataFrame:
    """Drop null ids and deduplicate by id, keeping all columns. Only ids and rows with duplicate ids are shuffled."""
    df = df.filter(F.col(key).isNotNull())
    duplicate_ids = (
        df.groupBy(key)
        .agg(F.count("*").alias("n_rows"))
        .filter("n_rows > 1")
        .select(key)
    )
    if not duplicate_ids.count():
        return df
    duplicate_ids = broadcast_if_small(materialise(duplicate_ids))
    keyed_rows = df.select(key, F.struct("*").alias("row"))
    preferred_row = F.max_by(
        "row", F.struct(F.col("row")[content_col], F.col("row").cast("string"))
    )
    deduplicated = (
        keyed_rows.join(duplicate_ids, key, "semi")
        .groupBy(key)
        .agg(preferred_row.alias("row"))
    )
    return (
        keyed_rows.join(duplicate_ids, key, "anti").union(deduplicated).select("row.*")
    )


def select_texts(documents: DataFrame, *extra_cols: str) -> DataFrame:
    """Return one row per document with ``doc_id``, a non-null ``text`` and ``extra_cols``."""
    deduplicated = deduplicate_by_id(
        documents.select(
            F.col("doc_id").cast("long"), F.col("text").cast("string"), *extra_cols
        )
    )
    return deduplicated.withColumn("text", F.coalesce("text", F.lit("")))


def filter_documents_by_id(
    documents: DataFrame, ids: DataFrame, how: str = "semi"
) -> DataFrame:
    """Keep the documents whose ``doc_id`` is in ``ids``, or exclude them with ``how="anti"``.

    The ids are packed into bitmasks covering 64 consecutive ids each, then materialised to check their size.
    If the bitmap is small enough to broadcast, no text is shuffled.
    """

    def bitmap_position(doc_id: Column) -> tuple[Column, Column]:
        numeric_id = doc_id.cast("long")
        return F.shiftright(numeric_id, 6), numeric_id.bitwiseAND(63).cast("int")

    word, bit = bitmap_position(F.col("doc_id"))
    mask = F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), bit))
    bitmap = broadcast_if_small(
        materialise(ids.groupBy(word.alias("word")).agg(mask.alias("mask")))
    )
    word, bit = bitmap_position(documents["doc_id"])
    return documents.join(
        bitmap, (word == bitmap["word"]) & (F.getbit(bitmap["mask"], bit) == 1), how
    )


def quality_labels(labels: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``good`` for each document whose non-null ``quality`` labels agree."""
    is_good = F.col("quality").cast("boolean")
    label_bounds = labels.groupBy("doc_id").agg(
        F.min(is_good).alias("good"), F.max(is_good).alias("ever_good")
    )
    return label_bounds.filter("doc_id IS NOT NULL AND good = ever_good").select(
        F.col("doc_id").cast("long"), "good"
    )


def is_held_out(fraction: float) -> Column:
    """Check whether ``doc_id`` is in the holdout set, a deterministic hash-based ``fraction`` of all ids."""
    return F.pmod(F.xxhash64("doc_id", F.lit("holdout")), F.lit(1000)) < fraction * 1000


def join_group_table(
    df: DataFrame, group_table: DataFrame, group_col: str, how: str = "left"
) -> DataFrame:
    """Join a lookup table on a group column, such as language, using null-safe equality.

    The lookup is materialised to check its size and broadcast if small. Otherwise Spark can split skewed keys.
    """
    lookup = broadcast_if_small(
        materialise(group_table.withColumnRenamed(group_col, "of_group"))
    )
    return df.join(lookup, F.col(group_col).eqNullSafe(F.col("of_group")), how).drop(
        "of_group"
    )


def with_duplicate_group(df: DataFrame, key: str, id_col: str) -> DataFrame:
    """Add ``group_first`` (the minimum ``id_col`` per ``key``) and ``group_size``. ``df`` is scanned twice.

    Groups are partially aggregated before the shuffle and joined back in a way that lets Spark split skewed keys.
    """
    joined = df.join(find_duplicate_keys(df, [key], id_col), key, "left")
    return joined.withColumn("group_first", F.coalesce("group_first", id_col)).fillna(
        {"group_size": 1}
    )
