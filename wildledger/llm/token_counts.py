"""Token counting, cached by content digest to avoid re-encoding a text within or across runs."""

from collections.abc import Callable

import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wildledger.llm.corpus import filter_documents_by_id, select_texts
from wildledger.llm.tasks import map_batches
from wildledger.llm.tokenizer import Tokenizer
from wildledger.session import materialise, repartition_small_scan
from wildledger.sources.files import Folder

_CACHE_SCHEMA = "digest binary, n_tokens long"


def count_tokens(
    documents: DataFrame,
    tokenizer: Tokenizer,
    cache_dir: str,
    normalise: Callable[[Column], Column] | None = None,
) -> DataFrame:
    """Return one row per document with its ``doc_id``, UTF-8 size ``n_bytes`` and token count ``n_tokens``.

    ``cache_dir`` is a shared directory of counts, keyed by the tokenizer's version digest and the SHA-256 of the
    normalised text. The cache join involves only digests, not texts. For each cache miss, one document is encoded
    and its count is appended. Runs can share a cache because entries are deduplicated on read.

    Null texts are treated as empty and have no tokens. ``normalise`` optionally transforms texts further;
    its output is used for both hashing and encoding, so cache hits are always exact. Texts are never truncated.
    Missing and duplicate ids are handled as described in ``corpus``. Empty input returns no rows.
    """
    spark = documents.sparkSession
    normalised_text = (
        F.coalesce(normalise(F.col("text")), F.lit("")) if normalise else F.col("text")
    )
    texts = select_texts(documents).select(
        "doc_id", F.octet_length("text").alias("n_bytes"), normalised_text.alias("text")
    )
    doc_digests = materialise(
        texts.selectExpr(
            "doc_id", "bigint(n_bytes)", "unhex(sha2(text, 256)) AS digest"
        )
    )
    unique_digests = doc_digests.groupBy("digest").agg(F.min("doc_id").alias("doc_id"))
    cache_lookup = materialise(
        unique_digests.join(
            read_cached_counts(spark, tokenizer, cache_dir), "digest", "left"
        )
    )
    token_counts = cache_lookup.filter("n_tokens IS NOT NULL").drop("doc_id")
    cache_misses = cache_lookup.filter("n_tokens IS NULL")
    if not cache_misses.isEmpty():
        new_counts = map_batches(
            filter_documents_by_id(
                repartition_small_scan(texts.select("doc_id", "text")), cache_misses
            ),
            lambda batch: [
                batch["doc_id"],
                pc.list_value_length(tokenizer.encode(batch["text"])),
            ],
            "doc_id long, n_tokens long",
        )
        new_entries = materialise(
            cache_misses.drop("n_tokens")
            .join(new_counts, "doc_id")
            .select("digest", "n_tokens")
        )
        new_entries.write.mode("append").parquet(
            f"{cache_dir}/{_cache_partition(tokenizer)}"
        )
        token_counts = token_counts.union(new_entries)
    # Both sides are materialised, so Spark can split partitions skewed by a heavily duplicated text.
    return doc_digests.join(token_counts, "digest").select(
        "doc_id", "n_bytes", "n_tokens"
    )


def read_cached_counts(
    spark: SparkSession, tokenizer: Tokenizer, cache_dir: str
) -> DataFrame:
    """Return the ``digest`` and ``n_tokens`` of each text cached for this tokenizer."""
    if not Folder(spark, cache_dir).exists(_cache_partition(tokenizer)):
        return spark.sql("SELECT binary(NULL) AS digest, 0L AS n_tokens WHERE false")
    entries = spark.read.schema(_CACHE_SCHEMA).parquet(
        f"{cache_dir}/{_cache_partition(tokenizer)}"
    )
    return entries.groupBy("digest").agg(F.min("n_tokens").alias("n_tokens"))


def _cache_partition(tokenizer: Tokenizer) -> str:
    return f"tokenizer={tokenizer.version}"
