"""Queries that run each operator with production settings on a full table from a folder of Parquet tables.

Texts and token ids are replaced with digests to keep results small and comparable between runs.
"""

import hashlib
from collections import Counter
from datetime import UTC, datetime
from itertools import groupby
from operator import itemgetter

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wildledger.llm.chat import format_conversations, decode_conversations
from wildledger.llm.decontamination import find_contamination
from wildledger.llm.packing import chunk_documents, pack_pieces
from wildledger.llm.quality_classifier import classify_by_perplexity
from wildledger.llm.quality_rules import classify_by_rules
from wildledger.llm.simhash import find_near_duplicate_groups
from wildledger.llm.substring_dedup import find_copied_text
from wildledger.llm.suffix_dedup import remove_repeats
from wildledger.llm.tasks import map_shards
from wildledger.llm.token_counts import count_tokens
from wildledger.llm.tokenizer import Tokenizer
from wildledger.llm.warc_reader import read_warc
from wildledger.llm.warc_writer import sha1_hex_to_base32, write_warc
from wildledger.session import create_scratch_folder, get_shuffle_partitions

BYTE_VOCABULARY = "byte_bpe_50k.json"
WORD_VOCABULARY = "word_bpe_49k.json"

TOKEN_LIMIT = 1024
SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT_ID = 1

# Pages have no capture timestamp, so use a fixed one to keep the archives reproducible.
CAPTURED = datetime(2025, 1, 1, tzinfo=UTC)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from ``folder``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def trusted_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ids of documents labelled as good quality and not labelled as toxic."""
    return (
        table(spark, folder, "labels")
        .filter("quality = 1 AND toxic IS DISTINCT FROM 1")
        .select("doc_id")
    )


def build_sequence_layout(documents: DataFrame) -> DataFrame:
    """Chunk the documents, pack the chunks into training sequences and return each chunk's position."""
    tokenizer = Tokenizer(
        documents.sparkSession, WORD_VOCABULARY, splits_at_spaces=True
    )
    chunks = chunk_documents(
        documents, tokenizer, END_OF_DOCUMENT_ID, SEQUENCE_TOKENS, keep_ids=False
    )
    return pack_pieces(chunks, SEQUENCE_TOKENS)


def chat_digests(turns: DataFrame, **size_options: int) -> DataFrame:
    """Format conversations as prefix trees, decode each from its tokens, and hash its turns and loss target text."""
    tokenizer = Tokenizer(turns.sparkSession, BYTE_VOCABULARY, splits_at_spaces=True)
    forest = format_conversations(turns, tokenizer, **size_options)
    single_record, multi_record = (
        decode_conversations(
            forest._replace(trees=forest.trees.filter(condition)), tokenizer
        ).selectExpr(
            "path_id",
            "offset",
            "bigint(size(turns)) AS n_turns",
            r"concat_ws('', transform(turns, turn -> concat(turn.role, '\n', turn.text, '\n'))) AS listing",
            "learned",
            "bigint(length(formatted)) AS formatted_chars",
        )
        for condition in ("n_records = 1", "n_records > 1")
    )
    path_digests = single_record.selectExpr(
        "path_id",
        "n_turns",
        "sha2(listing, 256) AS turns_sha256",
        "bigint(length(learned)) AS loss_chars",
        "sha2(learned, 256) AS loss_sha256",
        "formatted_chars",
    )
    path_digests = path_digests.union(
        _digest_in_order(multi_record, path_digests.schema.toDDL())
    )
    return (
        forest.members.select("conv_id", "path_id")
        .join(path_digests, "path_id")
        .drop("path_id")
    )


def _digest_in_order(records: DataFrame, schema: str) -> DataFrame:
    """Hash each path's records in offset order.

    SHA-256 is sequential, so all records of a path stream through a single task, one batch in memory at a time.
    """

    def digest_shard(_, batches):
        rows = (row for batch in batches for row in batch.to_pylist())
        for path_id, group in groupby(rows, itemgetter("path_id")):
            turns_hash = hashlib.sha256()
            loss_hash = hashlib.sha256()
            counts = Counter()
            for record in group:
                turns_hash.update(record["listing"].encode())
                loss_hash.update(record["learned"].encode())
                counts.update(
                    turns=record["n_turns"],
                    learned=len(record["learned"]),
                    all=record["formatted_chars"],
                )
            row = (
                path_id,
                counts["turns"],
                turns_hash.hexdigest(),
                counts["learned"],
                loss_hash.hexdigest(),
                counts["all"],
            )
            yield [[value] for value in row]

    n_shards = get_shuffle_partitions(records.sparkSession)
    sharded = records.withColumn(
        "shard", F.pmod(F.xxhash64("path_id"), F.lit(n_shards))
    )
    return map_shards(sharded, digest_shard, schema, n_shards, ["path_id", "offset"])


def perplexity_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's perplexity under a model of trusted text and whether it passes its language's cutoff."""
    return classify_by_perplexity(
        table(spark, folder, "documents"), trusted_ids(spark, folder)
    )


def copied_words(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's words in 50-word spans duplicated from earlier documents, and hash the remaining text."""
    single_spaced = F.trim(
        F.regexp_replace("text", r"[\x09-\x0D][\x09-\x0D ]*| [\x09-\x0D ]+", " ")
    )
    deduplicated = find_copied_text(table(spark, folder, "documents"))
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(single_spaced, 256).alias("kept_sha256"),
    )


def simhash_components(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's hexadecimal fingerprint and the smallest id in its near-duplicate group."""
    groups = find_near_duplicate_groups(table(spark, folder, "documents"))
    return groups.selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's metrics and whether it passes the base check and its language's certified cutoffs."""
    classified = classify_by_rules(
        table(spark, folder, "documents"), table(spark, folder, "labels")
    )
    metric_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    failed_rules = F.array_join("failed_rules", ",").alias("failed_rules")
    return classified.select(
        "doc_id", *metric_cols, "base_failed", "kept", failed_rules
    )


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Run ``build_sequence_layout`` on all documents."""
    return build_sequence_layout(table(spark, folder, "documents"))


def repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's bytes removed as duplicates of earlier 100-byte substrings, and hash the remaining text."""
    return remove_repeats(table(spark, folder, "documents")).selectExpr(
        "doc_id",
        "n_bytes",
        "n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's benchmark overlap in words, a digest of the matched items and a contamination flag."""
    contamination = find_contamination(
        table(spark, folder, "documents"), table(spark, folder, "benchmark")
    )
    return contamination.selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(sort_array(CAST(item_ids AS array<string>)), ','), 256) AS items_sha256",
        "contaminated",
    )


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's bytes and tokens using an empty cache, and flag documents over the token limit."""
    tokenizer = Tokenizer(spark, BYTE_VOCABULARY, splits_at_spaces=True)
    counts = count_tokens(
        table(spark, folder, "documents"),
        tokenizer,
        create_scratch_folder(spark, "token-cache").path,
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC archives in scratch space, read them back and return each record's metadata."""

    def parse_page_id(header: str) -> Column:
        return F.regexp_substr(F.col("headers")[header], F.lit("-?[0-9]+")).cast("long")

    archive_dir = f"{create_scratch_folder(spark, 'warc').path}/archives"
    write_warc(table(spark, folder, "pages"), archive_dir, CAPTURED)
    records = read_warc(spark, archive_dir).withColumn("sha1", F.sha1("payload"))
    record_type = F.col("headers")["warc-type"]
    content_length = F.regexp_extract(
        "http_headers", "Content-Length: ([0-9]+)", 1
    ).cast("long")
    header_digest = F.substring_index(F.col("headers")["warc-payload-digest"], ":", -1)
    return records.select(
        parse_page_id("warc-record-id").alias("page_id"),
        F.when(record_type == "revisit", content_length)
        .otherwise(F.length("payload"))
        .alias("payload_bytes"),
        F.when(record_type == "revisit", header_digest)
        .otherwise(sha1_hex_to_base32(F.col("sha1")))
        .alias("payload_digest"),
        record_type.alias("record_type"),
        parse_page_id("warc-refers-to").alias("refers_to"),
    )
