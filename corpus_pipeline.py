"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output, and the directory containing the
``labels`` and ``benchmark`` tables. All stages but the last preserve the input columns, including extra
ones. Every stage drops rows with a null ``doc_id``, deduplicates on ``doc_id`` by keeping the row whose
text sorts last, and returns an empty result for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wildledger.llm.corpus import deduplicate_by_id, filter_documents_by_id
from wildledger.llm.decontamination import find_contamination
from wildledger.llm.quality_classifier import classify_by_perplexity
from wildledger.llm.queries import build_sequence_layout, table, trusted_ids
from wildledger.llm.simhash import find_near_duplicate_groups
from wildledger.llm.substring_dedup import remove_copied_text
from wildledger.session import materialise


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that have no words or fail a perplexity filter trained on the trusted subset of ``docs``."""
    return _exclude_documents(
        docs,
        classify_by_perplexity(docs, trusted_ids(spark, sf_dir)).filter("NOT kept"),
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each SimHash group. Null and empty texts form one group."""
    return _exclude_documents(
        docs, find_near_duplicate_groups(docs).filter("doc_id <> component_id")
    )


def cut_copied_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove 50-word spans seen in an earlier document and recompute ``n_chars``. Drop fully duplicated documents."""
    return remove_copied_text(docs).withColumn("n_chars", F.length("text").cast("long"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% benchmark overlap. Null and empty texts are kept."""
    return _exclude_documents(
        docs,
        find_contamination(docs, table(spark, sf_dir, "benchmark")).filter(
            "contaminated"
        ),
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece with its position in a training sequence. Null text is treated as empty."""
    return build_sequence_layout(docs)


STAGES = [
    ("quality_classifier", drop_low_quality),
    ("simhash_near_dedup", drop_near_duplicates),
    ("substring_dedup", cut_copied_text),
    ("benchmark_decontamination", drop_contaminated),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materialising each result to shared scratch space."""
    docs = table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialise(stage(spark, docs, sf_dir))
    return docs


def _exclude_documents(docs: DataFrame, rejected_df: DataFrame) -> DataFrame:
    return filter_documents_by_id(deduplicate_by_id(docs), rejected_df, "anti")
