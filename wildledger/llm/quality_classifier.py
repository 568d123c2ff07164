"""Perplexity-based quality filtering with a language model trained on trusted text and per-language cutoffs."""

from contextvars import copy_context
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wildledger.llm import kneser_ney
from wildledger.llm.corpus import filter_documents_by_id, select_texts, join_group_table
from wildledger.session import materialise, scratch_scope, repartition_small_scan

_STEPS_PER_NAT = 1000
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def classify_by_perplexity(
    documents: DataFrame,
    trusted_ids: DataFrame,
    corpus_quantile: float = 0.8,
    trusted_quantile: float = 0.998,
    n_folds: int = 2,
    **model_params: int,
) -> DataFrame:
    """Return one row per document with ``doc_id``, ``lang``, ``n_words``, ``perplexity``, ``cutoff`` and ``kept``.

    ``trusted_ids`` holds the ``doc_id`` of known good documents. A model assigns low perplexity to its own
    training data, so texts are hashed into ``n_folds`` folds and each fold is scored by a model trained on all
    trusted text in the other folds. ``model_params`` are passed to ``kneser_ney.train``. Documents are scored
    without truncation and kept if their perplexity does not exceed their language's cutoff from
    ``compute_language_cutoffs``, so tied documents get the same result.

    Texts that are null or contain no words have no perplexity and are rejected. A null language is treated as
    its own group. If fewer than two folds contain trusted text, there is no cutoff and every document with words
    is kept. Missing and duplicate ids are handled as described in ``corpus``. Empty input returns no rows.
    """
    texts = select_texts(documents, "lang")
    with_fold = repartition_small_scan(texts.drop("lang")).withColumn(
        "fold", F.pmod(F.xxhash64("text"), F.lit(n_folds))
    )
    trusted = filter_documents_by_id(with_fold, trusted_ids)
    fold_filters = [F.col("fold") == fold for fold in range(n_folds)]
    fold_scores, has_training_data = zip(
        *(
            _score_fold(
                trusted.filter(~in_fold), with_fold.filter(in_fold), model_params
            )
            for in_fold in fold_filters
        )
    )

    trusted_flags = (
        trusted_ids.select("doc_id")
        .distinct()
        .withColumn("trusted", F.lit(all(has_training_data)))
    )
    text_hashes = texts.select("doc_id", "lang", F.xxhash64("text").alias("text_hash"))
    scores = text_hashes.join(
        reduce(DataFrame.union, fold_scores), "doc_id", "left"
    ).join(trusted_flags, "doc_id", "left")
    scores = materialise(scores.fillna({"n_words": 0, "trusted": False}))
    with_cutoffs = join_group_table(
        scores,
        compute_language_cutoffs(scores, corpus_quantile, trusted_quantile),
        "lang",
    )
    kept_expr = "n_words > 0 AND coalesce(perplexity <= cutoff, true) AS kept"
    return with_cutoffs.selectExpr(
        "doc_id", "lang", "n_words", "perplexity", "cutoff", kept_expr
    )


def _score_fold(
    train_texts: DataFrame, holdout_texts: DataFrame, model_params: dict[str, int]
) -> tuple[DataFrame, bool]:
    """Return the materialised scores of ``holdout_texts`` and whether the model was trained on any words.

    The model and its shuffle files are cleaned up before returning, so only one fold's are on disk at a time.
    """
    spark = holdout_texts.sparkSession
    outer_context = copy_context()
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        with scratch_scope(spark):
            model = kneser_ney.train(train_texts, **model_params)
            return outer_context.run(materialise, model.score(holdout_texts)), bool(
                model.shard_words.any()
            )
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_setting)


def compute_language_cutoffs(
    scores: DataFrame, corpus_quantile: float, trusted_quantile: float
) -> DataFrame:
    """Compute a ``cutoff`` per language from all rows of ``lang``, ``text_hash``, ``perplexity`` and ``trusted``.

    The cutoff is the higher of two quantiles. The quantile over the language's distinct texts caps how many of
    them can be rejected. The quantile over its trusted documents protects good text when the corpus is mostly
    clean. Duplicates count once in the first, so repeated low-quality text cannot raise the cutoff. If a language
    has too few trusted documents to estimate their quantile, the one pooled over all languages is a lower bound.
    Perplexities are rounded up by at most 0.1%, so each quantile is exact over a histogram of bounded size.
    """

    def quantile(fraction: float, condition: str) -> Column:
        return F.expr(
            f"percentile_disc({fraction}) WITHIN GROUP (ORDER BY step) FILTER (WHERE {condition})"
        )

    binned = scores.filter("perplexity IS NOT NULL").withColumn(
        "step", F.ceil(F.log("perplexity") * _STEPS_PER_NAT)
    )
    pooled_quantile = F.lit(
        binned.agg(quantile(trusted_quantile, "trusted")).first()[0]
    ).cast("double")
    fallback = F.when(
        F.count_if("trusted") * (1 - trusted_quantile) < 1, pooled_quantile
    )
    deduplicated = (
        binned.select("lang", "text_hash", "step")
        .distinct()
        .selectExpr("lang", "step", "false AS trusted")
    )
    combined = deduplicated.union(
        binned.filter("trusted").select(*deduplicated.columns)
    )
    cutoff_bin = F.greatest(
        quantile(corpus_quantile, "NOT trusted"),
        quantile(trusted_quantile, "trusted"),
        fallback,
    )
    return combined.groupBy("lang").agg(
        F.when(pooled_quantile.isNotNull(), F.exp(cutoff_bin / _STEPS_PER_NAT)).alias(
            "cutoff"
        )
    )
