"""Rule-based quality filtering with statistically guaranteed cutoffs, using only Spark SQL functions.

Implements "Learn then Test" (Angelopoulos et al., 2021). Labelled documents are split into a tuning set and a
holdout set. For each stratum and rule, the tuning set selects the cutoff that best separates good documents
from bad. These cutoffs, and progressively relaxed versions of them, are tested on the holdout set against the
null hypothesis that they reject too many good documents. The p-value is an exact binomial tail. The candidates
are nested, so fixed-sequence testing applies and needs no multiple-testing correction within a stratum. A
Bonferroni correction is applied across strata.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wildledger.llm.corpus import (
    is_held_out,
    quality_labels,
    select_texts,
    join_group_table,
)
from wildledger.session import materialise

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOL_PATTERN = r"[#*$%&|<>]+"

# Each rule is a ratio between 0 and 1, where high values indicate low-quality text.
RULES = {
    "symbols": "try_divide(n_symbols, word_chars)",
    "capitals": "try_divide(n_capitals, word_chars)",
    "duplicate_lines": "try_divide(n_dup_lines, n_lines)",
    "repeated_words": "try_divide(n_repeat_words, n_words)",
    "short_words": "try_divide(n_words, word_chars)",
    "long_words": "1 - try_divide(n_words, word_chars)",
}

_CUTOFF_STEPS = 200
_SLACK_STEPS = 50
# Cost of rejecting a good document relative to accepting a bad one, used when proposing cutoffs.
_GOOD_WEIGHT = 5


def classify_by_rules(
    documents: DataFrame,
    labels: DataFrame,
    stratum: str = "lang",
    min_words: int = 50,
    max_repeat_percent: int = 50,
    max_false_rejection: float = 0.05,
    error_probability: float = 0.05,
) -> DataFrame:
    """Return each document's ``compute_text_metrics`` columns plus ``base_failed``, ``failed_rules`` and ``kept``.

    A document fails the base check if it has fewer than ``min_words`` words or more than
    ``max_repeat_percent`` percent of them repeat. The remaining documents are kept unless they exceed a cutoff
    for their stratum. ``certify_cutoffs`` fits the cutoffs on those with a ``quality`` of 0 or 1 in ``labels``.

    Null and empty texts fail the base check. A null stratum is treated as its own group. Null and conflicting
    labels are ignored, and no rules apply to a stratum without certified cutoffs. Missing and duplicate ids
    are handled as described in ``corpus``. Empty input returns no rows.
    """
    base_failed = F.expr(
        f"n_words < {min_words} OR 100 * n_repeat_words > {max_repeat_percent} * n_words"
    )
    stratified = documents.select(
        "doc_id", "text", F.col(stratum).cast("string").alias("stratum")
    )
    metrics = materialise(
        compute_text_metrics(stratified, "stratum").withColumn(
            "base_failed", base_failed
        )
    )
    labelled = metrics.filter("NOT base_failed").join(quality_labels(labels), "doc_id")
    cutoffs = certify_cutoffs(labelled, max_false_rejection, error_probability)
    violations = [
        F.when(F.expr(ratio_expr) > F.col(rule), F.lit(rule))
        for rule, ratio_expr in RULES.items()
    ]
    evaluated = join_group_table(
        metrics, cutoffs.select("stratum", *RULES), "stratum"
    ).select(
        *metrics.columns, F.array_compact(F.array(*violations)).alias("failed_rules")
    )
    return evaluated.withColumn(
        "kept", F.expr("NOT base_failed AND size(failed_rules) = 0")
    )


def compute_text_metrics(documents: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return ``doc_id``, ``passthrough_cols`` and metrics over each full text, without shuffling the text.

    The metrics are ``n_words``, ``word_chars`` (code points in words), ``n_symbols``, ``n_capitals``, ``n_lines``
    (lines containing a word), ``n_dup_lines`` (those that duplicate an earlier line) and ``n_repeat_words``
    (words covered by a trigram that occurs more than once in the text).
    """

    def count_matching_chars(pattern: str) -> Column:
        return F.length("text") - F.length(F.regexp_replace("text", pattern, ""))

    tokenized = _with_columns_no_inline(
        select_texts(documents, *passthrough_cols),
        words=F.regexp_extract_all("text", F.lit(WORD_PATTERN), 0),
        lines=F.filter(F.split("text", "\n"), lambda line: line.rlike(WORD_PATTERN)),
    )
    counts = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.concat_ws("", "words")),
        "n_symbols": count_matching_chars(SYMBOL_PATTERN),
        "n_capitals": count_matching_chars(r"\p{Lu}+"),
        "n_lines": F.size("lines"),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": F.expr(
            "size(array_distinct(flatten(transform(repeats, at -> array(at, at + 1, at + 2)))))"
        ),
    }
    metric_cols = [count.cast("long").alias(name) for name, count in counts.items()]
    return _with_repeated_trigrams(tokenized).select(
        "doc_id", *passthrough_cols, *metric_cols
    )


def certify_cutoffs(
    labelled: DataFrame,
    max_false_rejection: float,
    error_probability: float,
    holdout_fraction: float = 0.6,
) -> DataFrame:
    """Return the strictest cutoffs that pass the holdout test, given text metrics with ``stratum`` and ``good``.

    Each stratum with certified cutoffs gets one row: a column per rule (null if the rule is disabled), the
    holdout counts ``n_good`` and ``n_rejected``, and the ``p_value``. With probability at least
    ``1 - error_probability``, the combined rules reject at most a ``max_false_rejection`` fraction of good
    documents in all strata simultaneously, assuming the labelled ones are independent samples of them.
    """
    ratio_cols = [
        F.expr(ratio_expr).alias(f"{rule}_share") for rule, ratio_expr in RULES.items()
    ]
    labelled = materialise(
        labelled.select(
            "stratum",
            "good",
            is_held_out(holdout_fraction).alias("held_out"),
            *ratio_cols,
        )
    )
    proposals = materialise(_propose_cutoffs(labelled.filter("NOT held_out")))
    alpha = error_probability / max(1, proposals.count())

    slack = F.explode(F.sequence(F.lit(0), F.lit(_SLACK_STEPS - 1)))
    relaxed_cutoffs = {
        rule: F.col(rule) + (1 - F.col(rule)) * F.col("slack") / _SLACK_STEPS
        for rule in RULES
    }
    candidates = proposals.withColumn("slack", slack).withColumns(relaxed_cutoffs)
    is_rejected = F.expr(" OR ".join(f"{rule}_share > {rule}" for rule in RULES))
    test_results = (
        join_group_table(
            labelled.filter("held_out AND good"), candidates, "stratum", "inner"
        )
        .groupBy("stratum", "slack", *RULES)
        .agg(F.count("*").alias("n_good"), F.count_if(is_rejected).alias("n_rejected"))
        .withColumn(
            "p_value",
            binomial_tail(F.col("n_rejected"), F.col("n_good"), max_false_rejection),
        )
    )
    strictest = F.min_by(F.struct(*RULES, "n_good", "n_rejected", "p_value"), "slack")
    certified = (
        test_results.filter(F.col("p_value") <= alpha)
        .groupBy("stratum")
        .agg(strictest.alias("version"))
    )
    return certified.select("stratum", "version.*")


def binomial_tail(successes: Column, trials: Column, probability: float) -> Column:
    """Return the exact probability of at most ``successes`` in ``trials``, summed in log space to avoid underflow."""
    log_odds = F.log(F.lit(probability / (1 - probability)))

    def add_term(acc: Column, k: Column) -> Column:
        log_term = acc["term"] + F.log((trials - k + 1) / k) + log_odds
        log_total = F.greatest(log_term, acc["total"]) + F.log1p(
            F.exp(-F.abs(log_term - acc["total"]))
        )
        return F.struct(log_term.alias("term"), log_total.alias("total"))

    log_p0 = trials * F.log1p(F.lit(-probability))
    k_values = F.filter(F.sequence(F.lit(0), successes), lambda k: k > 0)
    return F.exp(
        F.aggregate(
            k_values, F.struct(log_p0.alias("term"), log_p0.alias("total")), add_term
        )["total"]
    )


def _propose_cutoffs(tuning_set: DataFrame) -> DataFrame:
    """For each stratum and rule, pick the midpoint between adjacent ratios with the highest positive gain, if any."""
    bin_cols = [
        F.ceil(F.col(f"{rule}_share") * _CUTOFF_STEPS).alias(rule) for rule in RULES
    ]
    histogram = (
        tuning_set.select("stratum", "good", *bin_cols)
        .unpivot(["stratum", "good"], list(RULES), "rule", "step")
        .groupBy("stratum", "rule", "step")
        .agg(F.sum(F.when(F.col("good"), -_GOOD_WEIGHT).otherwise(1)).alias("gain"))
    )
    desc_window = Window.partitionBy("stratum", "rule").orderBy(F.desc("step"))
    midpoint = (
        (F.col("step") - 1 + F.lead("step").over(desc_window)) / 2 / _CUTOFF_STEPS
    )
    candidates = histogram.select(
        "stratum",
        "rule",
        F.sum("gain").over(desc_window).alias("gain"),
        midpoint.alias("cutoff"),
    )
    best_cutoffs = [
        F.max(F.when(F.col("rule") == rule, F.struct("gain", "cutoff")))[
            "cutoff"
        ].alias(rule)
        for rule in RULES
    ]
    return (
        candidates.filter("gain > 0 AND cutoff IS NOT NULL")
        .groupBy("stratum")
        .agg(*best_cutoffs)
    )


def _with_repeated_trigrams(tokenized: DataFrame) -> DataFrame:
    """Add ``repeats``, the start positions of the trigrams that occur more than once in ``words``.

    Each trigram is packed into a long, with its hash in the high bits and its position in the low bits, so a
    cheap numeric sort groups candidate duplicates. Only those candidates are then sorted and compared as strings.
    """
    trigram_expr = "words[at], words[at + 1], words[at + 2]"
    hash_keys_expr = f"""sort_array(transform(slice(words, 1, greatest(size(words) - 2, 0)),
        (word, at) -> shiftleft(xxhash64({trigram_expr}), 32) + at))"""
    candidates_expr = """transform(filter(hashed, (key, i) ->
        shiftright(key ^ get(hashed, i - 1), 32) = 0 OR shiftright(key ^ get(hashed, i + 1), 32) = 0),
        key -> int(key & 2147483647))"""
    texts_expr = f"sort_array(transform({candidates_expr}, at -> struct(concat_ws(' ', {trigram_expr}) AS text, at)))"
    repeats_expr = """transform(filter(spelled, (one, i) ->
        one.text = get(spelled, i - 1).text OR one.text = get(spelled, i + 1).text), one -> one.at)"""
    with_hashes = _with_columns_no_inline(tokenized, hashed=F.expr(hash_keys_expr))
    return _with_columns_no_inline(with_hashes, spelled=F.expr(texts_expr)).withColumn(
        "repeats", F.expr(repeats_expr)
    )


def _with_columns_no_inline(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns through a generator, which keeps the optimizer from inlining them into per-element lambdas."""
    return df.select(
        "*",
        F.inline(
            F.array(F.struct(*[value.alias(name) for name, value in columns.items()]))
        ),
    )
