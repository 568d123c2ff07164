"""Streams that monitor incoming sightings. Each maintains an output table with the same name as the stream."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wildledger.config import SensitiveList
from wildledger.functions import rules, text
from wildledger.functions import vocabulary as V
from wildledger.operators.taxa import get_sensitive_taxa, resolve_taxon
from wildledger.session import materialise
from wildledger.sources.warehouse import Transaction, Warehouse
from wildledger.streaming import buckets
from wildledger.streaming.feed import Feed, start

MONTHLY_COUNTS = "monthly_taxon_counts"
ALERTS = "threatened_alerts"
FIRST_RECORDS = "first_records"
CAMPAIGNS = "observer_campaigns"
OBSERVER_DAYS = "observer_days"

_COMMUNE_BUCKETS = 16


def stream_monthly_counts(
    feed: Feed, target: Warehouse, taxa: DataFrame
) -> StreamingQuery:
    """Count sightings, presences and individuals per month and accepted taxon.

    A late-arriving sighting updates the month in which it was observed.
    """
    key_cols = ["month_start", "cd_ref"]
    sightings_df = (
        resolve_taxon(feed.read(target.spark), taxa)
        .select(
            "id_obs",
            F.trunc(rules.sighting_day(), "month").alias("month_start"),
            "cd_ref",
            "effectif",
        )
        .filter("month_start IS NOT NULL")
    )
    metrics = {
        "n_sightings": F.lit(1),
        "n_present": rules.is_present().cast("int"),
        "n_individuals": F.expr("greatest(effectif, 0)"),
    }

    def apply_batch(txn: Transaction, batch_df: DataFrame) -> None:
        new_df = buckets.deduplicate_and_append(
            txn, "counted_sightings", batch_df, ["id_obs"]
        ).select(*key_cols, *rules.alias_columns(metrics))
        year_buckets = buckets.get_affected_buckets(
            new_df, buckets.bucket_by_year("month_start")
        )
        grouped = (
            txn.read(MONTHLY_COUNTS, buckets=year_buckets)
            .unionByName(new_df)
            .groupBy(*key_cols)
        )
        totals_df = grouped.agg(*[F.sum(name).alias(name) for name in metrics])
        txn.replace_buckets(
            MONTHLY_COUNTS,
            year_buckets,
            totals_df,
            buckets.bucket_by_year("month_start"),
        )

    return start(sightings_df, feed, target, MONTHLY_COUNTS, apply_batch)


def stream_alerts(
    feed: Feed,
    target: Warehouse,
    taxa: DataFrame,
    taxon_status: DataFrame,
    sensitive: SensitiveList,
) -> StreamingQuery:
    """Alert when a sensitive taxon is found dead or its location is publishable, once per sighting and alert type."""
    conditions = {
        "found_dead": F.col("determination") == V.FOUND_DEAD,
        "publishable": rules.is_publishable(),
    }
    alerts_df = (
        resolve_taxon(feed.read(target.spark), taxa)
        .join(get_sensitive_taxa(taxon_status, sensitive), "cd_ref", "semi")
        .select(
            "id_obs",
            F.explode(V.matching_labels(conditions)).alias("alert"),
            "cd_ref",
            "code_insee",
        )
    )
    key_cols = ["id_obs", "alert"]
    return start(
        alerts_df,
        feed,
        target,
        ALERTS,
        lambda txn, df: buckets.deduplicate_and_append(txn, ALERTS, df, key_cols),
    )


def stream_first_records(
    feed: Feed, target: Warehouse, taxa: DataFrame
) -> StreamingQuery:
    """Track the earliest and latest non-rejected presence of each taxon in each commune.

    Min and max are unaffected by duplicates, so no deduplication is needed: the state is one row per commune and taxon.
    """
    key_cols = ["code_insee", "cd_ref"]
    is_valid_presence = rules.is_present() & ~F.col("statut_validation").eqNullSafe(
        V.REJECTED
    )
    records_df = (
        resolve_taxon(feed.read(target.spark).filter(is_valid_presence), taxa)
        .withColumn("day", rules.sighting_day())
        .filter("cd_ref IS NOT NULL AND day IS NOT NULL AND code_insee <> ''")
        .groupBy(*key_cols)
        .agg(
            F.expr("min(struct(day, id_obs)) AS earliest"),
            F.expr("max(day) AS last_date"),
        )
        .selectExpr(
            *key_cols,
            "earliest.day AS first_date",
            "earliest.id_obs AS first_id_obs",
            "last_date"
        )
    )

    def apply_batch(txn: Transaction, updates_df: DataFrame) -> None:
        buckets.upsert(
            txn,
            FIRST_RECORDS,
            updates_df,
            key_cols,
            F.pmod(F.xxhash64("code_insee"), F.lit(_COMMUNE_BUCKETS)),
        )

    return start(records_df, feed, target, FIRST_RECORDS, apply_batch, "update")


def assign_campaign_numbers(periods_df: DataFrame, max_gap_days: int) -> DataFrame:
    """Sessionise each observer's periods, adding a ``campaign`` number that increments at gaps over ``max_gap_days``.

    Each window partition holds at most two rows per calendar day.
    """
    window = Window.partitionBy("source_id").orderBy("first_date", "last_date")
    prev_end_date = F.max("last_date").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged_df = periods_df.withColumn(
        "after_break", F.datediff("first_date", prev_end_date) > max_gap_days
    )
    return flagged_df.withColumn(
        "campaign", F.count_if("after_break").over(window)
    ).drop("after_break")


def stream_campaigns(
    feed: Feed, target: Warehouse, max_gap_days: int = 3
) -> StreamingQuery:
    """Sessionise each observer's sightings into field campaigns.

    A late-arriving sighting can merge two campaigns of any age, which a session window cannot do once the
    watermark has closed it. Instead, each batch's days are merged into the existing campaigns that end late
    enough to be within ``max_gap_days`` of them. Campaigns are bucketed by end year.
    """
    day_key_cols = ["source_id", "day"]
    day_bucket = buckets.bucket_by_year("day")

    def update_observer_days(txn: Transaction, batch_df: DataFrame) -> DataFrame:
        exploded_df = buckets.deduplicate_and_append(
            txn, "campaign_sightings", batch_df, ["id_obs"]
        ).select(
            F.explode(F.array_distinct(text.parse_id_list(F.col("observateur")))).alias(
                "source_id"
            ),
            "day",
        )
        existing_df = txn.read(
            OBSERVER_DAYS, buckets=buckets.get_affected_buckets(batch_df, day_bucket)
        ).withColumn("n_days", F.lit(0))
        counts_df = exploded_df.groupBy(*day_key_cols).agg(
            F.count("*").alias("n_sightings")
        )
        days_df = materialise(
            counts_df.join(existing_df, day_key_cols, "left").fillna({"n_days": 1})
        )
        txn.append(OBSERVER_DAYS, days_df.filter("n_days = 1"), bucket=day_bucket)
        return days_df

    def apply_batch(txn: Transaction, batch_df: DataFrame) -> None:
        days_df = update_observer_days(txn, batch_df)
        cutoff = F.date_from_unix_date(
            F.lit(days_df.agg(F.min(F.unix_date("day")) - max_gap_days).first()[0])
        )
        observers_df = days_df.select("source_id").distinct()
        existing_df = (
            txn.read(CAMPAIGNS)
            .filter(F.col("last_date") >= cutoff)
            .join(observers_df, "source_id", "semi")
        )
        periods_df = days_df.withColumns(
            {"first_date": F.col("day"), "last_date": F.col("day")}
        )
        numbered_df = assign_campaign_numbers(
            existing_df.unionByName(periods_df, allowMissingColumns=True), max_gap_days
        )
        has_new_sightings = (
            F.count("day").over(Window.partitionBy("source_id", "campaign")) > 0
        )
        affected_df = materialise(
            numbered_df.withColumn("has_news", has_new_sightings).filter("has_news")
        )
        agg_funcs = {
            "first_date": F.min,
            "last_date": F.max,
            "n_days": F.sum,
            "n_sightings": F.sum,
        }
        merged_df = affected_df.groupBy("source_id", "campaign").agg(
            *[func(name).alias(name) for name, func in agg_funcs.items()]
        )
        key_cols = ["source_id", "last_date"]
        bucket = buckets.bucket_by_year("last_date")
        buckets.upsert(
            txn,
            CAMPAIGNS,
            merged_df.drop("campaign"),
            key_cols,
            bucket,
            retired=affected_df.filter("day IS NULL"),
        )

    sightings_df = (
        feed.read(target.spark)
        .filter("date_obs IS NOT NULL")
        .selectExpr("id_obs", "date_obs AS day", "observateur")
    )
    return start(sightings_df, feed, target, CAMPAIGNS, apply_batch)
