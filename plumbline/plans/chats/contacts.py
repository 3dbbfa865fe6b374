"""Support contacts: timestamp parsing and per-customer feature engineering."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plumbline.functions.categories import is_valid_label, map_values
from plumbline.operators.distributions import (
    compute_correlation_matrix,
    compute_histogram,
    with_label_rank,
)
from plumbline.operators.preview import get_head_and_tail, sample_deterministically
from plumbline.operators.sequences import (
    fit_ordinal_codes,
    get_latest_events,
    padded_sequence,
    with_ordinal_codes,
    with_parsed_timestamp,
)
from plumbline.runtime import materialize, repartition_small_scan
from plumbline.sources.outputs import Outputs
from plumbline.sources.schemas import CHAT_LOGS
from plumbline.sources.tables import read_table

LABEL = "churned_30d"
LOG_ORDER = ["customer_id", "ts", "log_id"]
MAIN_FEATURES = (
    "n_interactions",
    "pct_negative",
    "n_escalations",
    "avg_response_time",
    "pct_resolved",
    "avg_sentiment_score",
)

SEQUENCE_LENGTH = 10
CODED_COLUMNS = ("intent", "channel")
# The fill value for missing response times, and the cap used to normalise them.
DEFAULT_RESPONSE_MINUTES = 10
LONG_RESPONSE_MINUTES = 60


def chat_repair_timestamps(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Return contacts with a parseable timestamp, including the parsed value and its source format.

    Side output: ``unparsed_times``.
    """
    Outputs(spark, output).write(unparsed_times=chat_unparsed_times(spark, source))
    parsed = _read_timestamped_logs(spark, source).filter("ts IS NOT NULL")
    return parsed.select("log_id", "customer_id", "session_id", "ts", "date_form")


def chat_unparsed_times(spark: SparkSession, source: str) -> DataFrame:
    """Count the contacts dropped for each unparseable timestamp string."""
    return (
        _read_timestamped_logs(spark, source)
        .filter("ts IS NULL")
        .groupBy("ts_text")
        .agg(F.count("*").alias("n_dropped"))
    )


def chat_preview_rows(
    spark: SparkSession, source: str, output: str | None = None, *, count: int = 10
) -> DataFrame:
    """Return the first and last rows of the parsed log, ordered by customer and timestamp.

    Side output: ``sampled_times``, a deterministic sample of eight raw timestamp strings.
    """
    raw_timestamps = read_table(spark, source, CHAT_LOGS).select("log_id", "ts_text")
    Outputs(spark, output).write(
        sampled_times=sample_deterministically(raw_timestamps, "log_id", 8)
    )
    parsed = materialize(
        _read_timestamped_logs(spark, source)
        .filter("ts IS NOT NULL")
        .select("log_id", "customer_id", "ts")
    )
    return get_head_and_tail(parsed, LOG_ORDER, count)


def chat_customer_features(spark: SparkSession, source: str) -> DataFrame:
    """Aggregate each customer's support history into churn features."""
    return build_customer_features(read_contacts(spark, source))


def chat_feature_correlations(spark: SparkSession, source: str) -> DataFrame:
    """Compute pairwise correlations of the main churn features and the label, ranked by strength of label correlation."""
    return with_label_rank(
        compute_correlation_matrix(
            chat_customer_features(spark, source), [LABEL, *MAIN_FEATURES]
        ),
        LABEL,
    )


def chat_feature_histograms(
    spark: SparkSession, source: str, *, bins: int = 25
) -> DataFrame:
    """Compute histograms of each main feature for churned and retained customers."""
    labelled = chat_customer_features(spark, source).filter(is_valid_label(LABEL))
    values = materialize(
        labelled.select(F.col(LABEL).alias("label"), *MAIN_FEATURES)
    ).unpivot("label", list(MAIN_FEATURES), "feature", "value")
    return compute_histogram(values, ["feature", "label"], "value", bins).drop(
        "bin_start", "bin_end"
    )


def chat_last_sequences(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Encode each customer's last ten contacts as a numeric sequence. Side output: ``codes``."""
    sequences, codes = build_contact_sequences(
        materialize(read_contacts(spark, source))
    )
    Outputs(spark, output).write(codes=codes)
    return sequences


def read_contacts(spark: SparkSession, source: str) -> DataFrame:
    """Read the contacts that have a customer ID and a parseable timestamp."""
    return (
        _read_timestamped_logs(spark, source)
        .filter(is_usable_contact())
        .drop("ts_text", "date_form", "session_id")
    )


def is_usable_contact() -> Column:
    """Return a predicate for rows with a non-null customer ID and parsed timestamp."""
    return F.expr("customer_id IS NOT NULL AND ts IS NOT NULL")


def build_customer_features(contacts: DataFrame) -> DataFrame:
    """Build one row of churn features per customer from valid contacts."""
    return build_features_from_aggregates(aggregate_by_channel(contacts))


def aggregate_by_channel(contacts: DataFrame) -> DataFrame:
    """Aggregate batch or streaming contacts by customer and channel. Each aggregate uses fixed-size state."""
    first_label = f"min(struct(ts, log_id, {LABEL})) FILTER (WHERE {LABEL} IS NOT NULL) AS first_label"
    return contacts.groupBy("customer_id", "channel").agg(
        F.count("*").alias("n"),
        F.expr("count_if(intent = 'escalation') AS n_escalations"),
        F.expr("count_if(intent = 'cancellation') AS n_cancellations"),
        F.expr("count_if(sentiment = 'negative') AS n_negative"),
        F.expr("count_if(sentiment = 'positive') AS n_positive"),
        F.count("resolved").alias("n_outcomes"),
        F.sum("resolved").alias("n_resolved"),
        F.count("response_time_min").alias("n_responses"),
        F.sum("response_time_min").alias("total_response_time"),
        F.max("response_time_min").alias("max_response_time"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.expr(first_label),
    )


def build_features_from_aggregates(channel_aggregates: DataFrame) -> DataFrame:
    """Roll up the complete output of :func:`aggregate_by_channel` into per-customer features."""
    span_days = "(max(last_ts) - min(first_ts)) div INTERVAL '1' DAY"
    features = (
        "sum(n) AS n_interactions",
        "count(channel) AS n_channels",
        "sum(n_escalations) AS n_escalations",
        "sum(n_cancellations) AS n_cancellations",
        "sum(n_negative) / sum(n) AS pct_negative",
        "try_divide(sum(n_resolved), sum(n_outcomes)) AS pct_resolved",
        "try_divide(sum(total_response_time), sum(n_responses)) AS avg_response_time",
        "max(max_response_time) AS max_response_time",
        "sum(n_positive - n_negative) / sum(n) AS avg_sentiment_score",
        f"{span_days} AS span_days",
        "sum(n_escalations) / sum(n) AS escalation_rate",
        f"sum(n) / ({span_days} + 1) AS interactions_per_day",
        f"min(first_label).{LABEL} AS {LABEL}",
    )
    return channel_aggregates.groupBy("customer_id").agg(*map(F.expr, features))


def build_contact_sequences(
    contacts: DataFrame, codes: DataFrame | None = None
) -> tuple[DataFrame, DataFrame]:
    """Return each customer's padded contact sequence and the ordinal codes for intent and channel.

    Pass saved ``codes`` to encode new contacts; unseen categories are encoded as 0.
    """
    codes = (
        fit_ordinal_codes(contacts, CODED_COLUMNS, LOG_ORDER)
        if codes is None
        else codes
    )
    step_features = [
        F.expr("coalesce((intent_code + 1) / intent_codes, 0)"),
        map_values("sentiment", {"negative": 0.0, "positive": 1.0}, 0.5),
        F.expr("coalesce(channel_code / greatest(channel_codes - 1, 1), 0)"),
        F.zeroifnull("resolved"),
        F.expr(
            f"least(coalesce(response_time_min, {DEFAULT_RESPONSE_MINUTES}) / {LONG_RESPONSE_MINUTES}, 1)"
        ),
    ]
    latest = get_latest_events(
        contacts, "customer_id", ["ts", "log_id"], SEQUENCE_LENGTH
    )
    sequences = (
        with_ordinal_codes(latest, codes, CODED_COLUMNS)
        .groupBy("customer_id")
        .agg(
            padded_sequence(step_features, SEQUENCE_LENGTH).alias("contacts"),
            F.expr("int(count(*)) AS n_used"),
        )
    )
    labels = contacts.groupBy("customer_id").agg(_first_label().alias("label"))
    return sequences.join(labels, "customer_id"), codes


def _read_timestamped_logs(spark: SparkSession, source: str) -> DataFrame:
    return with_parsed_timestamp(
        repartition_small_scan(read_table(spark, source, CHAT_LOGS), "log_id"),
        "ts_text",
    )


def _first_label() -> Column:
    return F.expr(
        f"min_by({LABEL}, struct(ts, log_id)) FILTER (WHERE {LABEL} IS NOT NULL)"
    )
