"""Input table schemas, with column aliases and defaults for optional columns."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

POSITION_IN_FILE = "monotonically_increasing_id()"


@dataclass(frozen=True)
class TableSpec:
    """Schema and read options for an input table.

    ``columns`` maps column names to SQL types. ``aliases`` maps column names to alternative names
    common in exported files. ``defaults`` maps optional columns, such as the key of a single-series
    file, to fallback SQL expressions; all other columns are required. ``free_text`` allows line
    breaks inside CSV fields but makes the files non-splittable, so each is read by a single task.
    """

    name: str
    columns: Mapping[str, str]
    aliases: Mapping[str, str] = field(default_factory=dict)
    defaults: Mapping[str, str] = field(default_factory=dict)
    free_text: bool = False

    @property
    def ddl(self) -> str:
        """The schema as a Spark DDL string."""
        return ", ".join(f"{name} {dtype}" for name, dtype in self.columns.items())


def build_sensor_readings_spec(channels: Sequence[str]) -> TableSpec:
    """Build the ``sensor_readings`` table spec for the given sensor channels."""
    key_cols = {"reading_id": "bigint", "machine_id": "bigint", "ts": "timestamp_ntz"}
    return TableSpec(
        "sensor_readings",
        key_cols | dict.fromkeys(channels, "double") | {"machine_status": "int"},
        aliases={"ts": "timestamp"},
        defaults={"reading_id": POSITION_IN_FILE, "machine_id": "0"},
    )


# Batch jobs infer channel columns from this prefix. Streaming jobs must declare theirs (default: CHANNELS).
CHANNEL_PREFIX = "sensor"
CHANNELS = ("sensor_00", "sensor_01", "sensor_02", "sensor_03")

DAILY_SALES = TableSpec(
    "daily_sales",
    {"store_id": "bigint", "sale_date": "date", "amount": "double"},
    aliases={"sale_date": "date", "amount": "sales"},
    defaults={"store_id": "0"},
)

ORDERS = TableSpec(
    "orders",
    {
        "o_orderpriority": "string",
        "o_orderdate": "timestamp_ntz",
        "o_totalprice": "double",
    },
)

SENSOR_READINGS = build_sensor_readings_spec(CHANNELS)

HOSPITAL_RECORDS = TableSpec(
    "hospital_records",
    {
        "record_id": "bigint",
        "patient_id": "bigint",
        "admission_date": "date",
        "department": "string",
        "insurance_type": "string",
        "age": "double",
        "bmi": "string",
        "length_of_stay_days": "double",
        "num_prev_admissions": "int",
        "hba1c": "double",
        "gender": "string",
        "readmitted_30d": "int",
    },
    aliases={"length_of_stay_days": "length_of_stay"},
    # Hash the row contents so that duplicate rows get the same ID and can still be detected.
    defaults={"record_id": "xxhash64(to_json(struct(*)))"},
    free_text=True,
)

STOCK_PRICES = TableSpec(
    "stock_prices",
    {
        "bar_id": "bigint",
        "ticker": "string",
        "trade_date": "date",
        "open_price": "double",
        "high_price": "double",
        "low_price": "double",
        "close_price": "double",
        "volume": "bigint",
    },
    aliases={
        "trade_date": "date",
        "open_price": "open",
        "high_price": "high",
        "low_price": "low",
        "close_price": "close",
    },
    defaults={"bar_id": POSITION_IN_FILE},
)

CHAT_LOGS = TableSpec(
    "chat_logs",
    {
        "log_id": "bigint",
        "customer_id": "string",
        "ts_text": "string",
        "intent": "string",
        "sentiment": "string",
        "channel": "string",
        "response_time_min": "int",
        "resolved": "int",
        "session_id": "string",
        "churned_30d": "int",
    },
    aliases={"ts_text": "timestamp"},
    defaults={"log_id": POSITION_IN_FILE},
    free_text=True,
)

SOCIAL_POSTS = TableSpec(
    "social_posts",
    {
        "post_id": "bigint",
        "text": "string",
        "hate_speech": "int",
        "spam": "int",
        "label": "int",
        "platform": "string",
        "lang": "string",
        "engagement": "int",
    },
    aliases={"lang": "language"},
    defaults={
        "post_id": POSITION_IN_FILE,
        **dict.fromkeys(
            ("hate_speech", "spam", "platform", "lang", "engagement"), "NULL"
        ),
    },
    free_text=True,
)

POST_VECTORS = TableSpec(
    "post_vectors", {"post_id": "bigint", "embedding": "array<float>"}
)

SEARCH_QUERIES = TableSpec(
    "search_queries",
    {"query_id": "bigint", "query_text": "string", "embedding": "array<float>"},
    defaults={"query_id": POSITION_IN_FILE, "embedding": "NULL"},
    free_text=True,
)

ENCODER_TOKENS = TableSpec(
    "encoder_tokens",
    {"token_id": "bigint", "piece": "string", "vector": "array<float>"},
)

DIGIT_IMAGES = TableSpec(
    "digit_images",
    {
        "image_id": "bigint",
        "subset_name": "string",
        "pixels": "array<smallint>",
        "label": "int",
    },
)

XRAY_SCANS = TableSpec(
    "xray_scans",
    {
        "scan_id": "bigint",
        "hospital": "string",
        "image_quality": "string",
        "pixels": "array<smallint>",
        "label": "string",
    },
)

NETWORK_WEIGHTS = TableSpec(
    "network_weights",
    {
        "network": "string",
        "layer_no": "int",
        "unit_no": "int",
        "bias": "double",
        "weights": "array<double>",
        "activation": "string",
    },
    defaults={"activation": "NULL"},
)

SCORED_CASES = TableSpec(
    "scored_cases",
    {
        "case_id": "bigint",
        "model_name": "string",
        "segment": "string",
        "score": "double",
        "label": "int",
    },
    defaults={"segment": "NULL"},
)
