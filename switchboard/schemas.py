"""Schemas, grain keys, dialer sentinels and abandonment bucket edges.

Every reader in this package applies one of these schemas explicitly, so a
job never depends on schema inference (an empty target has nothing to infer
from) and a streaming source can be declared up front.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Dialer sentinels and labels, written exactly as the feed delivers them:
# the agent id meaning "no agent took the call", the answer time meaning
# "never answered", the status of tickets still being recorded, the label
# that replaces a missing agent or campaign name, and the longest label kept.
NO_AGENT = "\\N"
ZERO_ANSWER_TIME = "0000-00-00 00:00:00"
RECORDING = "RECORDING"
DEFAULT_LABEL = "N/A"
LABEL_LENGTH = 255

TICKET_FIELDS: list[tuple[str, T.DataType]] = [
    ("ticket_id", T.LongType()),
    ("client_id", T.LongType()),
    ("create_date", T.TimestampNTZType()),
    ("start_time", T.TimestampNTZType()),
    ("answer_time", T.StringType()),
    ("end_time", T.TimestampNTZType()),
    ("queue_date", T.TimestampNTZType()),
    ("queue_answer", T.TimestampNTZType()),
    ("source_number", T.StringType()),
    ("status", T.StringType()),
    ("campaign_id", T.LongType()),
    ("campaign_name", T.StringType()),
    ("direction", T.StringType()),
    ("agent_id", T.StringType()),
    ("agent_name", T.StringType()),
    ("talk_time", T.IntegerType()),
    ("queue_time", T.IntegerType()),
    ("ring_time", T.IntegerType()),
    ("is_answered", T.IntegerType()),
    ("marker_type", T.StringType()),
    ("post_call_time", T.IntegerType()),
    ("typification_code", T.StringType()),
    ("typification_desc", T.StringType()),
]
TICKET_COLUMNS = [name for name, _ in TICKET_FIELDS]
TICKETS_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in TICKET_FIELDS])

CLIENTS_SCHEMA = T.StructType(
    [T.StructField("client_id", T.LongType(), True), T.StructField("name", T.StringType(), True)]
)

CALL_LOG_SCHEMA = T.StructType(
    [
        T.StructField("llamada_id", T.LongType(), True),
        T.StructField("fecha", T.TimestampNTZType(), True),
        T.StructField("estado", T.StringType(), True),
        T.StructField("duracion_segundos", T.IntegerType(), True),
    ]
)

AGENT_SESSIONS_SCHEMA = T.StructType(
    [
        T.StructField("session_id", T.LongType(), True),
        T.StructField("agent_id", T.StringType(), True),
        T.StructField("login_time", T.TimestampNTZType(), True),
        T.StructField("logout_time", T.TimestampNTZType(), True),
        T.StructField("logout_reason", T.StringType(), True),
    ]
)
EXPORT_LINES_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType(), True),
        T.StructField("line_number", T.LongType(), True),
        T.StructField("line", T.StringType(), True),
    ]
)

# The eight grouping keys of the hourly summary.
GRAIN_KEYS = [
    "client_id",
    "direction",
    "marker_type",
    "agent_id",
    "agent_name",
    "campaign_name",
    "call_date",
    "call_hour",
]
KEY_TYPES: dict[str, T.DataType] = {
    "client_id": T.LongType(),
    "direction": T.StringType(),
    "marker_type": T.StringType(),
    "agent_id": T.StringType(),
    "agent_name": T.StringType(),
    "campaign_name": T.StringType(),
    "call_date": T.DateType(),
    "call_hour": T.IntegerType(),
}

# Abandonment ranges of talk_time in seconds, both ends inclusive; None marks
# an open end (the lowest range also takes negatives). The full load uses the
# fourteen fine ranges, the legacy refresh the eight coarse ones.
FINE_BUCKETS: list[tuple[str, int | None, int | None]] = [
    ("0_5", None, 5),
    ("6_10", 6, 10),
    ("11_15", 11, 15),
    ("16_20", 16, 20),
    ("21_25", 21, 25),
    ("26_30", 26, 30),
    ("31_40", 31, 40),
    ("41_50", 41, 50),
    ("51_60", 51, 60),
    ("61_120", 61, 120),
    ("121_180", 121, 180),
    ("181_240", 181, 240),
    ("241_300", 241, 300),
    ("over_300", 301, None),
]
COARSE_BUCKETS: list[tuple[str, int | None, int | None]] = [
    ("0_5", None, 5),
    ("6_10", 6, 10),
    ("11_15", 11, 15),
    ("16_20", 16, 20),
    ("21_30", 21, 30),
    ("31_60", 31, 60),
    ("61_120", 61, 120),
    ("over_120", 121, None),
]


def bucket_column(name: str) -> str:
    return f"abandoned_{name}_sec"


AVERAGE_TYPE = T.DecimalType(14, 6)
ROLLUP_COLUMNS = ["handle_time_sum_sec", "handle_time_n", "acw_sum_sec", "acw_n"]


def summary_fields(buckets=FINE_BUCKETS, with_rollup_columns: bool = True) -> list[tuple[str, T.DataType]]:
    fields = [(k, KEY_TYPES[k]) for k in GRAIN_KEYS]
    fields += [(c, T.LongType()) for c in ("total_calls", "total_answered", "total_unanswered")]
    fields += [(bucket_column(b[0]), T.LongType()) for b in buckets]
    fields += [("avg_handle_time_sec", AVERAGE_TYPE), ("avg_after_call_work_sec", AVERAGE_TYPE)]
    if with_rollup_columns:
        fields += [(c, T.LongType()) for c in ROLLUP_COLUMNS]
    return fields


def summary_schema(buckets=FINE_BUCKETS, with_rollup_columns: bool = True) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in summary_fields(buckets, with_rollup_columns)])


SUMMARY_SCHEMA = summary_schema()
LEGACY_SUMMARY_SCHEMA = summary_schema(COARSE_BUCKETS, with_rollup_columns=False)
LEGACY_SUMMARY_COLUMNS = LEGACY_SUMMARY_SCHEMA.fieldNames()
