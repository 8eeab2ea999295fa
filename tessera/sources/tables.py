"""Declared schemas of the project tables and a reader that applies them.

Every table is read with its schema declared up front, never inferred, so a
changed upstream type fails at the scan instead of silently changing results.
A column that a file lacks reads as NULL.  Tables live as ``<source_dir>/<name>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_L, _I, _D, _S = T.LongType(), T.IntegerType(), T.DoubleType(), T.StringType()
_TS, _DT = T.TimestampNTZType(), T.DateType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, T.StructType] = {
    "areas": _schema(("id", _L), ("name", _S), ("parent_id", _L)),
    "industries": _schema(("id", _L), ("name", _S)),
    "employers": _schema(("id", _L), ("name", _S), ("area", _L)),
    "employer_industries": _schema(("employer_id", _L), ("industry_id", _L)),
    "vacancies": _schema(
        ("id", _L), ("name", _S), ("key_skills", _S), ("experience", _S), ("employment", _S),
        ("salary_from", _L), ("salary_to", _L), ("area_id", _L), ("employer_id", _L)),
    "weather_payloads": _schema(
        ("payload_id", _L), ("city", _S), ("latitude", _D), ("longitude", _D), ("kind", _S),
        ("fetched_at", _TS), ("status", _I), ("body", _S)),
    "weather_days": _schema(
        ("row_id", _L), ("city", _S), ("date", _DT), ("avg_temp", _D), ("total_precip", _D), ("avg_wind", _D),
        ("is_rainy", _I), ("comfort_index", _D)),
    "bank_customers": _schema(
        ("RowNumber", _L), ("CustomerId", _L), ("Surname", _S), ("CreditScore", _I),
        ("Geography", _S), ("Gender", _S), ("Age", _I), ("Tenure", _I), ("Balance", _D),
        ("NumOfProducts", _I), ("HasCrCard", _I), ("IsActiveMember", _I),
        ("EstimatedSalary", _D), ("Exited", _I)),
    "netflows": _schema(
        ("FLOW_ID", _L), ("FLOW_START", _TS), ("RECEIVED_AT", _TS), ("IPV4_SRC_ADDR", _S),
        ("L4_SRC_PORT", _I), ("IPV4_DST_ADDR", _S), ("L4_DST_PORT", _I), ("PROTOCOL", _I),
        ("L7_PROTO", _D), ("IN_BYTES", _L), ("OUT_BYTES", _L), ("IN_PKTS", _L), ("OUT_PKTS", _L),
        ("TCP_FLAGS", _I), ("FLOW_DURATION_MILLISECONDS", _L), ("Label", _I), ("Attack", _S)),
    "perimeter_flows": _schema(
        ("FLOW_ID", _L), ("FLOW_START", _TS), ("RECEIVED_AT", _TS), ("IPV4_SRC_ADDR", _S), ("L4_SRC_PORT", _I),
        ("IPV4_DST_ADDR", _S), ("L4_DST_PORT", _I), ("PROTOCOL", _I), ("IN_BYTES", _L), ("IN_PKTS", _L),
        ("FLOW_DURATION_MILLISECONDS", _L)),
    "loan_requests": _schema(
        ("loan_id", _L), ("requested_at", _TS), ("amount", _D), ("rate", _D), ("term", _I),
        ("payment_type", _S), ("first_date", _DT)),
    "fx_messages": _schema(("message_id", _L), ("chat_id", _L), ("sent_at", _TS), ("text", _S)),
    "fx_rate_payloads": _schema(
        ("payload_id", _L), ("base", _S), ("fetched_at", _TS), ("status", _I), ("body", _S)),
    "ticket_sales": _schema(
        ("ticket_id", _L), ("sold_at", _TS), ("origin", _S), ("destination", _S),
        ("travel_class", _S), ("channel", _S), ("amount", T.DecimalType(18, 2))),
    "csv_uploads": _schema(("upload_id", _L), ("uploaded_at", _TS), ("file_name", _S), ("content", T.BinaryType())),
}


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Scan one project table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(source_dir, name))


def read_parquet(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Columnar scan of any Parquet path; filters and projections reach the scan."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)
