"""Schemas of the stored and raw tables shared across jobs. All timestamps are timezone-naive UTC."""

from dataclasses import dataclass
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

ADDRESS_KEY = ["gateway_id", "unit_id"]
ENDPOINT_KEY = ["host", "port"]
READING_ORDER = ["ts_utc", "reading_id"]

MEASURES = {
    "volt_v": "decimal(12,3)",
    "current_a": "decimal(12,3)",
    "power_kw": "decimal(12,3)",
    "freq_hz": "decimal(8,3)",
    "pf": "decimal(8,3)",
    "kwh_import": "decimal(14,2)",
}
MULTIPLIER_TYPE = "decimal(9,4)"
PRICES = {f"p{period}_price": "decimal(12,6)" for period in range(1, 7)}
FEES = {"capacity_fee": "decimal(12,2)", "admin_fee": "decimal(12,2)"}


@dataclass(frozen=True)
class Table:
    """A table name and schema, optionally partitioned on ``time_column`` at the given ``grain``."""

    name: str
    schema: str
    time_column: str | None = None
    grain: Literal["day", "month"] = "day"

    def conformed(self, df: DataFrame) -> DataFrame:
        """Select and cast the columns of ``df`` to match the schema. Decimals round half up."""
        column_types = {
            f.name: f.dataType.simpleString() for f in StructType.fromDDL(self.schema)
        }
        return df.selectExpr(
            *(
                f"CAST({name} AS {dtype}) AS {name}"
                for name, dtype in column_types.items()
            )
        )

    def empty(self, spark: SparkSession) -> DataFrame:
        """Return an empty DataFrame that lets the optimizer eliminate joins and unions with it."""
        inline_expr = f"inline(CAST(NULL AS array<struct<{self.schema}>>))"
        return spark.range(0).limit(0).selectExpr(inline_expr)


def to_ddl(columns: dict[str, str]) -> str:
    """Build a DDL schema string from a mapping of column names to types."""
    return ", ".join(f"{name} {dtype}" for name, dtype in columns.items())


READINGS = Table(
    "readings",
    f"""reading_id bigint, ts_utc timestamp_ntz, gateway_id bigint, unit_id int, meter_id bigint,
    {to_ddl(MEASURES)}, ok int, error string""",
    time_column="ts_utc",
)
GATEWAYS = Table("gateways", "gateway_id bigint, label string, host string, port int")
METERS = Table(
    "meters",
    f"""meter_id bigint, gateway_id bigint, unit_id int, device_id string, device_uid string,
    slot_code string, description string, phase string, status string,
    multiplier {MULTIPLIER_TYPE}, owner_name string, parking_slot string, is_active int""",
)
INVOICE_PRICING = Table(
    "invoice_pricing",
    f"pricing_id bigint, bill_year int, bill_month int, {to_ddl(PRICES)}, {to_ddl(FEES)}",
)
EXEC_LOGS = Table(
    "exec_logs",
    """run_id bigint, run_start_utc timestamp_ntz, run_end_utc timestamp_ntz, exit_code int,
    collector string, csv_file string, log_file string, gateway_failures_json string,
    readings_count int, inserted_count int, duplicate_count int, log_text string""",
)
COLLECTORS = Table(
    "collectors",
    "collector string, gateway_spec string, unit_spec string, interval_sec int",
)

CSV_LINES = Table(
    "csv_lines",
    """line_id bigint, collector string, folder string, file_name string, line_no int,
    line_text string""",
)
_TEXT_LINES_SCHEMA = (
    "line_id bigint, collector string, file_name string, line_no int, line_text string"
)
MAPPING_LINES = Table("mapping_lines", _TEXT_LINES_SCHEMA)
PROBE_LOG_LINES = Table("probe_log_lines", _TEXT_LINES_SCHEMA)
INGEST_POSTS = Table(
    "ingest_posts",
    "post_id bigint, received_at timestamp_ntz, endpoint string, body string",
)
REGISTER_READS = Table(
    "register_reads",
    """read_id bigint, ts_utc timestamp_ntz, host string, port int, unit_id int,
    field_name string, word_type string, words array<int>, error string""",
)
ADMIN_REQUESTS = Table(
    "admin_requests",
    """request_id bigint, received_at timestamp_ntz, request_kind string, meter_id bigint,
    collector string, bill_year int, bill_month int, body string""",
)

SHARED_TABLES = (
    READINGS,
    GATEWAYS,
    METERS,
    INVOICE_PRICING,
    EXEC_LOGS,
    COLLECTORS,
    CSV_LINES,
    MAPPING_LINES,
    PROBE_LOG_LINES,
    INGEST_POSTS,
    REGISTER_READS,
    ADMIN_REQUESTS,
)
