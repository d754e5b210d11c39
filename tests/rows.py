"""Helpers for building small test tables from Python rows. Omitted columns default to null."""

import io
import json
from collections.abc import Iterable, Mapping
from contextlib import redirect_stdout
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from meterlake import Store
from meterlake.tables import CSV_LINES, METERS, READINGS, SHARED_TABLES, Table

Rows = Iterable[Mapping[str, object]]


def _convert_value(value: object, data_type: pa.DataType) -> object:
    if value is not None and pa.types.is_decimal(data_type):
        return Decimal(str(value))
    if isinstance(value, str) and pa.types.is_timestamp(data_type):
        return datetime.fromisoformat(value)
    return value


def make_arrow_table(table: Table, rows: Rows) -> pa.Table:
    """Build an Arrow table. A numeric first column defaults to the 1-based row number."""
    schema = to_arrow_schema(StructType.fromDDL(table.schema))
    numbered_rows = (
        {schema.names[0]: row_number, **row}
        for row_number, row in enumerate(rows, start=1)
    )
    records = [
        {f.name: _convert_value(row.get(f.name), f.type) for f in schema}
        for row in numbered_rows
    ]
    return pa.Table.from_pylist(records, schema)


def make_df(spark: SparkSession, table: Table, rows: Rows) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(table, rows), StructType.fromDDL(table.schema)
    )


def write_tables(folder: Path, **rows_by_table: Rows) -> str:
    """Write all shared tables as Parquet and return the folder. Omitted tables are empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for table in SHARED_TABLES:
        arrow_table = make_arrow_table(table, rows_by_table.get(table.name, []))
        pq.write_table(arrow_table, folder / f"{table.name}.parquet")
    return str(folder)


def make_store(spark: SparkSession, folder: Path, **rows_by_table: Rows) -> Store:
    return Store.create(
        spark, folder / "store", write_tables(folder / "seed", **rows_by_table)
    )


def reading(
    ts_utc: str | datetime, kwh_import: float | None = None, **others: object
) -> dict:
    """Build a reading row, by default a successful read of meter 1 at gateway 1, unit 1."""
    defaults = {"gateway_id": 1, "unit_id": 1, "meter_id": 1, "ok": 1}
    return {**defaults, "ts_utc": ts_utc, "kwh_import": kwh_import, **others}


def meter(**others: object) -> dict:
    """Build a meter row, by default an active meter at gateway 1, unit 1."""
    return {"gateway_id": 1, "unit_id": 1, "is_active": 1, **others}


def gateway(host: str = "gw", **others: object) -> dict:
    return {"host": host, "port": 502, "label": host, **others}


def make_file_lines(
    *lines: str, name: str = "readings_20260406.csv", **others: object
) -> list[dict]:
    file_metadata = {
        "collector": "site",
        "folder": "daily",
        "file_name": name,
        **others,
    }
    return [
        {**file_metadata, "line_no": n, "line_text": line}
        for n, line in enumerate(lines, start=1)
    ]


def make_daily_csv_line(
    time: str, kwh: float, gateway: str = "gw:502", unit: int = 1
) -> str:
    """Build a valid 12-field daily CSV line dated 2026-04-06."""
    return f"2026-04-06T{time}:00Z,{gateway},{unit},007,230,1,0.2,50,0.9,{kwh},True,"


def make_run_payload(time: str, *items: dict, **body_fields: object) -> dict:
    """Build a run payload dated 2026-04-06. Reading timestamps default to the run start."""
    run_start = f"2026-04-06T{time}:00Z"
    readings = [
        {"timestamp_utc": run_start, "gateway": "gw:502", "ok": True, **item}
        for item in items
    ]
    body = json.dumps({"run_start_utc": run_start, "readings": readings, **body_fields})
    return {"endpoint": "run", "body": body}


def make_readings_df(spark: SparkSession, *rows: Mapping) -> DataFrame:
    return make_df(spark, READINGS, rows)


def make_meters_df(spark: SparkSession, *rows: Mapping) -> DataFrame:
    return make_df(spark, METERS, rows or [meter()])


def make_csv_lines_df(spark: SparkSession, *lines: str, **others: object) -> DataFrame:
    return make_df(spark, CSV_LINES, make_file_lines(*lines, **others))


def values(df: DataFrame, *columns: str | Column) -> list:
    """Collect sorted rows as tuples (scalars for a single column), casting decimals to floats."""
    selected_df = df.select(*columns) if columns else df
    rows = [
        tuple(float(value) if isinstance(value, Decimal) else value for value in row)
        for row in selected_df.collect()
    ]
    rows.sort(key=lambda row: [(value is not None, value) for value in row])
    return [row[0] for row in rows] if len(selected_df.columns) == 1 else rows


def get_physical_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain()
    return stdout.getvalue()
