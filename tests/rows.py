"""Factories for valid rows of each input table. Tests override only the relevant fields."""

from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta
from pathlib import Path
from uuid import uuid4

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from hemwise.schemas import CRAWL_MEASURES, FEED_MEASURES, T_SHIRTS, TABLES


def day(offset: float) -> datetime:
    """Return the timestamp ``offset`` days after Monday, 1 January 2024."""
    return datetime(2024, 1, 1) + timedelta(days=offset)


def pull(listing_id: int, **overrides) -> dict:
    return {
        "listing_id": listing_id,
        "product_id": 1,
        "product_name": "Plain tee",
        "gender": "male",
        "category": T_SHIRTS,
        "size_label": "95",
        "brand": "Alder",
        "color": "white",
        **dict.fromkeys(FEED_MEASURES, "0"),
        "shoulder_width": "45",
        "chest_width": "52",
        "fetched_at": day(0),
    } | overrides


def line(line_id: int, **overrides) -> dict:
    return {
        "line_id": line_id,
        "product_key": 1,
        "brand": "Alder",
        "category": T_SHIRTS,
        "title": "Alder plain tee",
        "gender": "male",
        "size_label": "95",
        "material": '{"겉감": {"면/코튼": 100}}',
        **dict.fromkeys(CRAWL_MEASURES, 0.0),
        "shoulder_width": 45.0,
        "breast_side": 52.5,
        "crawled_at": day(0),
    } | overrides


def chart(chart_id: int, size_detail: str | None, **overrides) -> dict:
    return {
        "chart_id": chart_id,
        "brand": "Alder",
        "gender": "male",
        "title": "Alder plain tee",
        "category": T_SHIRTS,
        "size_detail": size_detail,
        "crawled_at": day(0),
    } | overrides


def wearer(wearer_id: int, **overrides) -> dict:
    profile = {
        "wearer_id": wearer_id,
        "sex": "m",
        "top_size": "95",
        "bottom_size": "32",
    }
    measures = {
        "shoulder": 86,
        "chest": 96,
        "waist": 80,
        "pelvis": 88,
        "hip": 94,
        "thigh": 54,
    }
    return profile | measures | {"arm": 58, "leg": 76, "calf": 36} | overrides


def user(user_id: int, **overrides) -> dict:
    return {"user_id": user_id, "gender": "male", "age": 30} | overrides


def entry(measure_id: int, **overrides) -> dict:
    measures = {
        "shoulder_m": 86,
        "chest_m": 96,
        "waist_m": 80,
        "hip_m": 94,
        "thigh_m": 54,
    }
    return {
        "measure_id": measure_id,
        "user_id": 1,
        **measures,
        "measured_at": day(0),
    } | overrides


def request(request_id: int, **overrides) -> dict:
    defaults = {
        "request_id": request_id,
        "user_id": 1,
        "product_id": 1,
        "requested_at": day(1),
    }
    return defaults | {"bought_size": "95", "verdict": "fit"} | overrides


def create_table_df(
    spark: SparkSession, table_name: str, rows: Sequence[Mapping]
) -> DataFrame:
    """Create a DataFrame from ``rows`` using the named table's schema."""
    return spark.createDataFrame(_to_arrow_table(table_name, rows), TABLES[table_name])


def add_file(data_dir: Path | str, table_name: str, rows: Sequence[Mapping]) -> Path:
    """Append ``rows`` to the named table as a new Parquet file and return its path."""
    table_dir = Path(data_dir) / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    # Spark ignores hidden files, so a running stream never reads a partially written file.
    staging_path = table_dir / ".arriving"
    pq.write_table(_to_arrow_table(table_name, rows), staging_path)
    return staging_path.rename(table_dir / f"{uuid4().hex}.parquet")


def write_tables(data_dir: Path, **tables: Sequence[Mapping]) -> str:
    """Write all input tables and return their directory. Omitted tables are written empty."""
    for table_name in TABLES:
        add_file(data_dir, table_name, tables.get(table_name, []))
    return str(data_dir)


def _to_arrow_table(table_name: str, rows: Sequence[Mapping]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(TABLES[table_name]))
