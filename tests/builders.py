"""Builders for small test inputs. All jobs, employers, locations and pages are synthetic."""

from __future__ import annotations

import datetime as dt
import json
import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from jobquarry.schemas import SIGHTING_FIELDS, TABLE_SCHEMAS

BASE_URL = "https://jobs.example.com"
TODAY = dt.date(2024, 1, 30)
NOON = dt.datetime(2024, 1, 30, 12)


def arrow_table(schema: str, rows: Iterable[dict | tuple]) -> pa.Table:
    """Build an Arrow table. ``schema`` is an input table name or a DDL string."""
    spark_schema = StructType.fromDDL(TABLE_SCHEMAS.get(schema, schema))
    records = [
        row if isinstance(row, dict) else dict(zip(spark_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(spark_schema))


def table(spark: SparkSession, schema: str, rows: Iterable[dict | tuple]) -> DataFrame:
    return spark.createDataFrame(
        arrow_table(schema, rows), TABLE_SCHEMAS.get(schema, schema)
    )


def evaluate(
    spark: SparkSession, expr: Column, values: Iterable, data_type: str = "string"
) -> list:
    """Evaluate ``expr`` with ``values`` as column ``x`` and return the results in input order."""
    input_df = table(spark, f"x {data_type}", [(value,) for value in values])
    return [row[0] for row in input_df.select(expr).collect()]


def sighting(
    title: str | None = "Data Scientist",
    company: str | None = "Acme",
    location: str | None = "Vela, WA 98101",
    link: str | None = "/job/1",
    date: str | None = "2024-01-25",
    text: str | None = "build churn models",
    delivered: str = "2024-01-25T08:00",
) -> dict:
    fields = dict(zip(SIGHTING_FIELDS, (title, company, location, link, date, text)))
    return {**fields, "delivered_at": dt.datetime.fromisoformat(delivered)}


def log_line(
    line_id: int, payload: dict | str | None, delivered: str = "2024-01-26T08:00"
) -> tuple:
    """Build a raw log line row, serializing a sighting dict as JSON."""
    if isinstance(payload, dict):
        payload = json.dumps({name: payload[name] for name in SIGHTING_FIELDS})
    return line_id, dt.datetime.fromisoformat(delivered), payload


def card(
    title: str, href: str, company: str = "Acme", location: str = "Vela, WA"
) -> str:
    return (
        f'<a href="{href}" title="{title}" data-tn-element="jobTitle">{title}</a>\n'
        f'<span class="company">{company}</span>\n<span class="location">{location}</span>\n'
    )


def search_page(
    page_id: int,
    html: str | None,
    fetched: str = "2024-01-28T06:00",
    role: str = "data_science",
    location: str = "Vela,_WA",
) -> tuple:
    fetched_at = dt.datetime.fromisoformat(fetched)
    return page_id, "search", f"{BASE_URL}/results", role, location, fetched_at, html


def detail_page(
    page_id: int, link: str, html: str | None, fetched: str = "2024-01-28T07:00"
) -> tuple:
    fetched_at = dt.datetime.fromisoformat(fetched)
    return (
        page_id,
        "detail",
        BASE_URL + link,
        "data_science",
        "Vela,_WA",
        fetched_at,
        html,
    )


def random_words(rng: random.Random, n: int) -> list[str]:
    return ["".join(rng.choices("bdfgklmnprstvz", k=6)) for _ in range(n)]
