"""Row builders and assertion helpers. All hearings, hosts and errors in the tests are synthetic."""

import json
from collections import Counter
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gavelworks.sources import tables
from gavelworks.sources.tables import Table

NOW = datetime(2026, 3, 1, tzinfo=UTC)
ALL_TABLES = [value for value in vars(tables).values() if isinstance(value, Table)]


def ago(**duration):
    return NOW - timedelta(**duration)


def frame(spark, shape, rows):
    schema = StructType.fromDDL(shape.schema if isinstance(shape, Table) else shape)
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    unknown_columns = {name for row in records for name in row} - set(schema.names)
    assert not unknown_columns
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def collect_dicts(rows):
    """Collect a DataFrame as a list of dicts with timezone-aware timestamps."""
    return rows.toArrow().to_pylist()


def collect_tuples(rows, *columns):
    """Collect the given columns (all by default) as a sorted list of tuples."""
    records = collect_dicts(rows.select(*columns) if columns else rows)
    return sorted((tuple(row.values()) for row in records), key=_nulls_first)


def collect_mapping(rows, key, *columns):
    """Collect one or more columns into a dict indexed by `key`, which must be unique."""
    records = collect_tuples(rows, key, *columns)
    assert len({row[0] for row in records}) == len(records)
    return {row[0]: row[1] if len(columns) == 1 else row[1:] for row in records}


def connect_duckdb(folder):
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for table in ALL_TABLES:
        connection.execute(
            f"CREATE VIEW {table.name} AS FROM '{folder}/{table.name}.parquet'"
        )
    return connection


def assert_matches_sql(table, connection, sql):
    """Assert an Arrow table matches a query result (any row order, floats to 10 significant digits)."""
    result = connection.execute(sql)
    assert table.column_names == [column[0] for column in result.description]
    expected = Counter(tuple(map(_comparable, row)) for row in result.fetchall())
    actual = Counter(tuple(map(_comparable, row.values())) for row in table.to_pylist())
    assert (list(actual - expected)[:3], list(expected - actual)[:3]) == ([], [])


def corrupt_parquet_files(folder):
    """Corrupt a folder's Parquet files so that any job that reads one fails."""
    parquet_paths = list(Path(folder).glob("*.parquet"))
    assert parquet_paths
    for path in parquet_paths:
        path.write_bytes(b"damaged")


def video(name, **values):
    return {
        "id": name,
        "state": "XA",
        "source": "house",
        "external_id": f"{name}.mp4",
        "slug": f"slug-{name}",
        "title": name,
        "hearing_date": datetime(2026, 2, 10, tzinfo=UTC),
        "original_video_url": f"https://media.example/{name}",
        "status": "pending",
        "retry_count": 0,
        "created_at": ago(days=5),
        "updated_at": ago(hours=1),
    } | values


def run(name, **values):
    return {
        "id": name,
        "state": "XA",
        "source": "house",
        "executor": "test",
        "start_time": ago(hours=2),
        "status": "completed",
    } | values


def lane(state, source):
    return {
        "lane": f"{state}-{source}",
        "state": state,
        "source": source,
        "listing_url": f"https://{state}.example/{source}".lower(),
        "page_prefix": "https://pages.example",
        "media_prefix": "https://media.example/",
        "media_suffix": "",
    }


def page(crawl_id, page_no, source, body, **values):
    return {
        "crawl_id": crawl_id,
        "page_no": page_no,
        "state": "XA",
        "source": source,
        "crawled_at": NOW,
        "days_back": 1,
        "status_code": 200,
        "body": body,
    } | values


def link(name, text):
    return f'<a href="/VideoArchivePlayer?video={name}">{text}</a>'


def files(*items):
    return json.dumps({"allFiles": list(items)})


def file(item_id, date, filename=None):
    return {"_id": item_id, "date": date, "metadata": {"filename": filename}}


def make_speech_payload(text, language="en"):
    channel = {"detected_language": language, "alternatives": [{"transcript": text}]}
    return {"results": {"channels": [channel]}}


def make_speech_response(response_id, video_id, text, **values):
    return {
        "response_id": response_id,
        "video_id": video_id,
        "media_url": f"https://media.example/{video_id}",
        "provider": "asr_main",
        "status_code": 200,
        "raw_json": json.dumps(make_speech_payload(text)),
    } | values


def _nulls_first(row):
    return [(value is not None, value) for value in row]


def _comparable(value):
    if isinstance(value, datetime):
        return value.astimezone(UTC)
    return float(f"{value:.10g}") if isinstance(value, float) else value
