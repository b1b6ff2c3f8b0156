"""Per-row calls to external services, made from the executors."""

from collections.abc import Callable, Iterator
from http.client import HTTPException

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gavelworks.functions.errors import NO_RESPONSE_MESSAGE
from gavelworks.session import task_count
from gavelworks.sources.folders import materialize
from gavelworks.sources.pacing import (
    RATE_LIMIT_COLUMNS,
    HostLimits,
    repartition_by_host,
)

# Responses can be entire pages or transcripts, so keep batches small to limit memory use.
_ROWS_PER_BATCH = 64


def call_per_row(
    df: DataFrame,
    client_factory: Callable[[], Callable[[dict], dict]],
    response_schema: str,
    parallelism: int | None = None,
    limits: HostLimits | None = None,
) -> DataFrame:
    """Call a service for each row and append the response columns.

    `client_factory` runs once per task. Rows are repartitioned evenly, or by host when `limits`
    is set. Responses are materialized eagerly, so downstream actions never repeat a call; only
    a retried task repeats its own calls.
    """
    response_struct = StructType.fromDDL(response_schema)
    arrow_schema = to_arrow_schema(response_struct)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        client = None
        for batch in batches:
            client = client or client_factory()
            for offset in range(0, batch.num_rows, _ROWS_PER_BATCH):
                requests = batch.slice(offset, _ROWS_PER_BATCH)
                responses = pa.RecordBatch.from_pylist(
                    [*map(client, requests.to_pylist())], arrow_schema
                )
                names = requests.schema.names + responses.schema.names
                yield pa.RecordBatch.from_arrays(
                    requests.columns + responses.columns, names=names
                )

    n_tasks = parallelism or task_count(df.sparkSession)
    partitioned_df = (
        repartition_by_host(df, n_tasks, limits) if limits else df.repartition(n_tasks)
    )
    responses_df = partitioned_df.mapInArrow(
        process_partition,
        StructType(partitioned_df.schema.fields + response_struct.fields),
    )
    return materialize(responses_df.drop(*RATE_LIMIT_COLUMNS), "answers")


def describe_error(error: Exception) -> dict:
    """Convert an exception to a `status_code` and `error_message` the retry rules can classify."""
    codes = (getattr(error, name, None) for name in ("status_code", "status"))
    status_code = next((code for code in codes if isinstance(code, int)), None)
    message = str(error) or type(error).__name__
    if status_code is None and isinstance(error, (OSError, HTTPException)):
        message = f"{NO_RESPONSE_MESSAGE}: {message}"
    return {"status_code": status_code, "error_message": message}
