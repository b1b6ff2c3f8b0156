"""Cluster-wide, per-host rate limiting.

Requests are partitioned by host, and each task throttles its own with a token bucket. A host with
more requests than the per-task average is split across several tasks that divide its rate limit, so
tasks need no coordination and a slow response blocks only one of them.
"""

import math
import time
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    create_map,
    lit,
    monotonically_increasing_id,
    pmod,
    shiftright,
    xxhash64,
)

from gavelworks.functions.naming import url_host
from gavelworks.functions.text import null_to_empty
from gavelworks.session import coalesce_if_small
from gavelworks.sources.folders import materialize_with_metrics

RATE_LIMIT_COLUMNS = ["_host", "_number", "_n_tasks"]


@dataclass(frozen=True)
class HostLimits:
    """Per-host limits on requests `per_second` and `connections`. `by_host` overrides the rate.

    In any time window a host receives at most what its rate allows, plus one request per
    connection. Limits apply per job and are not shared between concurrent jobs.
    """

    per_second: float = 20.0
    by_host: Mapping[str, float] = field(default_factory=dict)
    connections: int = 8
    clock: Callable[[], float] = time.monotonic
    sleep: Callable[[float], None] = time.sleep

    def __post_init__(self):
        if min(self.per_second, self.connections, *self.by_host.values()) <= 0:
            raise ValueError("Rates and connections must be positive")


def repartition_by_host(
    requests_df: DataFrame, n_tasks: int, limits: HostLimits
) -> DataFrame:
    """Repartition requests by `url` host, salting skewed hosts, and add `RATE_LIMIT_COLUMNS`.

    Hosts are randomly interleaved within each task to reduce idle time spent throttling one host.
    """
    host = null_to_empty(url_host(col("url")))
    row_id = monotonically_increasing_id()
    labeled_df = requests_df.withColumns({"_host": host, "_number": row_id})
    materialized_df, metrics = materialize_with_metrics(
        labeled_df, "requests", count=count("*")
    )
    rows_per_task = metrics["count"] / n_tasks
    # Safe to collect: fewer than `n_tasks` hosts can exceed the per-task average.
    skewed_hosts = (
        coalesce_if_small(materialized_df)
        .groupBy("_host")
        .count()
        .filter(col("count") > rows_per_task)
        .collect()
    )
    tasks_by_host = {
        name: min(math.ceil(n / rows_per_task), n_tasks, limits.connections)
        for name, n in skewed_hosts
    }
    task_count_map = create_map(*map(lit, chain(*tasks_by_host.items()))).cast(
        "map<string,int>"
    )
    with_task_counts_df = materialized_df.withColumn(
        "_n_tasks", coalesce(task_count_map[col("_host")], lit(1))
    )
    salt = pmod(col("_number") + shiftright("_number", 33), "_n_tasks")
    partition_id = pmod(F.hash("_host").cast("long") + salt, lit(n_tasks)).cast("int")
    return with_task_counts_df.repartitionById(
        n_tasks, partition_id
    ).sortWithinPartitions(xxhash64("_number"))


def paced(send: Callable, limits: HostLimits | None) -> Callable:
    """Wrap `send` with a task-local token bucket per host, for rows from `repartition_by_host`.

    Each bucket holds one token and starts empty, so back-to-back or retried tasks cannot exceed
    the rate limit.
    """
    if limits is None:
        return send
    start_time, last_sent_at = limits.clock(), {}

    def wait_and_send(row: dict, *args: object) -> object:
        host = row["_host"]
        refill_seconds = row["_n_tasks"] / limits.by_host.get(host, limits.per_second)
        if (
            wait_seconds := last_sent_at.get(host, start_time)
            + refill_seconds
            - limits.clock()
        ) > 0:
            limits.sleep(wait_seconds)
        last_sent_at[host] = limits.clock()
        return send(row, *args)

    return wait_and_send
