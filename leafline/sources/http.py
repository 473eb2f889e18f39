"""Fetch every plant endpoint of a poll in parallel, as a Spark data source.

The ids ``1..max_id`` are cut into ranges, one input partition each, so
the requests run on the executors and the partition count caps the
concurrency. Each request has a timeout; a timeout or connection failure
gives a row with a null status instead of failing the poll, and an HTTP
error status keeps its body. Any URL scheme urllib opens works
(``http``, ``https``, ``file``); for ``file`` URLs a missing file reads
as status 404.

Usage::

    spark.dataSource.register(PlantEndpointSource)
    spark.read.format("plant_endpoints").option("url_template", "https://host/plants/{id}") \\
        .option("max_id", 120).load()
"""

from __future__ import annotations

import datetime as dt
import http.client
import time
import urllib.error
import urllib.request
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

SCHEMA = "endpoint_id bigint, requested_at timestamp, status_code int, elapsed_ms int, body string"


def _read_until(resp, give_up: float) -> bytes:
    """The whole body; an error once the time is up, also when a slow server keeps sending a few bytes."""
    parts = []
    while part := resp.read1(1 << 16):
        parts.append(part)
        if time.monotonic() > give_up:
            raise TimeoutError("the reply took too long")
    if getattr(resp, "length", None):
        raise http.client.IncompleteRead(b"".join(parts), resp.length)
    return b"".join(parts)


def fetch(url: str, timeout: float) -> tuple[int | None, str | None]:
    """(status, body) of one GET; (None, None) when the request fails or times out."""
    try:
        give_up = time.monotonic() + timeout
        with urllib.request.urlopen(url, timeout=timeout) as resp:
            status = getattr(resp, "status", None) or 200
            return status, _read_until(resp, give_up).decode("utf-8", errors="replace")
    except urllib.error.HTTPError as err:
        try:
            return err.code, err.read().decode("utf-8", errors="replace")
        except (OSError, http.client.HTTPException):
            return err.code, None
    except urllib.error.URLError as err:
        if isinstance(err.reason, FileNotFoundError):
            return 404, None
        return None, None
    except (OSError, http.client.HTTPException):
        return None, None


def fetch_requests(requests: DataFrame, url_template: str, timeout: float = 5, tasks: int = 32) -> DataFrame:
    """One reply (``status_code``, ``body``) for each row of ``poll_id`` and ``endpoint_id``.

    ``tasks`` bounds how many requests run at once. A request that fails or takes longer than
    ``timeout`` seconds has a null status. Each evaluation of the result asks again, so write it first.
    """

    def ask(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            replies = [fetch(url_template.format(id=i), timeout) for i in batch["endpoint_id"]]
            yield batch.assign(status_code=pd.array([r[0] for r in replies], "Int32"), body=[r[1] for r in replies])

    spread = requests.select("poll_id", "endpoint_id").repartition(tasks, "poll_id", "endpoint_id")
    return spread.mapInPandas(ask, "poll_id bigint, endpoint_id bigint, status_code int, body string")


class IdRange(InputPartition):
    def __init__(self, first: int, last: int):
        super().__init__((first, last))
        self.first = first
        self.last = last


class _Reader(DataSourceReader):
    def __init__(self, options: dict[str, str]):
        self.template = options["url_template"]
        self.max_id = int(options["max_id"])
        self.first_id = int(options.get("first_id", "1"))
        self.timeout = float(options.get("timeout", "5"))
        self.partitions_wanted = int(options.get("partitions", "32"))

    def partitions(self) -> list[IdRange]:
        count = max(0, self.max_id - self.first_id + 1)
        n = max(1, min(self.partitions_wanted, count))
        step = -(-count // n) if count else 1
        return [IdRange(lo, min(lo + step - 1, self.max_id))
                for lo in range(self.first_id, self.max_id + 1, step)]

    def read(self, partition: IdRange):
        for endpoint_id in range(partition.first, partition.last + 1):
            requested_at = dt.datetime.now(dt.timezone.utc)
            start = time.monotonic()
            status, body = fetch(self.template.format(id=endpoint_id), self.timeout)
            elapsed = int((time.monotonic() - start) * 1000)
            yield (endpoint_id, requested_at, status, elapsed if status is not None else None, body)


class PlantEndpointSource(DataSource):
    """``plant_endpoints``: one row per endpoint id with status, response time and body."""

    @classmethod
    def name(cls) -> str:
        return "plant_endpoints"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> DataSourceReader:
        return _Reader(self.options)
