"""Requesting vehicle pages from the stop-event web endpoint.

Requests are a DataFrame (one row per roster vehicle); they are dealt over
``partitions`` tasks and each task calls the transport for its rows inside a
``mapInArrow`` worker, so the partition count caps the number of concurrent
requests against the endpoint. Transport failures never fail the job: they are
stored as a response with no status and the error text.

A transport receives a pandas DataFrame of requests (at least ``vehicle_id``
and ``url``) and returns one ``(status, text, error)`` tuple per row. The
default uses the standard library's HTTP client with a timeout.

Spark may run a task again after a failure, which would request the pages
again, so :func:`fetch_to_table` stores the responses before anything reads
them.
"""

from __future__ import annotations

import datetime as _dt
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

RESPONSE_SCHEMA = (
    "vehicle_id STRING, url STRING, requested_at TIMESTAMP, status INT, body STRING, error STRING"
)

#: Responses that a task holds before it hands them on; a page can have many megabytes.
PAGES_AT_ONCE = 16

Transport = Callable[[pd.DataFrame], list[tuple[int | None, str | None, str | None]]]


def http_transport(timeout: float = 30.0) -> Transport:
    """A transport that GETs each URL with the standard library, one at a time per task."""

    def call(requests: pd.DataFrame) -> list[tuple[int | None, str | None, str | None]]:
        out = []
        for url in requests["url"]:
            try:
                with urllib.request.urlopen(url, timeout=timeout) as resp:
                    out.append((resp.status, resp.read().decode("utf-8", "replace"), None))
            except urllib.error.HTTPError as err:
                out.append((err.code, err.read().decode("utf-8", "replace"), None))
            except Exception as err:
                out.append((None, None, str(err)))
        return out

    return call


def fetch_pages(
    requests: DataFrame,
    url_template: str,
    transport: Transport | None = None,
    partitions: int = 8,
) -> DataFrame:
    """One response row per request: status, stripped body and transport error.

    ``url_template`` is a ``format_string`` pattern with one ``%s`` for the
    vehicle ID, e.g. the endpoint's query URL.
    """
    call = transport or http_transport()
    with_url = requests.withColumn("url", F.format_string(url_template, F.col("vehicle_id")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (batch.slice(i, PAGES_AT_ONCE) for batch in batches for i in range(0, batch.num_rows, PAGES_AT_ONCE)):
            started = _dt.datetime.now(_dt.timezone.utc)
            answers = call(part.to_pandas())
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("vehicle_id"),
                    part.column("url"),
                    pa.array([started] * len(answers), pa.timestamp("us", "UTC")),
                    pa.array([a[0] for a in answers], pa.int32()),
                    pa.array([a[1].strip() if a[1] is not None else None for a in answers], pa.string()),
                    pa.array([a[2] for a in answers], pa.string()),
                ],
                names=["vehicle_id", "url", "requested_at", "status", "body", "error"],
            )

    return with_url.repartition(partitions).mapInArrow(run, RESPONSE_SCHEMA)


def fetch_to_table(spark: SparkSession, requests: DataFrame, path: str, **kwargs) -> DataFrame:
    """Fetch, store the responses as parquet, and read them back (no refetch on recompute)."""
    fetch_pages(requests, **kwargs).write.mode("overwrite").parquet(path)
    return spark.read.schema(RESPONSE_SCHEMA).parquet(path)
