"""Fetching planned requests from the remote feed service.

Requests are spread over tasks and each task calls the transport for its
requests, retrying failed attempts up to ``max_attempts`` times with a
capped exponential backoff. A transport is any picklable callable that
takes the request as a dict and returns the response body, raising on a
failed attempt (timeouts and error statuses included). Credentials belong
inside the transport; error texts are scrubbed of key-like parameters
before they are kept.

Fetching is a side effect: a recomputed plan would fetch again. Write the
result once and build on the stored copy.
"""

from __future__ import annotations

import re
import time
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame
from pyspark.sql import types as T

_SECRET = re.compile(r"(?i)((?:service)?key|token|secret|password)=[^&\s]*")


def scrub(text: str | None) -> str | None:
    """Mask key-like query parameters in an error text."""
    return None if text is None else _SECRET.sub(r"\1=***", text)


def fetch_one(transport: Callable[[dict], str], request: dict, max_attempts: int, backoff: float, max_backoff: float):
    """(payload, attempts, error) of one request."""
    error = None
    for attempt in range(1, max_attempts + 1):
        try:
            return transport(request), attempt, None
        except Exception as exc:
            error = f"{type(exc).__name__}: {exc}"
            if attempt < max_attempts and backoff > 0:
                time.sleep(min(max_backoff, backoff * 2 ** (attempt - 1)))
    return None, max_attempts, scrub(error)


def _ship_by_value(transport) -> None:
    """Send this module and the transport's module to the Python workers with the task.

    Workers then need not have the package installed.
    """
    import sys

    from pyspark import cloudpickle

    for name in {__name__, type(transport).__module__, getattr(transport, "__module__", __name__)}:
        module = sys.modules.get(name)
        if module is not None and name not in ("builtins", "__main__"):
            cloudpickle.register_pickle_by_value(module)


def fetch_feeds(
    requests: DataFrame,
    transport: Callable[[dict], str],
    max_attempts: int = 10,
    backoff: float = 0.5,
    max_backoff: float = 30.0,
    tasks: int | None = None,
) -> DataFrame:
    """Requests with ``payload``, ``attempts`` and ``error`` added.

    ``tasks`` bounds how many requests run at once (one at a time per task).
    """
    schema = T.StructType(
        requests.schema.fields
        + [T.StructField("payload", T.StringType()), T.StructField("attempts", T.IntegerType()), T.StructField("error", T.StringType())]
    )

    def run(batches: Iterator) -> Iterator:
        for pdf in batches:
            results = [fetch_one(transport, rec, max_attempts, backoff, max_backoff) for rec in pdf.to_dict("records")]
            yield pdf.assign(
                payload=[r[0] for r in results], attempts=[r[1] for r in results], error=[r[2] for r in results]
            )

    _ship_by_value(transport)
    n = tasks or max(requests.sparkSession.sparkContext.defaultParallelism, 1)
    return requests.repartition(n).mapInPandas(run, schema)
