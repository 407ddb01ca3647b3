"""Session helpers: the shared work folder and charset settings.

Jobs that must cut lineage or persist intermediate tables write under the
folder the cluster names in ``spark.checkpoint.dir``. The setting is read
from the session; only when it is missing (a local session) is a fresh
folder created and registered.
"""

from __future__ import annotations

import hashlib
import tempfile
import threading

from pyspark.sql import SparkSession

_LEGACY_CHARSETS = "spark.sql.legacy.javaCharsets"
_CODING_ERROR_ACTION = "spark.sql.legacy.codingErrorAction"


def work_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and stored tables of this session."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="sitepulse-")
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def store_root(spark: SparkSession, source: str, name: str = "store") -> str:
    """A store folder under the work root, keyed by the input folder.

    Keying by input keeps stores built from different inputs apart, while a
    rerun over the same input reuses (and partially replaces) its store.
    """
    digest = hashlib.sha1(source.rstrip("/").encode("utf-8")).hexdigest()[:12]
    return f"{work_root(spark)}/sitepulse/{name}-{digest}"


def run_folder(spark: SparkSession, source: str, name: str) -> str:
    """A folder for one run's intermediate tables, never shared with another run.

    DataFrames returned by a job may read these tables lazily, so a later
    run must not overwrite them.
    """
    import uuid

    return f"{store_root(spark, source)}/runs/{name}-{uuid.uuid4().hex[:12]}"


def enable_legacy_charsets(spark: SparkSession) -> None:
    """Allow Java charsets such as MS949 in CSV and encode/decode.

    Spark 4 accepts only a short charset list unless this is on. The CSV
    reader and writer read it when the action runs, so it stays on.
    """
    spark.conf.set(_LEGACY_CHARSETS, "true")


class replacing_coder:
    """Context in which encode/decode replace unmappable characters.

    Expressions capture the setting when they are analysed, so a DataFrame
    built inside the context keeps the replacing behaviour afterwards. One
    thread at a time is inside, as the setting belongs to the session.
    """

    _alone = threading.RLock()

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.before: str | None = None

    def __enter__(self) -> "replacing_coder":
        self._alone.acquire()
        enable_legacy_charsets(self.spark)
        self.before = self.spark.conf.get(_CODING_ERROR_ACTION, "false")
        self.spark.conf.set(_CODING_ERROR_ACTION, "true")
        return self

    def __exit__(self, *exc) -> None:
        self.spark.conf.set(_CODING_ERROR_ACTION, self.before or "false")
        self._alone.release()


class many_files:
    """Context for writes of many small files: even little data is spread over all cores.

    Adaptive execution gives a task at least ``minPartitionSize`` of data, as
    bytes are what costs most elsewhere; here every file does. Writes may
    overlap in several threads: the last one out restores the setting.
    """

    _setting = "spark.sql.adaptive.coalescePartitions.minPartitionSize"
    _lock = threading.Lock()
    _inside: dict[int, list] = {}

    def __init__(self, spark: SparkSession):
        self.spark = spark

    def __enter__(self) -> None:
        with self._lock:
            held = self._inside.setdefault(id(self.spark), [0, self.spark.conf.get(self._setting)])
            held[0] += 1
            self.spark.conf.set(self._setting, "16k")

    def __exit__(self, *exc) -> None:
        with self._lock:
            held = self._inside[id(self.spark)]
            held[0] -= 1
            if not held[0]:
                self.spark.conf.set(self._setting, held[1])
                del self._inside[id(self.spark)]
