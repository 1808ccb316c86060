"""Where a job keeps its warehouse, and the session settings it relies on.

Jobs never invent a machine-local folder.  The shared base folder is, in
order of preference:

1. the session setting ``shelfstar.workspace.dir``;
2. ``<spark.sql.warehouse.dir>/shelfstar``, the cluster's table location.

Lineage is cut with reliable checkpoints in the folder the cluster names in
``spark.checkpoint.dir``.  Only when the session has none (a bare local
session, as in tests) is one set, under the shared base folder.
"""

from __future__ import annotations

import functools
import threading
import uuid

from pyspark.sql import SparkSession

WORKSPACE_CONF = "shelfstar.workspace.dir"

_lock = threading.Lock()


def workspace_base(spark: SparkSession) -> str:
    base = spark.conf.get(WORKSPACE_CONF, None)
    if not base:
        base = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/shelfstar"
    return base.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, setting one only if unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir")
    target = configured or f"{workspace_base(spark)}/checkpoints"
    sc.setCheckpointDir(target)
    return sc.getCheckpointDir()


def new_run_dir(spark: SparkSession, kind: str) -> str:
    """A fresh folder for one run of a job, under the shared base."""
    return f"{workspace_base(spark)}/{kind}-{uuid.uuid4().hex[:12]}"


class SessionCache:
    """Results of expensive builds, kept for the life of one Spark session.

    Reports over one source share one warehouse and one star snapshot, as a
    dashboard shares one extract; the key includes the application id so a
    new session never sees another session's folders."""

    def __init__(self):
        self._items: dict[tuple, object] = {}

    def get_or_build(self, spark: SparkSession, key: tuple, build):
        full = (spark.sparkContext.applicationId,) + key
        with _lock:
            if full in self._items:
                return self._items[full]
        value = build()
        with _lock:
            self._items.setdefault(full, value)
            return self._items[full]


CACHE = SessionCache()


def built_once(build):
    """Keep the column expressions that ``build`` makes for its arguments.

    A load's expressions take longer to build than a small load takes to run,
    and repeated loads use the same ones."""
    @functools.wraps(build)
    def kept(*args):
        return CACHE.get_or_build(SparkSession.active(), (build.__module__, build.__qualname__, *args), lambda: build(*args))
    return kept
