"""Derived tables written once per input and read by every report.

Analytics are stored with each order on write, so reports read them instead
of recomputing: the enriched orders, the updated stage logs, the patched
orders and the demand features are written
as a snapshot in the shared folder the first time a job needs them, under a
name carrying a digest of the input files' names, sizes and modification
times and of this package's code, and later jobs on the same input read that
snapshot.  New or changed input files, or changed code, give a new digest and
so a new table; nothing is overwritten.
Reading a stored table also lets filters on derived columns reach the
Parquet scan.
"""

from __future__ import annotations

import hashlib
import os
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from leadtime.session import shared_dir
from leadtime.sources.tables import complete_folders, fingerprint, table_path


#: The parts of this package that kept tables rest on.
BUILDING = ("functions", "operators", "plans", "sources")


def _code_digest() -> str:
    """A digest of the source that builds kept tables, so a changed job never reads a table built by an older one."""
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    h = hashlib.sha1()
    for part in BUILDING:
        for name in sorted(os.listdir(os.path.join(root, part))):
            if name.endswith(".py"):
                with open(os.path.join(root, part, name), "rb") as fh:
                    h.update(name.encode() + fh.read())
    return h.hexdigest()[:12]


CODE_DIGEST = _code_digest()


def _home(spark: SparkSession, label: str, source_dir: str, inputs: list[str]) -> str:
    digest = "-".join(fingerprint(spark, table_path(spark, source_dir, name)) for name in inputs)
    return f"{shared_dir(spark)}/{label}-{CODE_DIGEST}-{digest}"


def is_kept(spark: SparkSession, label: str, source_dir: str, inputs: list[str]) -> bool:
    """Whether an earlier job has written this table for these inputs."""
    return bool(complete_folders(spark, _home(spark, label, source_dir, inputs)))


def kept(spark: SparkSession, label: str, source_dir: str, inputs: list[str],
         build: Callable[[], DataFrame]) -> DataFrame:
    """The result of ``build()`` for these input tables, written on first use.

    Every build writes a folder of its own, which counts once it is complete.  Of several complete ones any will do.
    """
    home = _home(spark, label, source_dir, inputs)
    done = complete_folders(spark, home)
    path = f"{home}/{done[0]}" if done else f"{home}/{uuid.uuid4().hex}"
    if not done:
        build().write.parquet(path)
    return spark.read.parquet(path)
