"""Versioned job outputs with atomic commits.

Each run writes to its own directory under the output root and then adds a numbered record to
``_commits``. Readers use the latest commit, so they see the tables of a single completed run and a
rerun replaces them atomically. Existing versions are never overwritten or deleted.
"""

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import PurePosixPath
from uuid import uuid4

from pyspark.sql import SparkSession

from sendback.sources import files
from sendback.sources.scratch import new_scratch_path, scratch_scope

logger = logging.getLogger(__name__)


def commit_path(root: str, commit_number: int) -> str:
    """Return the path of the commit record with the given number."""
    return f"{root}/_commits/{commit_number:010d}.json"


def get_latest_commit_number(spark: SparkSession, root: str) -> int:
    """Return the highest commit number under ``root``, or -1 if there are no commits."""
    commit_files = files.list_json_files(spark, f"{root}/_commits")
    return int(PurePosixPath(commit_files[-1]).stem) if commit_files else -1


@contextmanager
def new_version(spark: SparkSession, root: str | None) -> Iterator[str]:
    """Yield a new directory that is committed as the current version of ``root`` on success.

    Scratch tables created in the block are deleted on exit. Without a root, the version is
    temporary and is written to the enclosing scratch space.
    """
    root = root or new_scratch_path(spark, "output")
    commit_number = get_latest_commit_number(spark, root) + 1
    version_name = f"v{commit_number}-{uuid4().hex[:8]}"
    with scratch_scope(spark):
        yield f"{root}/{version_name}"
    files.write_json(spark, commit_path(root, commit_number), {"folder": version_name})
    logger.info("published %s/%s", root, version_name)


def get_current_version_path(spark: SparkSession, root: str) -> str:
    """Return the directory of the latest committed version under ``root``."""
    commit_number = get_latest_commit_number(spark, root)
    if commit_number < 0:
        raise FileNotFoundError(f"no run has finished under {root}")
    return (
        f"{root}/{files.read_json(spark, commit_path(root, commit_number))['folder']}"
    )
