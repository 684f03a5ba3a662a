"""A versioned table store with atomic commits.

Writers stage data in a new folder under ``versions/`` and then publish it by adding a small
numbered commit file under ``commits/``. Readers use the latest commit, so they never see
partial writes. Nothing is overwritten or deleted. A store supports only one
writer at a time.
"""

from __future__ import annotations

import json
import uuid
from bisect import bisect_left
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from downrange.files import Files


@dataclass(frozen=True)
class Commit:
    """A commit log entry: its number, starting at 1, and the metadata recorded by the writer."""

    number: int
    facts: dict[str, Any]


def next_commit_number(base: Commit | None) -> int:
    """Return the commit number after ``base``, or 1 if ``base`` is None."""
    return base.number + 1 if base else 1


class Store:
    """The commit log and version folders under a root path."""

    def __init__(self, spark: SparkSession, root: str):
        self._spark = spark
        self._files = Files(spark)
        self._root = str(root).rstrip("/")

    def path(self, relative_path: str) -> str:
        """Resolve a path against the store root. Commits contain only relative paths."""
        return f"{self._root}/{relative_path}"

    def new_version(self) -> str:
        """Return a unique relative path for a new version folder."""
        return f"versions/{uuid.uuid4().hex}"

    def latest(self) -> Commit | None:
        """Return the latest commit, or None if nothing has been committed."""
        # Commit numbers are contiguous, so an exponential search avoids listing a long log.
        upper_bound = 1
        while not self._is_free(upper_bound):
            upper_bound *= 2
        number = (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=self._is_free
            )
            - 1
        )
        if number == 0:
            return None
        return Commit(**json.loads(self._files.read_text(self._record(number))))

    def publish(self, base: Commit | None, **metadata: Any) -> Commit:
        """Write the commit after ``base``, raising FileExistsError if it already exists."""
        commit = Commit(next_commit_number(base), metadata)
        self._files.create_text(self._record(commit.number), json.dumps(vars(commit)))
        return commit

    def history(self, metadata_schema: str) -> DataFrame:
        """Return one row per commit, with its number as ``commit`` and the given metadata fields."""
        reader = self._spark.read.schema(
            f"number BIGINT, facts STRUCT<{metadata_schema}>"
        )
        return reader.json(self.path("commits")).selectExpr(
            "number AS commit", "facts.*"
        )

    def _record(self, number: int) -> str:
        return self.path(f"commits/{number:010d}.json")

    def _is_free(self, number: int) -> bool:
        return not self._files.exists(self._record(number))
