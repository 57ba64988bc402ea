"""Job results that readers always find whole: the newest finished run is the current one.

A job has a fixed place.  Each run writes its tables to a new folder there and is
marked as finished last, so readers see all its tables at once, a run that fails
changes nothing for them, and whoever still reads an earlier run can go on.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

_RUN = re.compile(r"run-(\d{8})-[0-9a-f]{8}")
_FINISHED = "_FINISHED"


class Publication:
    """The results of one job below a fixed folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder.rstrip("/")
        self._own: list[str] = []

    def _path(self, path: str):
        at = self.spark._jvm.org.apache.hadoop.fs.Path(path)
        return at.getFileSystem(self.spark._jsc.hadoopConfiguration()), at

    def _runs(self) -> list[str]:
        store, root = self._path(self.folder)
        names = [status.getPath().getName() for status in store.listStatus(root)] if store.exists(root) else []
        return sorted(name for name in names if _RUN.fullmatch(name))

    def finished(self) -> list[str]:
        """Folders of all finished runs, oldest first; all but the last may be deleted once nobody reads them."""
        folders = [f"{self.folder}/{run}" for run in self._runs()]
        return [folder for folder in folders if self._exists(f"{folder}/{_FINISHED}")]

    def _exists(self, path: str) -> bool:
        store, at = self._path(path)
        return store.exists(at)

    def current(self) -> str | None:
        """Folder of the newest finished run."""
        return next(reversed(self.finished()), None)

    def read(self, table: str) -> DataFrame:
        """A table of the newest finished run."""
        if (current := self.current()) is None:
            raise LookupError(f"no finished run in {self.folder}")
        return self.spark.read.parquet(f"{current}/{table}")

    @contextmanager
    def replace(self) -> Iterator[str]:
        """Give a new run's folder, and make the run current once the block ends without an error.

        After an error, what the block wrote is removed.
        """
        number = max((int(_RUN.fullmatch(run)[1]) for run in self._runs()), default=0) + 1
        run = f"{self.folder}/run-{number:08d}-{uuid4().hex[:8]}"
        try:
            yield run
            store, marker = self._path(f"{run}/{_FINISHED}")
            store.create(marker, False).close()
            self._own.append(run)
        except BaseException:
            store, at = self._path(run)
            store.delete(at, True)
            raise

    def drop_replaced(self) -> None:
        """Remove the runs that this object published and replaced since."""
        while len(self._own) > 1:
            store, at = self._path(self._own.pop(0))
            store.delete(at, True)
