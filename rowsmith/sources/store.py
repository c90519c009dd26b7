"""A versioned table store: several tables published together, or not at all.

Parquet folders cannot be changed in place, and a folder being read must never
be overwritten. The store therefore writes every table of a change into a new
version folder and only then appends one commit record naming those folders.
Readers follow the newest commit record, so they see either the whole change
or none of it, and the previous version stays readable until the record lands.

Nothing is ever overwritten or deleted. Every write goes to a folder of its
own, named by version and a random token, and the commit record is written
only if its version is still free. A stopped job leaves folders that no record
names; a rerun writes fresh folders under the same version and commits, so it
ends with the same tables. The store assumes one writer at a time.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from rowsmith.sources.tables import read_table, table_path

COMMIT_SCHEMA = "table_name string, path string"

# Commit records under this name mark which stream batch a commit holds.
BATCH_MARK = "_stream_batch"

# Folder key of tables stored in buckets.
BUCKET = "_bucket"


class TableStore:
    """Tables under ``root``, falling back to raw files in ``source_dir``.

    A table that has never been committed is read from the raw source folder,
    so a store starts as a view of the raw feeds and diverges as jobs commit.
    """

    def __init__(self, spark: SparkSession, root: str, source_dir: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.source_dir = source_dir
        self._records: list[tuple[int, str, str]] | None = None

    @property
    def commits_path(self) -> str:
        return f"{self.root}/_commits"

    def records(self) -> list[tuple[int, str, str]]:
        """All commit records as (version, table_name, path).

        The records are metadata, a few rows per commit; they are read once and
        kept until this store publishes again.
        """
        if self._records is None:
            try:
                rows = self.spark.read.schema(COMMIT_SCHEMA + ", version int").json(self.commits_path).collect()
            except AnalysisException as error:
                if error.getCondition() != "PATH_NOT_FOUND":
                    raise
                rows = []  # nothing committed yet
            self._records = [(r.version, r.table_name, r.path) for r in rows]
        return self._records

    def refresh(self) -> None:
        """Forget the cached commit records, so the next read sees other writers' commits."""
        self._records = None

    def last_version(self) -> int:
        return max((v for v, _, _ in self.records()), default=0)

    def committed_versions(self) -> set[int]:
        return {v for v, _, _ in self.records()}

    def paths(self) -> dict[str, list[str]]:
        """Current folders of every committed table.

        A table is the union of the folders its latest commit record lists;
        appends add a folder instead of rewriting the table.
        """
        latest: dict[str, int] = {}
        for v, name, _ in self.records():
            latest[name] = max(v, latest.get(name, 0))
        out: dict[str, list[str]] = {}
        for v, name, path in self.records():
            if v == latest[name]:
                out.setdefault(name, []).append(path)
        return {k: sorted(v) for k, v in out.items()}

    def has(self, name: str) -> bool:
        return name in self.paths()

    def has_batch(self, batch_id: int) -> bool:
        """Whether a commit already recorded stream batch ``batch_id``."""
        mark = f"batch={batch_id}"
        return any(name == BATCH_MARK and path == mark for _, name, path in self.records())

    def read(self, name: str) -> DataFrame:
        """The committed version of ``name``, else the raw table."""
        paths = self.paths().get(name)
        if paths:
            return self.read_paths(name, paths)
        if self.source_dir is None:
            raise KeyError(f"table {name!r} has no committed version in {self.root}")
        return read_table(self.spark, self.source_dir, name)

    def read_paths(self, name: str, paths: list[str]) -> DataFrame:
        """Read a table made of store folders (``name/v=..``) and any outside folders.

        Store folders share one base path, so Spark reads them as one table
        (their folder keys are dropped); outside folders are read alone.
        """
        base = f"{self.root}/{name}"
        own = [p for p in paths if p.startswith(base + "/v=")]
        other = [p for p in paths if p not in own]
        frames = []
        if own:
            frames.append(self.spark.read.option("basePath", base).parquet(*own).drop("v", BUCKET))
        frames.extend(self.spark.read.parquet(p) for p in other)
        out = frames[0]
        for f in frames[1:]:
            out = out.unionByName(f)
        return out

    def begin(self, version: int | None = None) -> "Commit":
        """Start a change that publishes its tables together.

        ``version`` pins the version number; by default the next one.
        """
        return Commit(self, self.last_version() + 1 if version is None else version)


class Commit:
    """Tables written for one version; visible only after ``publish``."""

    def __init__(self, store: TableStore, version: int):
        self.store = store
        self.version = version
        self.written: dict[str, list[str]] = {}
        self._current: dict[str, list[str]] | None = None
        self._token = uuid.uuid4().hex[:12]

    def path_for(self, name: str) -> str:
        return f"{self.store.root}/{name}/v={self.version:08d}-{self._token}"

    def write(
        self,
        name: str,
        df: DataFrame,
        shape: Callable[[DataFrameWriter], DataFrameWriter] | None = None,
    ) -> str:
        """Write ``df`` as the new version of ``name``; ``shape`` may add layout."""
        path = self._write(name, df, shape)
        self.written[name] = [path]
        return path

    def append(self, name: str, df: DataFrame, onto_source: bool = False) -> str:
        """Add ``df``'s rows to ``name`` by writing one more folder for it.

        With ``onto_source``, the rows are added to the raw table, not to what
        earlier commits made of it, so a repeated job does not add them twice.
        """
        if self._current is None:
            self._current = self.store.paths()
        base = list(self._current.get(name, []))
        if name in self.written:
            base = self.written[name]
        elif onto_source and self.store.source_dir is not None:
            base = [table_path(self.store.source_dir, name)]
        path = self._write(name, df, None)
        self.written[name] = base + [path]
        return path

    def _write(self, name, df, shape) -> str:
        path = f"{self.path_for(name)}-{len(self.written.get(name, []))}"
        writer = df.write.mode("errorifexists")
        if shape is not None:
            writer = shape(writer)
        writer.parquet(path)
        return path

    def mark_batch(self, batch_id: int) -> None:
        """Record in this commit that it holds the output of stream batch ``batch_id``."""
        self.written[BATCH_MARK] = [f"batch={batch_id}"]

    def adopt(self, name: str, paths: list[str]) -> None:
        """Publish folders written elsewhere (for example a snapshot copy) as ``name``."""
        self.written[name] = list(paths)

    def publish(self) -> int:
        """Append the commit record, making every written table current at once."""
        rows = [(name, path) for name, paths in sorted(self.written.items()) for path in paths]
        record = self.store.spark.createDataFrame(rows, COMMIT_SCHEMA).coalesce(1)
        record.write.mode("errorifexists").json(f"{self.store.commits_path}/version={self.version}")
        self.store._records = None
        return self.version
