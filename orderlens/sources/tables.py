"""Tables with atomic, idempotent writes.

Spark's ``overwrite`` mode deletes before it writes, and ``append`` duplicates a retried batch. So
each write goes to its own folder and becomes visible only once a numbered commit file in
``_commits`` references it. Readers never see an interrupted write. A table supports a single writer
at a time, and a writer deletes only data that it wrote itself.
"""

from __future__ import annotations

import json
from collections.abc import Collection, Mapping, Sequence
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from orderlens.sources.folders import Folder, ManagedFolder

_COMMIT_LOG_DIR = "_commits"
_WRITE_KEY = "write"
_DEFAULT_PART = ""

# The min and max of a column that increases across writes, such as a load time.
ValueRange = Sequence[int | str]


@dataclass(frozen=True)
class _Commit:
    label: str | None
    schema: dict
    folders: dict[str, str]
    replaces: list[str]
    span: ValueRange | None
    sums: dict[str, int] = field(default_factory=dict)

    def overlaps(self, span: ValueRange | None) -> bool:
        return not (span and self.span) or (
            self.span[0] <= span[1] and span[0] <= self.span[1]
        )


class Table:
    """A file-based table backed by a commit log.

    ``label`` is an idempotency key: repeating a labeled write is a no-op. With ``split``, each row
    is routed to the first named partition whose condition it matches. The partitions are committed
    atomically, so every row is in exactly one of them.

    ``schema`` is used for reads until the first write is committed.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str | None = None,
        file_format: str = "parquet",
    ):
        self.spark = spark
        self._declared_schema = schema
        self.file_format = file_format
        self._folder = Folder(spark, path)
        self._known_commits: list[_Commit] = []
        self._written_here: dict[str, ManagedFolder] = {}

    def append(
        self,
        df: DataFrame,
        label: str | None = None,
        split: Mapping[str, Column] | None = None,
        replacing: Collection[str] = (),
        span: ValueRange | None = None,
        sums: Sequence[Column] = (),
    ) -> None:
        """Append rows, overwriting the partitions listed in ``replacing``.

        ``span`` is the write's value range, which :meth:`read` uses for data skipping. ``sums`` are
        named aggregates that are observed during the write and stored for :meth:`total`.
        """
        if label in self.labels():
            return
        commit_file = _commit_file_name(len(self._commits()))
        write_folder = ManagedFolder(self.spark, self._folder.path, _WRITE_KEY)
        observation = Observation()
        folders = self._write(
            df.observe(observation, *sums) if sums else df, write_folder, split
        )
        metrics = observation.get if sums else {}
        commit = _Commit(
            label, df.schema.jsonValue(), folders, [*replacing], span, metrics
        )
        self._folder.make_folder(_COMMIT_LOG_DIR)
        write_folder.write_text("_pending", json.dumps(asdict(commit)))
        self._folder.rename(f"{write_folder.name}/_pending", commit_file)
        self._written_here |= dict.fromkeys(folders.values(), write_folder)

    def replace(
        self,
        df: DataFrame,
        label: str | None = None,
        split: Mapping[str, Column] | None = None,
        sums: Sequence[Column] = (),
    ) -> None:
        """Overwrite the whole table with ``df``, which may be derived from the table itself."""
        self.append(df, label, split, replacing=[_DEFAULT_PART], sums=sums)

    def replace_part(self, name: str, df: DataFrame, label: str | None = None) -> None:
        """Overwrite one partition with ``df``, leaving the others unchanged."""
        self.append(df, label, {name: F.lit(True)}, replacing=[name])

    def read(
        self, part: str | None = None, span: ValueRange | None = None, since: int = 0
    ) -> DataFrame:
        """Read the current rows, optionally from one partition or writes that overlap ``span``.

        ``since`` excludes the rows that were already committed as of that :meth:`version`.
        """
        return self._scan(self.paths(part, span, since))

    def read_batch(self, label: str) -> DataFrame:
        """Read the rows committed under ``label``."""
        (commit,) = (commit for commit in self._commits() if commit.label == label)
        return self._scan([self._path(folder) for folder in commit.folders.values()])

    def exists(self) -> bool:
        """Return whether the table has any commits."""
        return bool(self._commits())

    def version(self) -> int:
        """Return the number of commits."""
        return len(self._commits())

    def total(self, name: str) -> int | None:
        """Sum a ``sums`` metric over the active commits, or return None if any of them lacks it."""
        active_folders = set(_get_active_folders(self._commits()))
        active_commits = [
            c
            for c in self._commits()
            if active_folders.intersection(c.folders.values())
        ]
        values = [c.sums.get(name) for c in active_commits]
        return None if None in values else sum(values)

    def schema(self) -> StructType:
        """Return the schema of the latest commit, falling back to the declared schema."""
        if commits := self._commits():
            return StructType.fromJson(commits[-1].schema)
        if (declared := self._declared_schema) is None:
            raise FileNotFoundError(f"nothing is committed in {self._folder.path}")
        return StructType.fromDDL(declared) if isinstance(declared, str) else declared

    def labels(self) -> list[str]:
        """Return the commit labels, oldest first."""
        return [commit.label for commit in self._commits() if commit.label is not None]

    def parts(self) -> list[str]:
        """Return the names of all partitions ever written."""
        return sorted({name for commit in self._commits() for name in commit.folders})

    def paths(
        self, part: str | None = None, span: ValueRange | None = None, since: int = 0
    ) -> list[str]:
        """Return the folders that :meth:`read` scans, newest first."""
        return [
            self._path(folder)
            for folder in _get_active_folders(self._commits()[since:], part, span)
        ]

    def expire_own_writes(self) -> None:
        """Delete superseded data that was written by this instance.

        Data superseded by the latest commit is retained for in-flight readers.
        """
        retained = {
            *_get_active_folders(self._commits()),
            *_get_active_folders(self._commits()[:-1]),
        }
        for folder in self._written_here.keys() - retained:
            self._written_here.pop(folder).discard(folder.partition("/")[2])

    def superseded_paths(self) -> list[str]:
        """Return superseded folders, which their owner may delete once no reader needs them."""
        committed = {
            folder for commit in self._commits() for folder in commit.folders.values()
        }
        superseded = sorted(committed.difference(_get_active_folders(self._commits())))
        return [
            self._path(folder) for folder in superseded if self._folder.exists(folder)
        ]

    def uncommitted_paths(self) -> list[str]:
        """Return uncommitted folders, which their owner may delete while no writer is running."""
        write_folders = [
            name for name in self._folder.names() if name.startswith(f"{_WRITE_KEY}-")
        ]
        committed = {
            path.split("/")[0]
            for commit in self._commits()
            for path in commit.folders.values()
        }
        return [self._path(name) for name in write_folders if name not in committed]

    def _commits(self) -> list[_Commit]:
        """Return all commits. Commit files are immutable, so only new ones are read."""
        while self._folder.exists(
            commit_file := _commit_file_name(len(self._known_commits))
        ):
            self._known_commits.append(
                _Commit(**json.loads(self._folder.read_text(commit_file)))
            )
        return self._known_commits

    def _write(
        self,
        df: DataFrame,
        write_folder: ManagedFolder,
        split: Mapping[str, Column] | None,
    ) -> dict[str, str]:
        if not split:
            df.write.save(write_folder.path, self.file_format, "append")
            return {_DEFAULT_PART: write_folder.name}
        cases = [F.when(condition, name) for name, condition in split.items()]
        partition_col = F.coalesce(
            *cases, F.raise_error(f"a row belongs to none of {list(split)}")
        )
        df.withColumn("part", partition_col).write.save(
            write_folder.path, self.file_format, "append", "part"
        )
        folders = {name: f"{write_folder.name}/part={name}" for name in split}
        for folder in folders.values():
            self._folder.make_folder(folder)
        return folders

    def _scan(self, paths: list[str]) -> DataFrame:
        if not paths:
            return self.spark.createDataFrame([], self.schema()).limit(0)
        return self.spark.read.load(paths, self.file_format, self.schema())

    def _path(self, folder: str) -> str:
        return f"{self._folder.path}/{folder}"


def _get_active_folders(
    commits: Sequence[_Commit], part: str | None = None, span: ValueRange | None = None
) -> list[str]:
    active_folders, replaced_parts = [], set()
    for commit in reversed(commits):
        if _DEFAULT_PART in replaced_parts:
            break
        if commit.overlaps(span):
            active_folders += [
                folder
                for name, folder in commit.folders.items()
                if part in (None, name) and name not in replaced_parts
            ]
        replaced_parts.update(commit.replaces)
    return active_folders


def _commit_file_name(version: int) -> str:
    return f"{_COMMIT_LOG_DIR}/{version:010d}.json"
