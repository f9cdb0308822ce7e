"""Versioned output tables with atomic, idempotent writes.

Each write goes to a new subdirectory and is committed only when its numbered file appears in `_commits`.
Readers therefore never see a partial write, a failed write leaves the table unchanged, and a job
can read the table it is about to overwrite. Concurrent writers are not supported.
"""

import json
from bisect import bisect_left
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass
from itertools import takewhile
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from vacansift.operators.joins import split_by_key_bitmap
from vacansift.operators.relational import with_columns, empty_frame
from vacansift.sources.files import Folder

# Matches the data directories of all writes, for streaming reads of an append-only table.
DATA_DIR_GLOB = "v*"

_FORMAT_OPTIONS = {
    "parquet": {},
    "json": {
        "ignoreNullFields": "false",
        "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
        "timeZone": "UTC",
    },
}

# Compact appends into a new base once they reach both this count and this size ratio to the old base,
# so the rewrite cost stays proportional to the appended data regardless of table size.
_COMPACT_AFTER_APPENDS = 10
_COMPACT_AT_RATIO = 0.25
# Always compact at this count: listing more appends is too expensive for readers, even if they are small.
_MAX_APPENDS = 500


@dataclass(frozen=True)
class Commit:
    """Metadata for a committed write.

    Each commit summarizes the earlier ones, so opening a table does not require reading the whole log:
    `base` is the version of the last overwrite, and `labels` maps labels to versions. Only the latest
    batch label of each stream is retained.
    """

    folder: str
    replaces: bool
    label: str | None
    notes: dict
    schema: dict
    size: int
    base: int
    labels: dict[str, int]


def batch_label(stream_id: str, batch_id: int) -> str:
    """Return a micro-batch's commit label. Committing it also marks the stream's earlier batches as committed."""
    return f"{stream_id}#{batch_id:020d}"


class Table:
    """A versioned table at `path`. Before the first commit, it reads as empty with the DDL `schema`.

    A write with a `label` is committed at most once, which makes batch replays idempotent. Its `notes`
    (any JSON-serializable metadata) are committed atomically with its rows.

    `fold` is the merge function of a keyed table: it reduces rows from multiple commits, identified by
    `commit_no`, to the current rows. An upsert is then an append of pre-merged rows, so its cost scales
    with the batch rather than the table. If `fold` merges each value of `keys` independently, reads
    merge only the appended keys. Keyed tables are compacted automatically.

    `arrange` sets the row layout of each write, and `partition_by` partitions it into subdirectories.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | None = None,
        *,
        fold: Callable[[DataFrame], DataFrame] | None = None,
        keys: Sequence[str] = (),
        arrange: Callable[[DataFrame], DataFrame] | None = None,
        partition_by: str | None = None,
        file_format: str = "parquet",
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self._schema = schema
        self._fold = fold
        self._keys = keys
        self._arrange = arrange or keep_all
        self._partition_by = partition_by
        self._format = file_format
        self._folder = Folder(spark, self.path)
        self._known_commits: dict[int, Commit] = {}
        self._known_count = 0
        self._count_when_read: int | None = None

    def _count(self) -> int:
        """Return the number of commits, using an exponential search over the commit files."""

        def is_missing(version: int) -> bool:
            return not self._folder.exists(_commit_file(version))

        step = 1
        while not is_missing(self._known_count + step - 1):
            self._known_count, step = self._known_count + step, 2 * step
        self._known_count += bisect_left(
            range(self._known_count, self._known_count + step - 1), True, key=is_missing
        )
        return self._known_count

    def _commit(self, version: int) -> Commit:
        if version not in self._known_commits:
            self._known_commits[version] = Commit(
                **json.loads(self._folder.read_text(_commit_file(version)))
            )
        return self._known_commits[version]

    def last_commit(self) -> Commit | None:
        """Return the latest commit, if any."""
        return (
            self._commit(commit_count - 1) if (commit_count := self._count()) else None
        )

    def _labels(self) -> dict[str, int]:
        return latest.labels if (latest := self.last_commit()) else {}

    def labelled(self, prefix: str) -> list[Commit]:
        """Return the commits whose label starts with `prefix`, oldest first."""
        return [
            self._commit(version)
            for label, version in self._labels().items()
            if label.startswith(prefix)
        ]

    def has(self, label: str) -> bool:
        """Return whether the write with this label has been committed."""
        return any(
            _label_prefix(existing) == _label_prefix(label) and existing >= label
            for existing in self._labels()
        )

    def _live(
        self,
        commit_count: int | None = None,
        back_to: Callable[[Commit], bool] | None = None,
    ) -> list[Commit]:
        """Return the active commits as of the first `commit_count` commits (all by default)."""
        commit_count = self._count() if commit_count is None else commit_count
        newest_first = map(
            self._commit,
            reversed(
                range(
                    self._commit(commit_count - 1).base if commit_count else 0,
                    commit_count,
                )
            ),
        )
        return list(
            takewhile(lambda commit: not (back_to and back_to(commit)), newest_first)
        )[::-1]

    def live_folders(self) -> list[str]:
        """Return the current snapshot's data directories. There is only one after `replace` or `compact`."""
        return [f"{self.path}/{commit.folder}" for commit in self._live()]

    def superseded_folders(self) -> list[str]:
        """Return the directories needed only by earlier snapshots. The table's owner is responsible for cleanup."""
        latest = self.last_commit()
        return [
            f"{self.path}/{self._commit(version).folder}"
            for version in range(latest.base if latest else 0)
        ]

    def read(
        self,
        before: str | None = None,
        *,
        only: Callable[[Commit], bool] | None = None,
        back_to: Callable[[Commit], bool] | None = None,
        among: DataFrame | None = None,
    ) -> DataFrame:
        """Read the current snapshot, or the one preceding the commit labelled `before` if that commit exists.

        `only` and `back_to` use commit notes for data skipping: `only` selects the commits to read, and
        `back_to` skips the newest matching commit and all earlier ones. `among` restricts the read to the
        keys of another DataFrame, but may return false positives.
        """
        self._count_when_read = self._count()
        active_commits = self._live(
            self._labels().get(before, self._count_when_read), back_to
        )
        return self._rows(list(filter(only, active_commits)), among)

    def then_and_now(self, label: str) -> tuple[DataFrame, DataFrame]:
        """Return the snapshot just after commit `label` and the current one. Keys not written since may be omitted."""
        if label not in self._labels():
            raise ValueError(f"{self.path} has no write labelled {label!r}")
        old_commits = self._live(self._labels()[label] + 1)
        new_commits = self._live()
        has_keyed_appends = (
            self._keys
            and new_commits[0] == old_commits[0]
            and len(new_commits) > len(old_commits)
        )
        appended_df = (
            self._scan(new_commits[len(old_commits) :], new_commits)
            if has_keyed_appends
            else None
        )
        return self._rows(old_commits, appended_df), self._rows(
            new_commits, appended_df
        )

    def _scan(
        self, commits: Sequence[Commit], active_commits: Sequence[Commit]
    ) -> DataFrame:
        fields_by_name = {
            field["name"]: field
            for commit in active_commits
            for field in commit.schema["fields"]
        }
        return self.spark.read.load(
            [f"{self.path}/{commit.folder}" for commit in commits],
            format=self._format,
            schema=StructType.fromJson({"fields": list(fields_by_name.values())}),
            **_FORMAT_OPTIONS[self._format],
        )

    def _rows(self, commits: Sequence[Commit], among: DataFrame | None) -> DataFrame:
        if not commits:
            if self._schema is None:
                raise FileNotFoundError(f"no table has been written to {self.path}")
            return empty_frame(self.spark, self._schema)
        if self._keys and len(commits) > 1 and among is None:
            appended_df = self._scan(commits[1:], commits)
            matched_df, unmatched_df = split_by_key_bitmap(
                self._scan(commits[:1], commits), appended_df, self._keys
            )
            return (
                self._fold(matched_df.union(appended_df))
                .drop("commit_no")
                .unionByName(unmatched_df.drop("commit_no"))
            )
        df = self._scan(commits, commits)
        if among is not None:
            df, _ = split_by_key_bitmap(df, among, self._keys)
        if self._fold is None:
            return df
        return (self._fold(df) if len(commits) > 1 else df).drop("commit_no")

    def replace(
        self, rows: DataFrame, label: str | None = None, notes: Mapping | None = None
    ) -> None:
        """Overwrite the table with `rows`. Fails if another writer has committed since this instance's last `read`."""
        self._write(rows, True, label, dict(notes or {}))

    def append(
        self, rows: DataFrame, label: str | None = None, notes: Mapping | None = None
    ) -> None:
        """Append `rows` to the table."""
        self._write(rows, False, label, dict(notes or {}))
        if self._fold and _needs_compaction(*self._live()):
            self.compact()

    def compact(self) -> None:
        """Rewrite the current snapshot into a single data directory."""
        if len(self._live()) > 1:
            self.replace(self.read())

    def _write(
        self, rows: DataFrame, overwrite: bool, label: str | None, notes: dict
    ) -> None:
        if label is not None and self.has(label):
            return
        version, latest, labels = self._count(), self.last_commit(), self._labels()
        if overwrite and self._count_when_read not in (None, version):
            raise FileExistsError(
                f"another writer has changed {self.path} since it was read"
            )
        if label is not None:
            labels = {
                existing: v
                for existing, v in labels.items()
                if _label_prefix(existing) != _label_prefix(label)
            } | {label: version}

        data_dir = f"v{version:08d}-{uuid4().hex[:8]}"
        rows = self._arrange(
            with_columns(rows, commit_no=str(version)) if self._fold else rows
        )
        rows.write.save(
            f"{self.path}/{data_dir}",
            self._format,
            partitionBy=self._partition_by,
            **_FORMAT_OPTIONS[self._format],
        )
        base_version = latest.base if latest and not overwrite else version
        size = self._folder.size_of(data_dir)
        commit = Commit(
            data_dir,
            overwrite,
            label,
            notes,
            rows.schema.jsonValue(),
            size,
            base_version,
            labels,
        )
        self._folder.publish_text(_commit_file(version), json.dumps(asdict(commit)))
        self._known_commits = {
            v: c for v, c in self._known_commits.items() if v >= base_version
        } | {version: commit}
        self._known_count, self._count_when_read = version + 1, None


def keep_all(rows: DataFrame) -> DataFrame:
    """Return `rows` unchanged. Use as the `fold` to enable compaction when appends never share a key."""
    return rows


def _needs_compaction(base: Commit, *appends: Commit) -> bool:
    meets_size_ratio = (
        sum(commit.size for commit in appends) >= _COMPACT_AT_RATIO * base.size
    )
    return len(appends) >= (
        _COMPACT_AFTER_APPENDS if meets_size_ratio else _MAX_APPENDS
    )


def _label_prefix(label: str) -> str:
    return label.partition("#")[0]


def _commit_file(version: int) -> str:
    return f"_commits/{version:08d}.json"
