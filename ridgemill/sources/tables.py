"""Tables stored as plain Parquet directories, in which any reader sees exactly the current rows.

Writes go to a staging directory next to the table and are committed only once complete. A failed
job therefore leaves the existing rows intact, and a job can overwrite a table it is reading. If a
commit is interrupted, the next job on that directory completes it. Only one job may write to a
directory at a time.

Superseded files are deleted only if the current run created them. All others are archived in
``_retired`` next to the table.
"""

import json
from collections.abc import Callable, Mapping, Sequence
from uuid import uuid4

from pyspark.sql import DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql.functions import col, count

from ridgemill.sources.storage import Folder

ABOUT = "_about.json"
DRAFTS = "_drafts"
PENDING = "_pending"
RETIRED = "_retired"

_SUPERSEDED_FILES_MANIFEST = "_supersedes.json"
# Marks a table whose newer files have additional columns, so reads must merge schemas.
_SCHEMA_EVOLVED_MARKER = "_widened"
_SUCCESS_MARKER_KEY = "mapreduce.fileoutputcommitter.marksuccessfuljobs"
_made_in_this_run: set[str] = set()


def list_paths(root: Folder) -> set[str]:
    """Return the paths of ``root`` and all its descendants.

    A name is treated as a directory if it contains ``=``, or has no dot and no leading underscore.
    """
    paths = {root.path}
    for name in root.names():
        is_dir = "=" in name or "." not in name and not name.startswith("_")
        paths |= list_paths(root / name) if is_dir else {f"{root.path}/{name}"}
    return paths


def _move(source: Folder, target: Folder) -> None:
    owned_paths = list_paths(source) & _made_in_this_run
    source.move_to(target)
    _made_in_this_run.difference_update(owned_paths)
    _made_in_this_run.update(
        target.path + path.removeprefix(source.path) for path in owned_paths
    )


class Table:
    """A table at ``path``. A partitioned table needs ``schema``, as it has no files when empty."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | None = None,
        partition_by: Sequence[str] = (),
    ):
        self.spark, self.path = spark, path
        self._schema = schema
        self._partition_by = list(partition_by)
        parent, _, self._name = path.rpartition("/")
        self._parent = Folder(spark, parent or ".")
        self._folder, self._pending = (
            self._parent / self._name,
            self._parent / PENDING / self._name,
        )

    def exists(self) -> bool:
        return ABOUT in self._folder

    def is_half_written(self) -> bool:
        return self._pending.exists()

    def about(self) -> dict:
        """Return the metadata from the last overwrite, including its unique ``generation`` ID."""
        return json.loads((self._folder / ABOUT).read_text())

    def files(self, tag: str | None = None) -> list[str]:
        """List an unpartitioned table's file names, optionally only those appended with ``tag``."""
        names = (name for name in self._folder.names() if name.endswith(".parquet"))
        return [name for name in names if not tag or name.startswith(f"{tag}.")]

    def read(self, files: Sequence[str] | None = None) -> DataFrame:
        """Read the whole table, or only the given ``files``."""
        if not self.exists():
            raise FileNotFoundError(f"there is no table in {self.path}")
        if self._schema:
            reader = self.spark.read.schema(self._schema)
        else:
            reader = self.spark.read.option(
                "mergeSchema", _SCHEMA_EVOLVED_MARKER in self._folder
            )
        if files:
            return reader.parquet(*(f"{self.path}/{name}" for name in files))
        df = reader.parquet(self.path)
        # Spark reads an empty partition value back as null.
        df = df.fillna("", self._partition_by) if self._partition_by else df
        return df if files is None else df.limit(0)

    def replace(self, df: DataFrame, metadata: Mapping | None = None) -> int:
        """Overwrite the table with ``df`` and return the number of rows written."""
        writer, observation = self._writer(df)
        self.replace_with(writer.parquet, metadata)
        self._schema = df.schema
        return observation.get["rows"]

    def replace_with(
        self, write_fn: Callable[[str], None], metadata: Mapping | None = None
    ) -> None:
        """Overwrite the table with the data or model that ``write_fn`` writes to a staging path."""
        self._put_in_place(self._draft(write_fn), metadata)

    def replace_where(self, df: DataFrame, flag_col: str, set_aside: Callable) -> None:
        """Overwrite the table with the rows where ``flag_col`` is true.

        Rows where it is false are passed to ``set_aside``. ``df`` is computed only once.
        """
        staging_dir = self._draft(df.write.partitionBy(flag_col).parquet)
        staged = self.spark.read.schema(df.schema).parquet(staging_dir.path)
        set_aside(staged.filter(~col(flag_col)).drop(flag_col))
        if (valid_partition := staging_dir / f"{flag_col}=true").exists():
            self._put_in_place(valid_partition)
            self._schema = df.drop(flag_col).schema
        else:
            self.replace(staged.filter(flag_col).drop(flag_col))
        staging_dir.remove()

    def append(self, df: DataFrame, tag: str | None = None) -> int:
        """Append ``df`` and return the number of rows written.

        ``tag`` is an idempotency key: the write is skipped if files with that tag already exist.
        Partitioned tables don't support tags and use Spark's native append mode.
        """
        if tag and self.files(tag):
            return 0
        exists = self.exists()
        if exists:
            schema_df = self.read([])
            df = schema_df.unionByName(df, allowMissingColumns=True)
            if (
                df.columns != schema_df.columns
                and _SCHEMA_EVOLVED_MARKER not in self._folder
            ):
                self._folder.mark(_SCHEMA_EVOLVED_MARKER)
                _made_in_this_run.add((self._folder / _SCHEMA_EVOLVED_MARKER).path)
        writer, observation = self._writer(df)
        if not exists:
            self._put_in_place(self._draft(writer.parquet, tag))
        elif not self._partition_by:
            self._swap_files(self._draft(writer.parquet, tag), [])
        else:
            existing_paths = list_paths(self._folder)
            writer.option(_SUCCESS_MARKER_KEY, False).mode("append").parquet(self.path)
            _made_in_this_run.update(list_paths(self._folder) - existing_paths)
        self._schema = df.schema
        return observation.get["rows"]

    def rewrite(self, files: Sequence[str], df: DataFrame) -> None:
        """Replace the given ``files`` with ``df``, leaving all other files unchanged."""
        self._swap_files(self._draft(df.write.parquet), files)
        self._schema = df.schema

    def create_if_absent(self, schema_df: DataFrame) -> None:
        if not self.exists():
            self.replace(schema_df.limit(0))

    def drop_if_exists(self) -> None:
        if self.exists():
            self._discard(self._folder)

    def finish_write(self) -> None:
        """Complete the pending commit, if any. Each step is safe to retry after an interruption."""
        names = self._pending.names()
        if ABOUT in names:
            self._discard(self._folder)
            _move(self._pending, self._folder)
            return
        if _SUPERSEDED_FILES_MANIFEST in names:
            for name in names:
                if name.endswith(".parquet"):
                    _move(self._pending / name, self._folder / name)
            for name in json.loads(
                (self._pending / _SUPERSEDED_FILES_MANIFEST).read_text()
            ):
                self._discard(self._folder / name)
        self._discard(self._pending)

    def _writer(self, df: DataFrame) -> tuple[DataFrameWriter, Observation]:
        observation = Observation()
        observed = df.observe(observation, count("*").alias("rows"))
        return observed.write.partitionBy(self._partition_by), observation

    def _draft(self, write_fn: Callable[[str], None], tag: str | None = None) -> Folder:
        if not self.exists() and self._folder.names():
            raise FileExistsError(
                f"{self.path} holds files that are no table of this library"
            )
        staging_dir = self._parent / DRAFTS / uuid4().hex
        try:
            write_fn(staging_dir.path)
        except Exception:
            staging_dir.remove()
            raise
        for name in staging_dir.names() if tag else ():
            if name.endswith(".parquet"):
                (staging_dir / name).move_to(staging_dir / f"{tag}.{name}")
        return staging_dir

    def _put_in_place(
        self, staging_dir: Folder, metadata: Mapping | None = None
    ) -> None:
        self._commit(
            staging_dir, ABOUT, {**(metadata or {}), "generation": uuid4().hex}
        )

    def _swap_files(self, staging_dir: Folder, superseded: Sequence[str]) -> None:
        self._commit(staging_dir, _SUPERSEDED_FILES_MANIFEST, list(superseded))

    def _commit(
        self, staging_dir: Folder, metadata_file: str, content: dict | list
    ) -> None:
        (staging_dir / metadata_file).write_text(json.dumps(content))
        _made_in_this_run.update(list_paths(staging_dir))
        _move(staging_dir, self._pending)
        self.finish_write()

    def _discard(self, target: Folder) -> None:
        if not target.exists():
            return
        paths = list_paths(target)
        if paths <= _made_in_this_run:
            target.remove()
            _made_in_this_run.difference_update(paths)
        else:
            name = target.path.rpartition("/")[2]
            _move(
                target,
                self._parent / RETIRED / self._name / f"{uuid4().hex[:8]}.{name}",
            )
