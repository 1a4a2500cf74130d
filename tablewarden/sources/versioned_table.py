"""A partitioned Parquet table with atomic commits across any number of partitions."""

from collections.abc import Iterable, Sequence
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tablewarden.functions.columns import named
from tablewarden.sources.files import Folder, ManagedFolders, escape_glob
from tablewarden.sources.journal import Journal
from tablewarden.sources.schemas import as_struct

# Top-level partition column that identifies which write produced a file.
WRITE_COLUMN = "_write"
_DATA_DIR = "_data"


class Version(NamedTuple):
    """A table snapshot: its data directories (``parts``, oldest first) and writer-supplied metadata (``notes``)."""

    number: int
    parts: list[str]
    notes: dict[str, Any]


def partition_value(part: str, column: str) -> str:
    """Return a partition column's raw value from a part's directory path."""
    return dict(segment.split("=", 1) for segment in part.split("/"))[column]


class VersionedTable:
    """A table consisting of exactly the directories listed in its latest manifest.

    Data is first written to new hidden directories. A small manifest then adds and removes directories atomically.
    Nothing is renamed, so this also works on object stores. Only one writer can commit from a given base version.
    Filters on ``partition_by`` columns prune partitions. As usual in Spark, empty partition values read back as null.
    """

    MANIFESTS = "_manifests"

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        partition_by: Sequence[str] = (),
    ):
        self.folder = Folder(spark, path)
        self.schema = as_struct(schema).toNullable()
        self.partition_by = list(partition_by)
        self._manifests, self._own = Journal(
            self.folder, self.MANIFESTS
        ), ManagedFolders(self.folder)
        self._layout = {
            "schema": self.schema.jsonValue(),
            "partition_by": self.partition_by,
        }

    @classmethod
    def find(cls, spark: SparkSession, path: str) -> "VersionedTable | None":
        """Load the table at ``path`` using its manifest's schema and partitioning, or return None if there is none."""
        manifests = Journal(Folder(spark, path), cls.MANIFESTS)
        manifest = manifests.read(manifests.last_number())
        if "schema" not in manifest:
            return None
        return cls(
            spark,
            path,
            StructType.fromJson(manifest["schema"]),
            manifest["partition_by"],
        )

    def version(self, number: int | None = None) -> Version:
        """Return the given version (default: latest). Version 0 is the empty table before the first commit."""
        number = self._manifests.last_number() if number is None else number
        manifest = self._manifests.read(number) or {
            **self._layout,
            "parts": [],
            "notes": {},
        }
        stored_schema = StructType.fromJson(manifest["schema"]).simpleString()
        if (stored_schema, manifest["partition_by"]) != (
            self.schema.simpleString(),
            self.partition_by,
        ):
            raise ValueError(
                f"{self.folder.path} is stored as {stored_schema}, partitioned by {manifest['partition_by']}"
            )
        return Version(number, manifest["parts"], manifest["notes"])

    def read(
        self, parts: Iterable[str] | None = None, with_write: bool = False
    ) -> DataFrame:
        """Read ``parts`` (default: the latest version). The result is unaffected by later commits."""
        parts, base_path = (
            self.version().parts if parts is None else parts
        ), self.folder / _DATA_DIR
        paths = [escape_glob(f"{base_path}/{part}") for part in parts]
        reader = self.folder.spark.read.schema(
            self.schema[:].add(WRITE_COLUMN, "string")
        )
        df = (reader.option("basePath", base_path) if paths else reader).parquet(*paths)
        return df.select(*map(named, self.schema.names + [WRITE_COLUMN] * with_write))

    def write(self, df: DataFrame) -> list[str]:
        """Write ``df`` without exposing it to readers, and return the parts to commit, one per partition."""
        write_dir = self._own.new(f"{_DATA_DIR}/{WRITE_COLUMN}=")
        try:
            df.to(self.schema).write.partitionBy(*self.partition_by).parquet(
                self.folder / write_dir
            )
        except Exception:
            self._own.remove(write_dir)
            raise
        part_paths = self.folder.matching(write_dir + "/*=*" * len(self.partition_by))
        return [part.removeprefix(f"{_DATA_DIR}/") for part in part_paths]

    def commit(
        self, base_version: Version, parts: Iterable[str], **notes: Any
    ) -> Version:
        """Set the table to ``parts`` and update its notes. Raises ``WriteConflictError`` on a stale base version."""
        content = {"parts": list(parts), "notes": base_version.notes | notes}
        return Version(
            self._manifests.append(base_version.number, self._layout | content),
            **content,
        )

    def unused_folders(self) -> list[str]:
        """Return the directories of superseded data and uncommitted writes, relative to the table root."""
        part_paths = self.folder.matching(
            f"{_DATA_DIR}/{WRITE_COLUMN}=*" + "/*=*" * len(self.partition_by)
        )
        return sorted(
            set(part_paths) - {f"{_DATA_DIR}/{part}" for part in self.version().parts}
        )

    def part_bytes(self, part: str) -> int:
        return self.folder.total_bytes(f"{_DATA_DIR}/{part}")

    def release(self, parts: Iterable[str]) -> None:
        """Delete parts that readers no longer need, skipping any not written by this instance."""
        owned_paths = [
            path for part in parts if (path := f"{_DATA_DIR}/{part}") in self._own
        ]
        for path in owned_paths:
            self._own.remove(path)
        for write_dir in {"/".join(path.split("/")[:2]) for path in owned_paths}:
            if write_dir in self._own and not self.folder.has_match(f"{write_dir}/*=*"):
                self._own.remove(write_dir)
