"""Groups of tables that are replaced together.

Each version of the group is written to a folder of its own, where nobody looks
for it yet. An empty marker file then publishes the whole version. It appears
in one step, so readers see all tables of one version or all of the one before,
and a writer that stops halfway changes nothing for them. Earlier versions stay
readable.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from keelson.session import child_names, create_marker


@dataclass(frozen=True)
class VersionedTables:
    """Numbered versions of some Parquet tables below ``folder``. Version 0 stands for none."""

    spark: SparkSession
    folder: str

    def path(self, version: int) -> str:
        """Where the tables of ``version`` are, or are to be written."""
        return f"{self.folder.rstrip('/')}/versions/{version}"

    def published(self) -> list[int]:
        """All published versions, oldest first."""
        return sorted(int(name) for name in child_names(self.spark, f"{self.folder.rstrip('/')}/published") if name.isdigit())

    def latest(self) -> int:
        return max(self.published(), default=0)

    def publish(self, version: int) -> None:
        """Show ``version`` to readers."""
        create_marker(self.spark, f"{self.folder.rstrip('/')}/published/{version}")

    def read(self, table: str, version: int | None = None) -> DataFrame:
        """A table of the latest version, or of an earlier one. It keeps reading that version when a newer one appears."""
        version = self.latest() if version is None else version
        if version not in self.published():
            raise FileNotFoundError(f"{self.folder} has no published version {version}")
        return self.spark.read.parquet(f"{self.path(version)}/{table}")
