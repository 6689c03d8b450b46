"""Numbered releases of the warehouse.

A release holds the raw tables and the marts built from them. It is built and
tested in a folder of its own and published only if every model was built, so
readers never see marts of one day beside raw tables of another.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelson.operators.staging import STAGING_VIEWS
from keelson.plans.warehouse import MEASURES, warehouse_build
from keelson.sources.loads import RAW_SCHEMAS
from keelson.sources.versions import VersionedTables

#: The tables of a release, each with the layer that holds it.
LAYERS = {**dict.fromkeys(RAW_SCHEMAS, "raw"), **dict.fromkeys(MEASURES, "marts")}
REPORT_SCHEMA = "table_name STRING, visible_release INT, n_rows BIGINT, control_total DECIMAL(22,2)"


class WarehouseReleases(VersionedTables):
    """The releases below ``folder``; ``read("marts/dim_users")`` reads from the latest."""

    def attempt(self, release: int, raw: Mapping[str, DataFrame]) -> bool:
        """Build ``release`` from ``raw`` and publish it if all its models pass.

        A release that was stopped halfway is built anew, a published one stays
        as it is.
        """
        if release in self.published():
            return True
        report = warehouse_build(self.spark, raw, self.path(release), unseen=True)
        if not report.where("status <> 'built'").isEmpty():
            return False
        self.publish(release)
        return True

    def describe(self) -> DataFrame:
        """What readers see now: one row per table with its row count and, for marts, the sum of the main measure."""
        release = self.latest()
        rows = []
        for table, layer in LAYERS.items():
            n_rows, total = 0, None
            if release:
                measure = F.coalesce(F.sum(MEASURES[table]), F.lit(0)) if table in MEASURES else F.lit(None)
                n_rows, total = self.read(f"{layer}/{table}", release).agg(F.count(F.lit(1)), measure.cast("decimal(22,2)")).first()
            rows.append((table, release, n_rows, total))
        return self.spark.createDataFrame(rows, REPORT_SCHEMA)

    def register(self, prefix: str = "") -> None:
        """Offer the latest release in the catalogue under the schemas ``raw``, ``staging`` and ``marts``.

        ``prefix`` goes before the schema names. All are views, so a table name
        keeps working when a later release is registered.
        """
        release = self.latest()
        for schema in ("raw", "staging", "marts"):
            self.spark.sql(f"CREATE SCHEMA IF NOT EXISTS {prefix}{schema} LOCATION '{self.folder.rstrip('/')}/catalogue/{schema}'")
        for table, layer in LAYERS.items():
            self.spark.sql(f"CREATE OR REPLACE VIEW {prefix}{layer}.{table} AS SELECT * FROM parquet.`{self.path(release)}/{layer}/{table}`")
        for name, select in STAGING_VIEWS.items():
            self.spark.sql(f"CREATE OR REPLACE VIEW {prefix}staging.{name} AS {select.format(raw=f'{prefix}raw')}")
