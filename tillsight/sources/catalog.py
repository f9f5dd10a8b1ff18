"""Source for tables registered in a Spark catalog, in any storage format."""

from pyspark.sql import DataFrame, SparkSession

from tillsight.sources.base import Source
from tillsight.sources.layout import Layout, StoredAs


class CatalogSource(Source):
    """Reads tables from a single catalog ``namespace``.

    If order headers and line items are bucketed identically by ``order_id``, aggregating the line items and joining
    them to their headers needs no shuffle. Otherwise, this is the largest shuffle in most jobs.
    """

    def __init__(
        self, spark: SparkSession, namespace: str, layout: Layout | None = None
    ) -> None:
        super().__init__(spark)
        self.namespace = namespace
        self.layout = layout or Layout()

    def read(self, table: str) -> DataFrame:
        return self.layout.assemble(
            table, lambda mapping: self.spark.table(self._full_name(mapping))
        )

    def has(self, table: str) -> bool:
        return any(
            self.spark.catalog.tableExists(self._full_name(mapping))
            for mapping in self.layout[table]
        )

    def _full_name(self, mapping: StoredAs) -> str:
        return f"{self.namespace}.`{mapping.name}`"
