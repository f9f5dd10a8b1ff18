"""Abstract interfaces for the sources that jobs read from and the targets they publish to."""

from abc import ABC, abstractmethod
from collections.abc import Mapping
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillsight.operators.cleaning import ORDER_COLUMNS, OrderBook
from tillsight.operators.skew import HotKeys, skew_join
from tillsight.session import run_concurrently
from tillsight.sources.schemas import check_id_types

ORDER_BOOK_TABLES = (
    "customer_details",
    "employee_details",
    "order_headers",
    "order_details",
)


class Source(ABC):
    """A set of tables with the schemas declared in :mod:`tillsight.sources.schemas`."""

    def __init__(self, spark: SparkSession) -> None:
        self.spark = spark

    @abstractmethod
    def read(self, table: str) -> DataFrame:
        """Read all rows of ``table``. Raises ``SchemaError`` if a column is missing or has the wrong type."""

    @abstractmethod
    def has(self, table: str) -> bool:
        """Return whether ``table`` exists in this source."""

    def stream(self, table: str) -> DataFrame:
        """Read ``table`` as a stream of its existing and future rows."""
        raise NotImplementedError(
            f"{table} cannot be streamed: only tables that arrive as Parquet files can"
        )

    def absent_columns(self, table: str) -> set[str]:
        """Return the declared columns of ``table`` that this source lacks and therefore reads as null."""
        return set()

    def pin(self, table: str) -> DataFrame:
        """Read ``table`` for repeated scans. The result is cheap to rescan and returns the same rows each time."""
        return self.read(table)

    def read_all(self, *tables: str) -> list[DataFrame]:
        """:meth:`pin` several tables concurrently. Raises ``SchemaError`` if their ID column types do not match."""
        dfs = run_concurrently(
            self.spark, *(partial(self.pin, table) for table in tables)
        )
        check_id_types(dict(zip(tables, dfs, strict=True)))
        return dfs

    def order_book(self) -> OrderBook:
        """Read the four base tables from which all customer and sales metrics are derived."""
        return OrderBook(*self.read_all(*ORDER_BOOK_TABLES))

    def order_book_and(self, *tables: str) -> tuple[OrderBook, *tuple[DataFrame, ...]]:
        """Return the order book followed by the additional ``tables``, all read concurrently."""
        dfs = self.read_all(*tables, *ORDER_BOOK_TABLES)
        return OrderBook(*dfs[len(tables) :]), *dfs[: len(tables)]

    def header_book(self) -> OrderBook:
        """Return an order book without line items, for jobs that only need order headers."""
        return OrderBook(*self.read_all(*ORDER_BOOK_TABLES[:-1]))

    def customer_orders(self) -> DataFrame:
        """Return the raw order headers of known customers, joined with the customer's ``state``."""
        customers_df, headers_df = self.read_all("customer_details", "order_headers")
        hot_keys = HotKeys(headers_df, "customer_id")
        joined_df = skew_join(
            headers_df.select(*ORDER_COLUMNS),
            customers_df,
            "customer_id",
            left_hot=hot_keys,
        )
        return joined_df.select(*ORDER_COLUMNS, "state")


class Target(Source):
    """A source that a refresh can write to. Every write is atomic per table."""

    @abstractmethod
    def replace(self, table: str, df: DataFrame) -> DataFrame:
        """Overwrite ``table`` with ``df`` and return the rows read back from it."""

    @abstractmethod
    def publish(
        self,
        table: str,
        snapshot_df: DataFrame,
        scope: Mapping[str, str],
        run_time: datetime,
    ) -> None:
        """Deactivate the rows of ``scope`` in the history ``table`` (created if needed) and append ``snapshot_df``."""

    @abstractmethod
    def is_published(
        self, table: str, scope: Mapping[str, str], run_time: datetime
    ) -> bool:
        """Return whether the active snapshot for ``scope`` in ``table`` was published at ``run_time``."""

    @abstractmethod
    def set_status(self, widget: Mapping[str, str], status: str) -> None:
        """Update the status of a widget in ``project_widgets``. Unknown widgets are not inserted."""
