"""Map the declared tables onto an existing database or directory that uses different names and types."""

from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructField, StructType

from tillsight.functions.money import MONEY, float_to_money
from tillsight.sources.schemas import SCHEMAS, enforce_schema


@dataclass(frozen=True)
class StoredAs:
    """Schema mapping between a declared table and one physical table.

    ``columns`` maps declared column names to physical ones. ``absent`` lists columns missing from the physical table;
    they are read as null and skipped on write. ``convert`` lists columns to cast on read, such as floating-point
    amounts (NaN becomes null) or dates stored as strings. ``fixed`` holds the values of constant columns that are not
    stored, such as the grain of a yearly rollup table.
    """

    name: str
    columns: Mapping[str, str] = field(default_factory=dict)
    absent: Collection[str] = ()
    convert: Collection[str] = ()
    fixed: Mapping[str, object] = field(default_factory=dict)

    def stored_name(self, column: str) -> str | None:
        return (
            None
            if column in self.absent or column in self.fixed
            else self.columns.get(column, column)
        )

    def stored_schema(self, declared_schema: StructType) -> StructType:
        """Return the physical table's schema, using the declared data types."""
        stored_columns = (
            (self.stored_name(column.name), column.dataType)
            for column in declared_schema
        )
        return StructType(
            [StructField(name, data_type) for name, data_type in stored_columns if name]
        )

    def conform_columns(self, df: DataFrame, schema: StructType) -> DataFrame:
        """Map the physical columns of ``df`` to the names in ``schema`` and enforce its types."""
        if self.columns or self.absent or self.convert or self.fixed:
            available_names = {None, *df.columns}
            readable_fields = (
                column
                for column in schema
                if self.stored_name(column.name) in available_names
            )
            df = df.select(
                *(self._read(column, dict(df.dtypes)) for column in readable_fields)
            )
        return enforce_schema(df, schema, self.name)

    def _read(
        self, declared_field: StructField, stored_types: Mapping[str, str]
    ) -> Column:
        stored_name = self.stored_name(declared_field.name)
        value = (
            lit(self.fixed.get(declared_field.name))
            if stored_name is None
            else col(f"`{stored_name}`")
        )
        needs_cast = stored_name is None or declared_field.name in self.convert
        if (
            needs_cast
            and declared_field.dataType == MONEY
            and stored_types.get(stored_name) == "double"
        ):
            return float_to_money(value).alias(declared_field.name)
        return (value.cast(declared_field.dataType) if needs_cast else value).alias(
            declared_field.name
        )


@dataclass(frozen=True)
class Layout:
    """Maps each declared table to its physical tables. Unlisted tables use their declared name and schema."""

    tables: Mapping[str, Sequence[StoredAs]] = field(default_factory=dict)

    @classmethod
    def from_dict(cls, tables: Mapping[str, Sequence[Mapping]]) -> "Layout":
        return cls(
            {
                table: [StoredAs(**config) for config in configs]
                for table, configs in tables.items()
            }
        )

    def __getitem__(self, table: str) -> Sequence[StoredAs]:
        return self.tables.get(table, [StoredAs(table)])

    def assemble(
        self, table: str, load_fn: Callable[[StoredAs], DataFrame]
    ) -> DataFrame:
        """Load each physical table of ``table`` with ``load_fn``, conform it to the declared schema and union them."""
        dfs = (
            mapping.conform_columns(load_fn(mapping), SCHEMAS[table])
            for mapping in self[table]
        )
        return reduce(DataFrame.unionByName, dfs)
