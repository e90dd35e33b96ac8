"""Table specs: column types, length limits, primary keys and foreign keys."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

_SPARK_TYPES = {
    "string": StringType(),
    "int": IntegerType(),
    "bigint": LongType(),
    "double": DoubleType(),
    "boolean": BooleanType(),
    "date": DateType(),
}


@dataclass(frozen=True)
class ColumnSpec:
    """A column's name, type and constraints.

    ``max_length`` is in UTF-16 code units. ``refers_to`` names the parent table of a foreign key,
    which has a column of the same name. ``default`` is used when the input lacks this column.
    """

    name: str
    data_type: str
    max_length: int | None = None
    refers_to: str | None = None
    default: str | int | float | bool | None = None


@dataclass(frozen=True)
class TableSpec:
    """A table's ordered columns and primary key."""

    name: str
    columns: tuple[ColumnSpec, ...]
    key: tuple[str, ...]

    def __post_init__(self) -> None:
        unknown_key_cols = [name for name in self.key if name not in self.column_names]
        if unknown_key_cols or not self.key:
            raise ValueError(
                f"{self.name} needs a key made of its own columns, not {self.key}"
            )

    @property
    def column_names(self) -> list[str]:
        return [column.name for column in self.columns]

    @property
    def value_names(self) -> list[str]:
        """The names of the non-key columns."""
        return [name for name in self.column_names if name not in self.key]

    @property
    def ddl(self) -> str:
        """The columns and their types as a DDL string."""
        return ", ".join(f"{column.name} {column.data_type}" for column in self.columns)

    @property
    def schema(self) -> StructType:
        """The Spark schema, with constraints stored as field metadata that persists in Parquet."""
        return StructType(
            [
                StructField(
                    c.name, _SPARK_TYPES[c.data_type], metadata=self._metadata(c)
                )
                for c in self.columns
            ]
        )

    def without_limits(self) -> TableSpec:
        """Return a copy of this spec without length limits."""
        return replace(
            self, columns=tuple(replace(c, max_length=None) for c in self.columns)
        )

    @classmethod
    def from_schema(cls, name: str, schema: StructType) -> TableSpec:
        """Build a spec from a stored schema's field metadata, ignoring undeclared columns."""
        declared_fields = [f for f in schema if "declared_type" in f.metadata]
        columns = tuple(
            ColumnSpec(
                f.name,
                f.dataType.simpleString(),
                f.metadata.get("max_length"),
                f.metadata.get("refers_to"),
                f.metadata.get("default_value"),
            )
            for f in declared_fields
        )
        key_fields = [f for f in declared_fields if "key_position" in f.metadata]
        key_fields.sort(key=lambda f: f.metadata["key_position"])
        return cls(name, columns, tuple(f.name for f in key_fields))

    def _metadata(self, column: ColumnSpec) -> dict[str, object]:
        metadata = {
            "declared_type": column.data_type,
            "max_length": column.max_length,
            "refers_to": column.refers_to,
            "default_value": column.default,
            "key_position": (
                self.key.index(column.name) + 1 if column.name in self.key else None
            ),
        }
        return {name: value for name, value in metadata.items() if value is not None}


@dataclass(frozen=True)
class StagingMap:
    """A column mapping from a staging table to a target table.

    ``renames`` maps target column names to staging column names where they differ. ``trimmed``
    lists the target columns to strip of leading and trailing spaces.
    """

    source: str
    target: TableSpec
    renames: Mapping[str, str] = field(default_factory=dict)
    trimmed: tuple[str, ...] = ()

    def staged_name(self, column: str) -> str:
        return self.renames.get(column, column)

    def staged_value(self, column: str) -> Column:
        value = F.col(self.staged_name(column))
        return F.trim(value) if column in self.trimmed else value

    def project(self, staging_df: DataFrame, *passthrough_cols: str) -> DataFrame:
        """Select ``passthrough_cols``, then the mapped columns by target name, without casting."""
        mapped_cols = (
            self.staged_value(name).alias(name) for name in self.target.column_names
        )
        return staging_df.select(*passthrough_cols, *mapped_cols)
