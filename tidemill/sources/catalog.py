"""Spark catalog tables defined by a ``TableSpec``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tidemill.functions.text import quote_name
from tidemill.operators.columns import project
from tidemill.operators.constraints import Field, TableSpec
from tidemill.sources.storage import Storage


class CatalogTable:
    """A table in a catalog namespace. Columns are stored under their declared names and mapped to the names jobs use."""

    def __init__(self, spark: SparkSession, namespace: str, spec: TableSpec) -> None:
        self.spark = spark
        self.spec = spec
        self.name = f"{quote_name(namespace)}.{quote_name(spec.name)}"

    def exists(self) -> bool:
        """Return whether the table exists in the catalog."""
        return self.spark.catalog.tableExists(self.name)

    def create(self) -> None:
        """Create the table, failing if it already exists.

        Parquet tables don't support keys or identity columns, so these are recorded as table properties and
        enforced at load time.
        """
        spec = self.spec
        properties = {"identity": str(spec.identity).lower()}
        if spec.primary_key:
            properties["primary_key"] = spec.declared_name(spec.primary_key)
        if spec.parent:
            properties["foreign_key"] = (
                f"{spec.declared_name(spec.parent.primary_key)} -> {spec.parent.name}"
            )
        columns_ddl = ", ".join(map(_format_column_ddl, spec.fields))
        properties_ddl = ", ".join(
            f"{key!r} = {value!r}" for key, value in properties.items()
        )
        self.spark.sql(
            f"CREATE TABLE {self.name} ({columns_ddl}) USING parquet TBLPROPERTIES ({properties_ddl})"
        )

    def properties(self) -> dict[str, str]:
        """Return the table properties from the catalog."""
        return dict(self.spark.sql(f"SHOW TBLPROPERTIES {self.name}").collect())

    def read(self) -> DataFrame:
        """Return the stored rows."""
        return self.spark.table(self.name).toDF(*self.spec.columns)

    def append(self, df: DataFrame) -> None:
        """Append rows that have already been validated against the table's constraints."""
        project(df, self.spec.columns).write.insertInto(self.name)


def create_tables(
    spark: SparkSession, namespace: str, location: str, specs: Sequence[TableSpec]
) -> dict[TableSpec, CatalogTable]:
    """Create tables, and their namespace at ``location`` if needed. If any table already exists, none are created."""
    spark.sql(
        f"CREATE NAMESPACE IF NOT EXISTS {quote_name(namespace)} LOCATION {Storage(spark).absolute(location)!r}"
    )
    tables = {spec: CatalogTable(spark, namespace, spec) for spec in specs}
    if existing := [spec.name for spec, table in tables.items() if table.exists()]:
        raise FileExistsError(f"{namespace} already has {', '.join(existing)}")
    for table in tables.values():
        table.create()
    return tables


def _format_column_ddl(field: Field) -> str:
    data_type = f"varchar({field.length})" if field.length else field.data_type
    return f"{quote_name(field.declared_name)} {data_type}{' NOT NULL' if field.required else ''}"
