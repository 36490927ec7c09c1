"""The warehouse: a catalog of all tables under one storage location."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tidebook.folders import HadoopFolder
from tidebook.session import new_scratch_path, run_concurrently
from tidebook.warehouse.key_index import find_stale_index_folders
from tidebook.warehouse.schema import STAR_SCHEMA, TABLES, TableSpec
from tidebook.warehouse.table import Table


class Warehouse:
    """Entry point to the warehouse tables. Instantiate with `create`, `open` or `scratch`."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location.rstrip("/")
        self._tables: dict[str, Table] = {}

    @classmethod
    def create(
        cls, spark: SparkSession, location: str, reset: bool = False
    ) -> Warehouse:
        """Initialize and return the warehouse at `location`."""
        warehouse = cls(spark, location)
        warehouse.initialize(reset)
        return warehouse

    @classmethod
    def open(cls, spark: SparkSession, location: str) -> Warehouse:
        """Open an existing warehouse. Raises if none exists at `location` or a table definition does not match."""
        warehouse = cls(spark, location)
        if max(warehouse.table(spec).version().number for spec in STAR_SCHEMA) == 0:
            raise FileNotFoundError(f"There is no warehouse at {location}.")
        return warehouse

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse on the session's shared storage."""
        return cls.create(spark, new_scratch_path(spark, "warehouse"))

    def initialize(self, reset: bool = False) -> None:
        """Create any missing star-schema tables. `reset` recreates all nine as empty tables."""
        tables = [self.table(spec) for spec in STAR_SCHEMA]
        run_concurrently(
            self.spark, *(partial(table.create, reset) for table in tables)
        )

    def table_names(self) -> list[str]:
        """List the standard tables and any job-specific ones, such as those created by a stream."""
        version_dirs = HadoopFolder(self.spark, self.location).find("*/_versions")
        return sorted({*TABLES, *(path.partition("/")[0] for path in version_dirs)})

    def table(self, table: TableSpec | str) -> Table:
        """Look up a table by spec or name. Raises `ValueError` for an unknown name."""
        spec = TABLES.get(table) if isinstance(table, str) else table
        name = spec.name if spec else table
        if name in self._tables:
            return self._tables[name]
        if spec:
            return self._tables.setdefault(name, Table(self.spark, self.location, spec))
        if name not in (known_names := self.table_names()):
            raise ValueError(
                f"Unknown table {name!r}. Known: {', '.join(known_names)}."
            )
        return self._tables.setdefault(
            name, Table.open(self.spark, self.location, name)
        )

    def read(self, table: TableSpec | str) -> DataFrame:
        """Read the current version of a table with its declared schema."""
        return self.table(table).read()

    def retired_folders(self) -> list[str]:
        """List the folders that no table references. They are safe to delete while no job is running."""
        tables = map(self.table, self.table_names())
        return [
            path
            for table in tables
            for path in (*table.retired_folders(), *find_stale_index_folders(table))
        ]

    def tidy(self, max_batches: int) -> None:
        """Limit file buildup in the tables in use: delete this run's unreferenced files, then compact."""
        for table in list(self._tables.values()):
            table.remove_own_retired()
            table.compact(max_batches)
