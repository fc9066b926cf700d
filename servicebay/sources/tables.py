"""Access by name to the declared tables that every job takes as input."""

import hashlib
import os
import uuid
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass, replace
from functools import cache, partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from servicebay.operators.buckets import Bucketed
from servicebay.operators.joins import distinct_for_join
from servicebay.sources.catalog import NamedTable, table_name
from servicebay.sources.database import Database
from servicebay.sources.files import Folder
from servicebay.sources.schema import OPTIONAL_TABLES, TABLES, Table
from servicebay.sources.store import MANIFESTS, Location, Store, Transform, open_store

# A source with this prefix refers to a catalog database.
CATALOG_PREFIX = "catalog:"


@dataclass(frozen=True)
class Origin:
    """An opened table and its metadata. `version` is only called when a job needs a fingerprint."""

    rows: DataFrame
    version: Callable[[], object]
    is_checked: bool = False
    bucketed: Bucketed | None = None

    @classmethod
    def of(cls, rows: DataFrame) -> "Origin":
        """Wrap a caller's DataFrame with a unique version, since its provenance is unknown."""
        token = uuid.uuid4().hex
        return cls(rows, lambda: token)


class Tables:
    """DataFrames by table name. Each table is opened on first access and then reused.

    Missing `OPTIONAL_TABLES` are returned as empty DataFrames.
    """

    def __init__(self, spark: SparkSession, open_table: Callable[[str], Origin]):
        self.spark = spark
        self._origin = cache(open_table)

    @classmethod
    def of(cls, spark: SparkSession, **dataframes: DataFrame) -> "Tables":
        """Wrap DataFrames that the caller built or read from a catalog or another format."""
        return cls(spark, partial(_create_empty_origin, spark)).replacing(**dataframes)

    @classmethod
    def in_folder(cls, spark: SparkSession, folder: Folder) -> "Tables":
        """Open the `<name>.parquet` tables in a landing folder using their declared schemas."""

        def open_table(name: str) -> Origin:
            filename = f"{name}.parquet"
            if name in OPTIONAL_TABLES and not folder.has(filename):
                return _create_empty_origin(spark, name)
            df = spark.read.schema(TABLES[name].schema).parquet(folder / filename)
            return Origin(df, lambda: (folder.path, folder.signature(filename)))

        return cls(spark, open_table)

    @classmethod
    def in_store(cls, store: Store, fallback: "Tables | None" = None) -> "Tables":
        """Open a store's tables, reading any it doesn't contain yet from `fallback`."""
        fallback = fallback or cls.of(store.spark)

        def open_table(name: str) -> Origin:
            if name not in store:
                return fallback._origin(name)
            paths = store.paths(name)
            return Origin(store.read(name), lambda: paths, store.is_checked(name))

        return cls(store.spark, open_table)

    @classmethod
    def in_catalog(cls, spark: SparkSession, database: str) -> "Tables":
        """Open a catalog database's tables. Those written by a `Database` keep their bucketing."""

        def open_table(name: str) -> Origin:
            if not spark.catalog.tableExists(table_name(database, name)):
                return _create_empty_origin(spark, name)
            table = NamedTable(spark, database, name)
            return Origin(
                table.rows, lambda: table.version, table.is_checked, table.bucketed
            )

        return cls(spark, open_table)

    def __getitem__(self, name: str) -> DataFrame:
        return self._origin(name).rows

    def get(self, name: str) -> DataFrame | None:
        """Return the table, or None if the store doesn't contain it."""
        try:
            return self[name]
        except KeyError:
            return None

    def bucketed(self, name: str) -> Bucketed | None:
        """Return the bucketed table, or None if it isn't bucketed."""
        return self._origin(name).bucketed

    def without_repeats(self, name: str, join_key: str | None = None) -> DataFrame:
        """Return the table's distinct rows. Loaded tables have no duplicates and skip the shuffle.

        Pass the next join's `join_key` so that deduplication and the join share one shuffle.
        """
        origin = self._origin(name)
        if origin.is_checked:
            return origin.rows
        if join_key is None or origin.bucketed:
            return origin.rows.distinct()
        return distinct_for_join(origin.rows, join_key)

    def replacing(self, **dataframes: DataFrame) -> "Tables":
        """Return a copy with the named tables replaced by the given DataFrames."""
        return self._with({name: Origin.of(df) for name, df in dataframes.items()})

    def narrowed(self, name: str, row_filter: Transform) -> "Tables":
        """Return a copy with `row_filter` (a filter or semi join) applied to one table.

        Unlike `replacing`, this preserves the table's bucketing and uniqueness guarantee.
        """
        origin = self._origin(name)
        bucketed = origin.bucketed and origin.bucketed.narrowed(row_filter)
        filtered = Origin.of(bucketed.rows if bucketed else row_filter(origin.rows))
        return self._with(
            {name: replace(filtered, is_checked=origin.is_checked, bucketed=bucketed)}
        )

    def where(self, name: str, condition: Column) -> "Tables":
        """Filter one table by a condition on its own columns (see `narrowed`)."""
        return self.narrowed(name, lambda rows: rows.where(condition))

    def fingerprint(self, names: Iterable[str], *parameters: object) -> str:
        """Return a hash that changes when any of the named tables or parameters changes."""
        versions = [(name, self._origin(name).version()) for name in names]
        return hashlib.sha256(repr((versions, parameters)).encode()).hexdigest()

    def site_ids(self, *kinds: str, alias: str) -> DataFrame:
        """Return the IDs of sites of the given kinds, as a single column named `alias`."""
        return (
            self["sites"].where(col("kind").isin(*kinds)).select(col("id").alias(alias))
        )

    def _with(self, overrides: Mapping[str, Origin]) -> "Tables":
        return Tables(
            self.spark, lambda name: overrides.get(name) or self._origin(name)
        )


Source = Tables | Store | str | os.PathLike


def open_tables(spark: SparkSession, source: Source) -> Tables:
    """Resolve a job's source: a folder of Parquet tables, a store, `catalog:<name>` or `Tables`."""
    if isinstance(source, Tables):
        return source
    if isinstance(source, Database):
        return Tables.in_catalog(spark, source.name)
    if isinstance(source, str) and source.startswith(CATALOG_PREFIX):
        return Tables.in_catalog(spark, source.removeprefix(CATALOG_PREFIX))
    if isinstance(source, Store):
        return Tables.in_store(source)
    folder = Folder(spark, os.fspath(source))
    landing_tables = Tables.in_folder(spark, folder)
    return (
        Tables.in_store(Store(spark, source), landing_tables)
        if folder.has(MANIFESTS)
        else landing_tables
    )


def open_for_writing(
    spark: SparkSession, source: Source, store: Location
) -> tuple[Tables, Store]:
    """Return a write job's input tables and target store.

    Each table is read from the store if it exists there, and from the source otherwise.
    """
    store = open_store(spark, store)
    return Tables.in_store(store, open_tables(spark, source)), store


def empty_table(spark: SparkSession, table: Table) -> DataFrame:
    null_columns = [
        lit(None).cast(column.dataType).alias(column.name) for column in table.schema
    ]
    return spark.range(0).select(null_columns).limit(0)


def _create_empty_origin(spark: SparkSession, name: str) -> Origin:
    if name not in OPTIONAL_TABLES:
        raise KeyError(f"the source has no table {name!r}")
    return Origin(empty_table(spark, TABLES[name]), lambda: None)
