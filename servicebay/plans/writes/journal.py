"""Journal of validated requests, used to make write jobs idempotent."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, lit

from servicebay.operators.changes import assign, latest_per_key
from servicebay.operators.joins import (
    broadcast_if_small,
    is_small,
    look_up_salted,
    with_membership,
)
from servicebay.operators.search import filter_by_values
from servicebay.sources.key_filters import read_pruned_by_keys
from servicebay.sources.schema import TABLES
from servicebay.sources.store import Append, Replace, Store, Transform, Write
from servicebay.sources.tables import Tables

ACCEPTED = "accepted"
QUARANTINE = "quarantine"


@dataclass(frozen=True)
class RequestJournal:
    """Tracks processed requests in `accepted/<name>` and `quarantine/<name>`.

    Neither table ever stores passwords. Both are written in the same commit as the data changes,
    so applying and recording a request is atomic.
    """

    store: Store
    name: str

    @property
    def exists(self) -> bool:
        return f"{ACCEPTED}/{self.name}" in self.store

    @property
    def accepted(self) -> DataFrame:
        return self.store.read(f"{ACCEPTED}/{self.name}")

    @property
    def outcomes(self) -> DataFrame:
        """All recorded requests, each with its `outcome`."""
        quarantined = self.store.read(f"{QUARANTINE}/{self.name}")
        return with_outcome(
            self.accepted.unionByName(quarantined, allowMissingColumns=True)
        )

    def unseen(self, requests: DataFrame) -> DataFrame | None:
        """Return the requests not yet in the journal, or None if a rerun finds no new ones."""
        if not self.exists:
            return requests
        request_ids = requests.select("request_id")
        accepted_ids, quarantined_ids = (
            read_pruned_by_keys(
                self.store, f"{prefix}/{self.name}", request_ids
            ).select("request_id")
            for prefix in (ACCEPTED, QUARANTINE)
        )
        processed_ids = accepted_ids.union(quarantined_ids)
        new_requests = with_membership(
            requests, processed_ids, "_seen", usually=False
        ).where(~col("_seen"))
        return None if new_requests.isEmpty() else new_requests.drop("_seen")

    def newest(self, validated: DataFrame) -> DataFrame:
        """Return the latest valid request per `id`, unless a later one was already applied."""
        latest = latest_per_key(filter_valid_rows(validated), ["id"], "request_id")
        if not self.exists:
            return latest
        applied = self.accepted.groupBy("id").agg(F.max("request_id").alias("_applied"))
        is_newer = isnull("_applied") | (col("request_id") > col("_applied"))
        return latest.join(applied, "id", "left").where(is_newer).drop("_applied")

    def record(self, validated: DataFrame) -> list[Write]:
        validated = validated.drop("password", "unreadable")
        return [
            Append(f"{ACCEPTED}/{self.name}", filter_valid_rows(validated)),
            Append(f"{QUARANTINE}/{self.name}", validated.where(isnotnull("rule"))),
        ]


class Change(NamedTuple):
    """A job's report and its pending writes. Callers may add other writes to the same commit."""

    report: DataFrame
    writes: Sequence[Write] = ()

    def commit(self, store: Store) -> DataFrame:
        store.commit(*self.writes)
        return self.report


def read_validated_requests(db: Tables, name: str) -> DataFrame | None:
    """Return the requests in journal `name`, or None unless the source is a store that has it."""
    if (accepted := db.get(f"{ACCEPTED}/{name}")) is None:
        return None
    return accepted.unionByName(db[f"{QUARANTINE}/{name}"], allowMissingColumns=True)


def filter_valid_rows(validated: DataFrame) -> DataFrame:
    """Return the rows that passed validation."""
    return validated.where(isnull("rule")).drop("rule", "message")


def with_outcome(validated: DataFrame) -> DataFrame:
    """Add an `outcome` column holding 'accepted' or the name of the violated rule."""
    return validated.withColumn("outcome", coalesce("rule", lit(ACCEPTED)))


def quarantine(store: Store, name: str, validated: DataFrame) -> Append:
    """Build a write that quarantines rejected rows that have no request id to deduplicate on."""
    rejected = validated.where(isnotnull("rule")).drop("password")
    table = f"{QUARANTINE}/{name}"
    return Append(
        table, rejected.subtract(store.read(table)) if table in store else rejected
    )


def rewrite(table: str, rows: DataFrame, *, is_checked: bool = False) -> Replace:
    """Build a write that overwrites a declared table with `rows`."""
    return Replace(
        table, rows.select(TABLES[table].columns), TABLES[table].key, is_checked
    )


def extend(db: Tables, store: Store, table: str, rows: DataFrame) -> list[Write]:
    """Build writes that append rows with new keys to a declared table, copying it in if missing."""
    copy_writes = [] if table in store else [rewrite(table, db[table])]
    return [
        *copy_writes,
        Append(table, rows.select(TABLES[table].columns), is_checked=True),
    ]


def build_patch(
    db: Tables, store: Store, table: str, row_filter: Transform, transform: Transform
) -> Write:
    """Build a `Store.patch` for a declared table, or a transformed copy if it is not stored yet."""
    if table not in store:
        return rewrite(table, transform(db[table]))
    return store.patch(table, row_filter, transform)


def build_keyed_update(
    db: Tables, store: Store, table: str, changes: DataFrame
) -> Write:
    """Build a write that applies `changes` with `assign`, matching on a declared table's key."""
    key_columns = list(TABLES[table].key)
    row_filter = make_key_filter(changes.select(key_columns))
    return build_patch(
        db, store, table, row_filter, lambda rows: assign(rows, changes, key_columns)
    )


def make_key_filter(keys: DataFrame) -> Transform:
    """Return a transform that keeps rows matching `keys`.

    `keys` must be distinct and use the same column names as the rows being filtered.
    """

    def filter_by_keys(rows: DataFrame) -> DataFrame:
        if len(keys.columns) == 1 and not is_small(rows):
            return filter_by_values(rows, keys)
        return look_up_salted(rows, broadcast_if_small(keys), keys.columns, "left_semi")

    return filter_by_keys


def lacking(keys: DataFrame) -> Transform:
    """Return a transform that drops rows matching `keys`, the complement of `make_key_filter`."""
    return lambda rows: look_up_salted(
        rows, broadcast_if_small(keys), keys.columns, "left_anti"
    )
