"""Join tables that are bucketed by the join key without shuffling either side.

Each bucket is read by a single task, so a key with several buckets' worth of rows would cause a
straggler. These hot keys are recorded at write time. Their rows are read separately, with one task
per file, and broadcast-joined to the few matching rows on the other side.
"""

import json
from collections import Counter
from collections.abc import Callable, Iterable, Sequence
from dataclasses import asdict, dataclass, replace
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, isnotnull, isnull, pmod, xxhash64

from servicebay.operators.joins import MAX_HOT_KEYS, hot_hashes


@dataclass(frozen=True)
class Bucketed:
    """A catalog `table` that is bucketed by `key`, and its `hot` keys, which may include null.

    `hot_buckets` holds the buckets that contain those keys, read as plain files.
    """

    table: DataFrame
    key: str
    hot: Sequence[str | None] = ()
    hot_buckets: DataFrame | None = None

    @cached_property
    def rows(self) -> DataFrame:
        """All rows, for general use. Bucketing is hidden from the planner if any key is hot."""
        if not self.hot:
            return self.table
        return self.table.where(self._is_ordinary).union(self._hot_rows)

    def narrowed(self, filter_fn: Callable[[DataFrame], DataFrame]) -> "Bucketed":
        """Apply `filter_fn`, preserving bucketing. It must evaluate each row independently."""
        hot_buckets = filter_fn(self.hot_buckets) if self.hot else None
        return replace(self, table=filter_fn(self.table), hot_buckets=hot_buckets)

    def look_up(self, lookup_df: DataFrame, how: str = "inner") -> DataFrame:
        """Join to `lookup_df` (one row per key), which isn't shuffled if its bucketing matches."""
        if not self.hot:
            return self.table.join(lookup_df, self.key, how)
        non_hot_joined = self.table.where(self._is_ordinary).join(
            lookup_df, self.key, how
        )
        hot_lookup = broadcast(lookup_df.where(self._is_hot))
        return non_hot_joined.union(self._hot_rows.join(hot_lookup, self.key, how))

    @property
    def _hot_rows(self) -> DataFrame:
        return self.hot_buckets.where(self._is_hot)

    @property
    def _is_listed(self) -> Column:
        return col(self.key).isin([value for value in self.hot if value is not None])

    @property
    def _is_hot(self) -> Column:
        return self._is_listed | (isnull(self.key) & (None in self.hot))

    @property
    def _is_ordinary(self) -> Column:
        """Match non-hot keys, in a form that lets predicate pushdown skip hot keys' row groups."""
        is_unlisted = isnotnull(self.key) & ~self._is_listed
        return is_unlisted | (isnull(self.key) & (None not in self.hot))


@dataclass(frozen=True)
class Layout:
    """Bucketing metadata for one directory. `hot` holds (key value, bucket id, row count) tuples."""

    key: str
    buckets: int
    rows: int
    hot: Sequence[tuple[str | None, int, int]]

    @classmethod
    def from_json(cls, text: str) -> "Layout":
        return cls(**json.loads(text))

    def to_json(self) -> str:
        return json.dumps(asdict(self))


def find_hot_bucket_keys(
    df: DataFrame, key: str, n_buckets: int
) -> list[tuple[str | None, int, int]]:
    """Find up to `MAX_HOT_KEYS` keys with more rows than the average bucket, for `Layout.hot`."""
    if not (hashes := hot_hashes(df, [key], n_buckets)):
        return []
    counts = (
        df.where(xxhash64(key).isin(hashes))
        .groupBy(key, _bucket_id(key, n_buckets))
        .count()
    )
    return [tuple(row) for row in counts.where(col("count") > 1).collect()]


def merge_hot_keys(layouts: Sequence[Layout]) -> dict[str | None, int]:
    """Map keys that are hot across the combined layouts, not just a small one, to their buckets.

    A key that a layout doesn't record has fewer rows there than the average bucket, so any key
    omitted from the result has at most two buckets' worth of rows.
    """
    counts = Counter()
    total_rows = sum(layout.rows for layout in layouts)
    for layout in layouts:
        counts.update({(value, bucket): count for value, bucket, count in layout.hot})
    top_keys = counts.most_common(MAX_HOT_KEYS)
    return dict(
        key for key, count in top_keys if count * layouts[0].buckets > total_rows
    )


def read_buckets(
    table: DataFrame, locations: Sequence[str], bucket_ids: Iterable[int]
) -> DataFrame:
    """Read the given buckets as plain Parquet, using the bucket id in Spark's file names."""
    patterns = ",".join(f"*_{bucket_id:05d}.*" for bucket_id in set(bucket_ids))
    reader = table.sparkSession.read.schema(table.schema)
    return reader.parquet(*locations, pathGlobFilter=f"{{{patterns}}}")


def repartition_by_bucket(df: DataFrame, key: str, n_buckets: int) -> DataFrame:
    """Repartition for a bucketed write: each bucket goes to one task, or several if it is large."""
    return (
        df.select("*", _bucket_id(key, n_buckets))
        .hint("rebalance", "_bucket")
        .drop("_bucket")
    )


def _bucket_id(key: str, n_buckets: int) -> Column:
    return pmod(F.hash(key), n_buckets).alias("_bucket")
