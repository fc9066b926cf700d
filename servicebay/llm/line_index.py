"""A sharded, array-backed index of the distinct lines in a corpus, at about 14.4 bytes per line.

A minimal perfect hash (see `perfect_hash`) maps each line in a shard to a slot. The slot stores a
fingerprint to reject unindexed lines, the line's document frequency, and the smallest id among
those documents. Neither the lines nor their full hashes are stored.

The index grows with the corpus, so it is never broadcast. Probes are shuffled to their shards
instead. To handle skew, such as a line in every footer, hot shards are replicated across tasks.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    ceil,
    coalesce,
    count,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)

from servicebay.llm.packed import mix64
from servicebay.llm.perfect_hash import NO_SLOT, PerfectHash
from servicebay.operators.joins import look_up, shuffle_partitions
from servicebay.sources.scratch import materialize

SHARD_LINES = 1 << 18

# Counts saturate at the uint16 maximum.
MAX_COUNT = 0xFFFF

_SHARD_SCHEMA = """shard long, words binary, row_words array<long>, fingerprints binary, counts binary,
    first_ids binary"""


@dataclass(frozen=True)
class LineIndex:
    """A line index with one row per shard. The table can be saved and reused on other documents."""

    shards: DataFrame
    n_shards: int

    @classmethod
    def of(cls, doc_lines: DataFrame, shard_lines: int = SHARD_LINES) -> "LineIndex":
        """Build from one row per document (`key_id`) and distinct line hash (`high`, `low`)."""
        (n_lines,) = doc_lines.agg(approx_count_distinct("high")).first()
        n_shards = max(math.ceil(n_lines / shard_lines), 1)
        lines = doc_lines.groupBy("high", "low").agg(
            count("*").alias("n_documents"), F.min("key_id").alias("first_id")
        )
        by_shard = _repartition_and_group(
            lines.withColumn("shard", _shard_id(n_shards)), "shard"
        )
        return cls(
            materialize(by_shard.applyInArrow(_build_shard, _SHARD_SCHEMA)), n_shards
        )

    def probe(
        self,
        probes: DataFrame,
        min_documents: int = 1,
        task_probes: int = 2 * SHARD_LINES,
    ) -> DataFrame:
        """Return probes whose hash (`high`, `low`) is in at least `min_documents` indexed docs.

        Adds `n_documents` and `first_id`. Each shard call handles up to about `task_probes` probes.
        """
        if not 1 <= min_documents <= MAX_COUNT:
            raise ValueError(f"min_documents must be from 1 to {MAX_COUNT}")
        columns = probes.columns
        output_schema = f"{probes.schema.toDDL()}, n_documents int, first_id long"
        probes = probes.withColumn("shard", _shard_id(self.n_shards))
        n_copies = ceil(count("*") / task_probes).alias("n_copies")
        hot_shards = materialize(
            probes.groupBy("shard").agg(n_copies).where("n_copies > 1")
        )
        probes, shards = (
            look_up(df, hot_shards, "shard", "left") for df in (probes, self.shards)
        )

        n_copies = coalesce("n_copies", lit(1))
        # Salting with the input partition id spreads identical probes and is stable across retries.
        salt = pmod(xxhash64(spark_partition_id(), *columns), n_copies)
        all_salts = explode(sequence(lit(0).cast("long"), n_copies - 1))
        probes = _repartition_and_group(
            probes.select(*columns, "shard", salt.alias("copy")), "shard", "copy"
        )
        shards = _repartition_and_group(
            shards.withColumn("copy", all_salts), "shard", "copy"
        )
        return probes.cogroup(shards).applyInArrow(
            lambda batch, shard: _probe_shard(
                batch.select(columns), shard, min_documents
            ),
            output_schema,
        )


def _shard_id(n_shards: int) -> Column:
    return pmod("high", n_shards)


def _repartition_and_group(df: DataFrame, *keys: str) -> GroupedData:
    return df.repartition(shuffle_partitions(df), *keys).groupBy(*keys)


def _build_shard(lines: pa.Table) -> pa.Table:
    high, low = _extract_hashes(lines)
    perfect_hash = PerfectHash.of(high, low)
    by_slot = np.empty(len(lines), np.int64)
    by_slot[perfect_hash.slots(high, low)] = np.arange(len(lines))
    counts = np.minimum(lines["n_documents"].to_numpy(), MAX_COUNT).astype("<u2")
    shard = {
        "shard": lines["shard"][0].as_py(),
        "words": perfect_hash.words.tobytes(),
        "row_words": perfect_hash.row_words,
        "fingerprints": _fingerprints(high, low)[by_slot].tobytes(),
        "counts": counts[by_slot].tobytes(),
        "first_ids": lines["first_id"].to_numpy().astype("<i8")[by_slot].tobytes(),
    }
    return pa.Table.from_pylist([shard])


def _probe_shard(probes: pa.Table, shards: pa.Table, min_documents: int) -> pa.Table:
    """Look up probes in a single shard. `shards` has no rows if that shard is empty."""
    (shard,) = shards.to_pylist() or [{}]

    def read_array(name: str, dtype: str) -> np.ndarray:
        return np.frombuffer(shard.get(name, b""), dtype)

    high, low = _extract_hashes(probes)
    slots = PerfectHash(read_array("words", "<u8"), shard.get("row_words", [])).slots(
        high, low
    )
    rows = np.flatnonzero(slots != NO_SLOT)
    is_match = (
        read_array("fingerprints", "<u4")[slots[rows]] == _fingerprints(high, low)[rows]
    )
    rows = rows[is_match & (read_array("counts", "<u2")[slots[rows]] >= min_documents)]
    return (
        probes.take(rows)
        .append_column(
            "n_documents",
            pa.array(read_array("counts", "<u2")[slots[rows]], pa.int32()),
        )
        .append_column(
            "first_id", pa.array(read_array("first_ids", "<i8")[slots[rows]])
        )
    )


def _extract_hashes(table: pa.Table) -> list[np.ndarray]:
    return [table[name].to_numpy().view(np.uint64) for name in ("high", "low")]


def _fingerprints(high: np.ndarray, low: np.ndarray) -> np.ndarray:
    return (mix64(low) ^ high).astype("<u4")
