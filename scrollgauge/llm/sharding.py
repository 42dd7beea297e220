"""Balanced shard assignment by consistent hashing, using a prime-sized lookup table.

Shards claim their most preferred free slot in round-robin order, as in Eisenbud et al.,
"Maglev: a fast and reliable software network load balancer" (2016). Slot counts per shard differ
by at most one, and most slots keep their shard when another is added or removed. The table is
independent of the data. Assigning a row takes one hash and one lookup, using only Spark built-ins.
"""

import hashlib
import math
from collections.abc import Iterable, Iterator
from itertools import count, cycle, islice

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, lit, pmod, split, xxhash64

from scrollgauge.llm.frames import temp_column_name

DEFAULT_SLOTS = 65_537

# The lookup table is broadcast, so its size is capped. This allows 100 slots each for 10,000 shards.
MAX_SLOTS = 1_048_573


def _iter_slot_preferences(shard: int, num_slots: int) -> Iterator[int]:
    """Yield slots in the shard's preference order. ``num_slots`` is prime, so any step visits all."""
    digest = hashlib.sha256(str(shard).encode()).digest()
    offset = int.from_bytes(digest[:16]) % num_slots
    step = int.from_bytes(digest[16:]) % (num_slots - 1) + 1
    return (slot % num_slots for slot in count(offset, step))


def build_lookup_table(
    shards: Iterable[int], num_slots: int = DEFAULT_SLOTS
) -> list[int]:
    """Build the slot-to-shard lookup table. The result is independent of the order of ``shards``."""
    shards = sorted(set(shards))
    if not 2 <= num_slots <= MAX_SLOTS or any(
        num_slots % n == 0 for n in range(2, math.isqrt(num_slots) + 1)
    ):
        raise ValueError(f"slots must be a prime up to {MAX_SLOTS}, not {num_slots}")
    if not 0 < len(shards) <= num_slots:
        raise ValueError(
            f"There must be from 1 to {num_slots} shards, not {len(shards)}"
        )
    owners = [None] * num_slots
    round_robin = cycle(
        [(shard, _iter_slot_preferences(shard, num_slots)) for shard in shards]
    )
    for shard, preferences in islice(round_robin, num_slots):
        owners[next(slot for slot in preferences if owners[slot] is None)] = shard
    return owners


def assign_shards(
    df: DataFrame,
    shards: Iterable[int],
    num_slots: int = DEFAULT_SLOTS,
    key_column: str = "doc_id",
) -> DataFrame:
    """Add ``slot`` and ``shard`` columns without a shuffle.

    Assignment depends only on the key cast to string, so rows with equal keys share a shard, as do
    all rows with a null key. No other column is read. All rows are preserved, including duplicates,
    and empty input gives empty output. Other columns are preserved unless their names collide with
    the added columns.
    """
    owners = split(
        lit(",".join(map(str, build_lookup_table(shards, num_slots)))), ","
    ).cast("array<int>")
    slot_col = temp_column_name()
    shard_col = temp_column_name()
    lookup_df = df.sparkSession.tvf.posexplode(owners).toDF(slot_col, shard_col)
    join_key = pmod(xxhash64(col(key_column).cast("string")), lit(num_slots)).cast(
        "int"
    )
    joined = df.join(broadcast(lookup_df), join_key == col(slot_col), "left")
    return joined.withColumns({"slot": col(slot_col), "shard": col(shard_col)}).drop(
        slot_col, shard_col
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write rows to a new Parquet directory, partitioned by ``shard``.

    Spark splits skewed shards that are too large for one task, e.g. when a third of rows share a key.
    """
    sharded_df.hint("rebalance", "shard").write.partitionBy("shard").parquet(path)
