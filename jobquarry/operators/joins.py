"""Join helpers that keep partitions balanced when join keys are skewed."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from jobquarry.functions.arrays import typed_lit
from jobquarry.sources.scratch import checkpoint

# Skew is detected by counting keys in hash buckets, with this many buckets per shuffle partition.
# Only buckets with more than HOT_KEY_ROWS rows are salted.
HASH_BUCKETS_PER_PARTITION = 32
HOT_KEY_ROWS = 20_000

# Salts are hash-partitioned, so several per partition are needed to balance the load.
SALTS_PER_PARTITION = 8

MAX_BROADCAST_ROWS = 500_000
MAX_BROADCAST_BYTES = 32 << 20

# A table within both limits is inlined in the query plan instead of being joined.
MAX_INLINE_ROWS = 256
MAX_INLINE_BYTES = 8 << 20

# Maximum number of 64-bit words in a Bloom filter, which bounds its broadcast size.
BLOOM_WORDS = 1 << 20


def shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join like ``left.join(right, keys, how)``, but treat null keys as equal."""
    aliases = {key: f"_right_{key}" for key in keys}
    condition = [F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()]
    joined = left.join(right.withColumnsRenamed(aliases), condition, how)
    if how == "full":
        joined = joined.withColumns(
            {key: F.coalesce(key, alias) for key, alias in aliases.items()}
        )
    return joined.drop(*aliases.values())


def materialize_and_check_size(table: DataFrame) -> tuple[DataFrame, bool]:
    """Return the checkpointed table and whether it fits the broadcast row and byte limits."""
    checkpointed = checkpoint(table)
    row_bytes = F.octet_length(F.to_json(F.struct("*")))
    sizes = (
        checkpointed.select(row_bytes)
        .limit(MAX_BROADCAST_ROWS + 1)
        .toArrow()[0]
        .to_numpy()
    )
    return (
        checkpointed,
        len(sizes) <= MAX_BROADCAST_ROWS and int(sizes.sum()) <= MAX_BROADCAST_BYTES,
    )


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Add a broadcast hint if the table is small; otherwise let Spark pick the join strategy."""
    checkpointed, is_small = materialize_and_check_size(table)
    return F.broadcast(checkpointed) if is_small else checkpointed


def plan_skew_salts(
    rows: DataFrame, keys: Sequence[str], n_rows: int | None = None
) -> dict[int, int]:
    """Return the number of salts for each skewed hash bucket.

    Counting is skipped if ``n_rows`` is known to be small. The cluster size bounds the number of
    buckets, so this scales to any number of hot keys.
    """
    if n_rows is not None and n_rows <= HOT_KEY_ROWS:
        return {}
    sizes = dict(rows.groupBy(_hash_bucket(rows, keys)).count().collect())
    target_size = sum(sizes.values()) / (SALTS_PER_PARTITION * shuffle_partitions(rows))
    return {
        bucket: math.ceil(n / target_size)
        for bucket, n in sizes.items()
        if n > max(target_size, HOT_KEY_ROWS)
    }


def lookup(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    hot: dict[int, int] | None = None,
) -> DataFrame:
    """Join ``rows`` to a lookup ``table`` with one or a few rows per key, using null-safe equality.

    Rows with hot keys are salted, and the matching lookup rows are replicated once per salt. The
    salt is a hash of the row and its partition ID, so duplicate rows stay as widely distributed as
    before and task retries are deterministic. Unless the result of :func:`plan_skew_salts` is
    passed as ``hot``, ``rows`` is scanned an extra time to detect skew, so it should be
    materialized or cheap to compute. The join keys must have the same types on both sides.
    """
    hot = plan_skew_salts(rows, keys) if hot is None else hot
    if not hot:
        return join_null_safe(rows, table, keys, how)

    salt_counts = typed_lit(
        [hot.get(bucket, 1) for bucket in range(max(hot) + 1)], "array<int>"
    )
    n_salts = F.coalesce(F.get(salt_counts, _hash_bucket(rows, keys)), F.lit(1))
    salt = F.pmod(F.hash(F.spark_partition_id(), *rows.columns), n_salts)
    salted = rows.withColumn("_salt", F.when(n_salts > 1, salt).otherwise(0))
    replicated = table.withColumn("_salt", F.explode(F.sequence(F.lit(0), n_salts - 1)))
    return join_null_safe(salted, replicated, [*keys, "_salt"], how).drop("_salt")


def lookup_small(rows: DataFrame, table: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Run an inner :func:`lookup`, broadcasting ``table`` if small to avoid shuffling ``rows``."""
    checkpointed, is_small = materialize_and_check_size(table)
    if is_small:
        return join_null_safe(rows, F.broadcast(checkpointed), keys)
    return lookup(rows, checkpointed, keys, "inner")


def bloom_semi_join(
    rows: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the ``rows`` whose keys occur in ``right``, using null-safe equality.

    A Bloom filter drops non-matching rows at the scan, so they are not shuffled even if ``right``
    is too large to broadcast. The false positive rate is about 5% at ten million keys; an exact
    join follows. ``right`` is read twice. The join keys must have the same types on both sides.
    """
    key_hash = F.xxhash64(*keys)
    one = F.lit(1).cast("long")
    word_index = F.pmod(F.shiftright(key_hash, 18), F.lit(BLOOM_WORDS))
    mask = F.lit(0)
    for shift in (0, 6, 12):
        bit_index = F.shiftright(key_hash, shift).bitwiseAND(63).cast("int")
        mask = mask.bitwiseOR(F.call_function("shiftleft", one, bit_index))
    bloom = right.groupBy(word_index.alias("_word")).agg(F.bit_or(mask).alias("_bits"))
    might_contain = (word_index == F.col("_word")) & (
        F.col("_bits").bitwiseAND(mask) == mask
    )
    candidates = rows.join(F.broadcast(bloom), might_contain, "left_semi")
    return join_null_safe(candidates, right.select(*keys), keys, "left_semi")


def _hash_bucket(rows: DataFrame, keys: Sequence[str]) -> Column:
    n_buckets = HASH_BUCKETS_PER_PARTITION * shuffle_partitions(rows)
    return F.pmod(F.xxhash64(*keys), F.lit(n_buckets)).cast("int")


def cross_apply(
    rows: DataFrame, parameters: DataFrame, func: Callable[[Column], Column]
) -> DataFrame:
    """Evaluate ``func`` on every row, once per row of a parameter table.

    ``func`` takes a parameter row as a struct and returns a struct, whose fields are added to
    the row. If ``parameters`` is empty, each row is kept once and these fields are null.

    A small parameter table is inlined as a literal, avoiding a shuffle. Otherwise the parameters
    are partitioned into blocks and the rows into bands, so a task handles one band and one block.
    """
    parameter = F.struct(*parameters.columns)
    as_json = F.to_json(parameter)
    fits_inline = F.octet_length(as_json) <= MAX_INLINE_BYTES // MAX_INLINE_ROWS
    serialized = parameters.select(F.when(fits_inline, as_json))
    head = [row[0] for row in serialized.take(MAX_INLINE_ROWS + 1)]
    if len(head) <= MAX_INLINE_ROWS and None not in head:
        literal = F.from_json(
            F.lit(f"[{','.join(head)}]"), ArrayType(parameters.schema)
        )
        return rows.select("*", F.inline_outer(F.transform(literal, func)))

    checkpointed = checkpoint(parameters.select(parameter.alias("_parameter")))
    n_blocks = math.ceil(checkpointed.count() / MAX_INLINE_ROWS)
    n_bands = shuffle_partitions(rows)
    row_bands = _replicate_to_grid(
        rows, own=("_band", n_bands), every=("_block", n_blocks)
    )
    parameter_blocks = _replicate_to_grid(
        checkpointed, own=("_block", n_blocks), every=("_band", n_bands)
    )
    return row_bands.join(parameter_blocks.hint("merge"), ["_band", "_block"]).select(
        *rows.columns, F.inline(F.array(func(F.col("_parameter"))))
    )


def _replicate_to_grid(
    df: DataFrame, own: tuple[str, int], every: tuple[str, int]
) -> DataFrame:
    """Hash each row to one index on the ``own`` axis and replicate it along the ``every`` axis."""
    bucketed = df.withColumn(
        own[0], F.pmod(F.xxhash64(*df.columns), F.lit(own[1])).cast("int")
    )
    return bucketed.withColumn(
        every[0], F.explode(F.sequence(F.lit(0), F.lit(every[1] - 1)))
    )
