"""Join utilities that handle skewed keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldledger.functions.shapes import vertex_count
from fieldledger.sources.scratch import materialize

# Lookup tables (people, taxa, terms, sites) up to this size on disk are joined without hot key detection.
BROADCAST_THRESHOLD_BYTES = 32 * 1024 * 1024
# In-memory size of one vertex. On disk, repeated geometries compress to almost nothing.
_VERTEX_BYTES = 32

# Approximate row count at which a key is hot. Hot keys are detected by sampling, and only the most frequent are
# salted: any other key has under 1/MAX_HOT_KEYS of the rows. These settings affect performance, never results.
HOT_KEY_ROWS = 1_000
HOT_KEY_SAMPLE = 0.01
MAX_HOT_KEYS = 1_000
# Salts hash to arbitrary partitions, so several per partition are needed to balance the load.
SALTS_PER_PARTITION = 8

# Memory limit for a Bloom filter, regardless of key count, and the memory cost of each 64-bit word.
MAX_BLOOM_FILTER_BYTES = 16 * 1024 * 1024
_BLOOM_FILTER_WORD_BYTES = 24

# Amount of Parquet data a task can sort without spilling. Rows are many times larger in memory than on disk.
PARTITION_FILE_BYTES = 8 * 1024 * 1024
MAX_PARTITIONS = 100_000
# Joins on a row ID are partitioned in runs of 2**_RUN_BITS consecutive IDs.
_RUN_BITS = 5
# The size Spark reports for data that isn't backed by files.
_UNKNOWN_BYTES = 2**63 - 1


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_source_bytes(df: DataFrame) -> int:
    """Return the total size of a DataFrame's source files."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(int(leaves.apply(i).stats().sizeInBytes()) for i in range(leaves.size()))


def _estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, which accounts for column pruning but is far too high after a join."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def estimate_sort_partitions(*tables: DataFrame) -> int | None:
    """Estimate the partition count needed to sort the tables in memory, or None if the session's setting is enough."""
    sizes = (
        min(size, _estimate_size_bytes(df))
        for df in tables
        if (size := get_source_bytes(df)) < _UNKNOWN_BYTES
    )
    n_partitions = min(sum(sizes) // PARTITION_FILE_BYTES, MAX_PARTITIONS)
    return (
        n_partitions
        if n_partitions > get_shuffle_partitions(tables[0].sparkSession)
        else None
    )


def _get_broadcast_threshold(df: DataFrame) -> int:
    return (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def is_small(df: DataFrame) -> bool:
    """Return whether a DataFrame's source files are within the session's broadcast threshold."""
    return get_source_bytes(df) <= _get_broadcast_threshold(df)


def prevent_large_broadcast(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join for a large table, whose ID columns Spark would otherwise underestimate and broadcast."""
    return df if is_small(df) else df.hint("merge")


def get_max_broadcast_vertices(df: DataFrame) -> int:
    """Return the number of decoded vertices that fit within the session's broadcast threshold."""
    return max(_get_broadcast_threshold(df), 0) // _VERTEX_BYTES


def _has_large_geometries(df: DataFrame) -> bool:
    """Return whether a DataFrame's decoded geometries exceed the session's broadcast threshold."""
    geometry_columns = [
        name
        for name, dtype in df.dtypes
        if dtype.startswith("struct<type:string,srid:int,pieces:")
    ]
    vertex_counts = (
        df.agg(*(F.sum(vertex_count(name)) for name in geometry_columns)).first()
        if geometry_columns
        else ()
    )
    return sum(filter(None, vertex_counts)) > get_max_broadcast_vertices(df)


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether both the source files and the decoded geometries are within the session's broadcast threshold."""
    return is_small(df) and not _has_large_geometries(df)


def join_in_runs(rows: DataFrame, key: str, *others: DataFrame) -> DataFrame:
    """Left-join tables on a row ID, using one shuffle that co-locates runs of consecutive IDs.

    Adjacent rows tend to be similar, so keeping them together improves compression of shuffle data and output files.
    """
    run_id = F.shiftright(key, _RUN_BITS)
    if n_partitions := estimate_sort_partitions(rows):
        rows = rows.repartition(n_partitions, run_id)
    # Use BETWEEN because an equality condition would make Spark add the ID to the shuffle key.
    join_condition = (run_id == F.shiftright("_number", _RUN_BITS)) & F.col(
        key
    ).between(F.col("_number"), F.col("_number"))
    for other in others:
        rows = rows.join(
            other.withColumnRenamed(key, "_number").hint("merge"),
            join_condition,
            "left",
        ).drop("_number")
    return rows


def size_aware_join(
    rows: DataFrame, other: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join on an evenly distributed key, scaling the shuffle partition count with the input to bound partition size."""
    keys = _normalize_join_keys(on)
    if _estimate_size_bytes(other) > _get_broadcast_threshold(other) and (
        n_partitions := estimate_sort_partitions(rows, other)
    ):
        rows = rows.repartition(n_partitions, *keys)
        other = other.repartition(n_partitions, *keys)
    return rows.join(other, keys, how)


def look_up(
    rows: DataFrame,
    entries: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    spread_by: str = "fid",
) -> DataFrame:
    """Join to a lookup table whose size is independent of ``rows``, falling back to ``attach`` if it is large.

    No broadcast is forced. Spark broadcasts the lookup table if it is within the session's threshold, and
    otherwise splits skewed partitions.
    """
    if get_source_bytes(entries) > BROADCAST_THRESHOLD_BYTES or _has_large_geometries(
        entries
    ):
        return attach(rows, entries, on, how, spread_by)
    return rows.join(entries, _normalize_join_keys(on), how)


def attach(
    rows: DataFrame,
    other: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    spread_by: str = "fid",
    like: DataFrame | None = None,
) -> DataFrame:
    """Join ``rows``, whose join key may be skewed or mostly null, to a table of any size with few rows per key.

    Spark may broadcast ``other`` if both its source files and its decoded geometries are within the session's
    threshold. Otherwise this falls back to ``salted_join``. Materialize ``other`` first if it is much larger or
    smaller than its sources.
    """
    if is_small(other):
        if not _has_large_geometries(other):
            return rows.join(other, _normalize_join_keys(on), how)
        other = other.hint("merge")
    return salted_join(rows, other, on, how, spread_by, like)


def salted_join(
    rows: DataFrame,
    other: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    spread_by: str = "fid",
    like: DataFrame | None = None,
) -> DataFrame:
    """Perform a shuffle join, salting hot keys to distribute their rows across tasks.

    Rows with a hot key are salted by a hash of ``spread_by``, with more salts for more frequent keys, and the
    matching rows of ``other`` are replicated for each salt. ``how`` must be inner, left, left_semi or left_anti.

    Hot keys are sampled from ``like`` if given (e.g. the base table of a chain of joins). Otherwise they are
    sampled from ``rows``, which is materialized first if its plan contains a join, to avoid computing it twice.
    """
    keys = _normalize_join_keys(on)
    if is_small(rows):
        return rows.join(other, keys, how)
    if spread_by in keys:
        return size_aware_join(rows, other, keys, how)
    if like is None and _plan_contains_join(rows):
        rows = materialize(rows)
    n_salts = _salts_per_key(rows if like is None else like, keys)
    if n_salts is None:
        return size_aware_join(rows, other, keys, how)
    salted_df = rows.withColumn("_salt", F.pmod(F.hash(spread_by), n_salts))
    replicated_df = other.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    return size_aware_join(salted_df, replicated_df, [*keys, "_salt"], how).drop(
        "_salt"
    )


def with_bloom_filter_flag(
    rows: DataFrame, keys_df: DataFrame, on: str | Sequence[str], flag_column: str
) -> DataFrame:
    """Flag rows whose key may be in ``keys_df``, using a Bloom filter to avoid shuffling ``rows``.

    There are no false negatives. The filter is capped at the session's broadcast threshold, so the false positive
    rate grows with the number of keys. If broadcasting is disabled, every row is flagged.
    """
    keys = _normalize_join_keys(on)
    n_words = (
        min(_get_broadcast_threshold(rows), MAX_BLOOM_FILTER_BYTES)
        // _BLOOM_FILTER_WORD_BYTES
    )
    if n_words <= 0:
        return rows.withColumn(flag_column, F.lit(True))
    dtypes = dict(rows.dtypes)
    key_hash = (
        f"xxhash64({', '.join(f'try_cast(`{key}` AS {dtypes[key]})' for key in keys)})"
    )
    word_index = f"pmod(shiftright({key_hash}, 6), {n_words})"
    bit_mask = f"shiftleft(1L, int({key_hash} & 63))"
    bloom_filter_df = materialize(
        keys_df.groupBy(F.expr(f"{word_index} AS _word")).agg(
            F.expr(f"bit_or({bit_mask}) AS _bits")
        )
    )
    probed_df = rows.join(
        F.broadcast(bloom_filter_df), F.expr(f"{word_index} = _word"), "left"
    )
    return probed_df.withColumn(
        flag_column, F.expr(f"(coalesce(_bits, 0) & {bit_mask}) != 0")
    ).drop("_word", "_bits")


def _plan_contains_join(df: DataFrame) -> bool:
    return "Join " in df._jdf.queryExecution().analyzed().toString()


def _salts_per_key(rows: DataFrame, keys: list[str]) -> Column | None:
    """Return an expression for each key's salt count, or None if there are no hot keys.

    Hot keys get one salt per sampled row, up to a cap. All other keys get a single salt.
    """
    key_hash = f"xxhash64({', '.join(f'`{key}`' for key in keys)})"
    counts_df = (
        rows.select(*keys)
        .sample(HOT_KEY_SAMPLE, seed=0)
        .groupBy(F.expr(key_hash))
        .count()
    )
    hot_keys = (
        counts_df.where(F.col("count") >= HOT_KEY_ROWS * HOT_KEY_SAMPLE)
        .orderBy(F.desc("count"))
        .take(MAX_HOT_KEYS)
    )
    if not hot_keys:
        return None
    max_salts = SALTS_PER_PARTITION * get_shuffle_partitions(rows.sparkSession)
    hot_hashes = ", ".join(f"{hash_value}L" for hash_value, _ in hot_keys)
    salt_counts = ", ".join(str(min(count, max_salts)) for _, count in hot_keys)
    return F.expr(
        f"IF({key_hash} IN ({hot_hashes}), map_from_arrays(array({hot_hashes}), array({salt_counts}))[{key_hash}], 1)"
    )


def _normalize_join_keys(on: str | Sequence[str]) -> list[str]:
    return [on] if isinstance(on, str) else list(on)
