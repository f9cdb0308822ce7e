"""Size-aware joins and repartitioning."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, VariantType

from vacansift.operators.relational import aggregate, with_columns
from vacansift.session import broadcast_bytes, rows_per_task

# Join keys are hashed into this many slots, which bounds the size of the table of salt bucket counts.
_KEY_SLOTS = 1 << 20
_DEFAULT_SALT_BUCKETS = 16
# Maximum number of 64-bit words in a key bitmap. With ten million keys, it still filters out 6 in 7 non-matching rows.
_BITMAP_WORDS = 1 << 20
_SMALL_INPUT_BYTES = 8 << 20
_SMALL_INPUT_PARTITIONS = 32


def size_in_bytes(df: DataFrame) -> int:
    """Return Spark's size estimate for a DataFrame, which is derived from the sizes of its input files."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def repartition_if_small(df: DataFrame, key: str) -> DataFrame:
    """Repartition an input so small that Spark would run it in one or two tasks; return larger ones unchanged."""
    if size_in_bytes(df) > _SMALL_INPUT_BYTES:
        return df
    return df.repartition(
        min(df.sparkSession.sparkContext.defaultParallelism, _SMALL_INPUT_PARTITIONS),
        key,
    )


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    tasks: int | None = None,
) -> DataFrame:
    """Join `df`, whose join keys may be skewed, to a `lookup` table with few rows per key.

    `how` is 'inner' or 'left'. A lookup table within the broadcast threshold is broadcast. A larger one
    uses a shuffle join with the hot keys of `df` salted. `tasks`, if given, sets its number of partitions.
    """
    if size_in_bytes(lookup) <= broadcast_bytes(lookup.sparkSession):
        return df.join(F.broadcast(lookup), list(keys), how)
    if df.isStreaming:
        # A stream cannot be counted in advance, so salt all its keys. Its trigger limit bounds the remaining skew.
        left = with_columns(
            df,
            _salt=f"int(pmod(xxhash64({', '.join(_scalar_columns(df))}), {_DEFAULT_SALT_BUCKETS}))",
        )
        right = with_columns(
            lookup, _salt=f"explode(sequence(0, {_DEFAULT_SALT_BUCKETS - 1}))"
        )
        return left.join(right, [*keys, "_salt"], how).drop("_salt")
    return salted_join(df, lookup, keys, rows_per_task(df.sparkSession), how, tasks)


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    max_rows: int,
    how: str = "inner",
    tasks: int | None = None,
) -> DataFrame:
    """Run a shuffle join that splits every hot key of `df` into one salt bucket per `max_rows` rows.

    Only the lookup rows of hot keys, and of the few keys that share a hash slot with one, are replicated.
    Finding them takes an extra pass over the key columns of `df`. The salt is derived from the row's
    values and its partition id, both of which are deterministic across task retries.
    """
    key_hash = f"xxhash64({', '.join(keys)})"
    key_counts = aggregate(with_columns(df, _key=key_hash), ["_key"], _rows="count(*)")
    hot_keys = with_columns(
        key_counts.filter(f"_rows > {max_rows:d}"),
        _key_slot=f"pmod(_key, {_KEY_SLOTS})",
    )
    bucket_counts = F.broadcast(
        aggregate(
            hot_keys, ["_key_slot"], _ways=f"int(ceil(max(_rows) / {max_rows:d}))"
        )
    )

    def add_salt(side: DataFrame, salt_expr: str) -> DataFrame:
        with_slots = with_columns(side, _key_slot=f"pmod({key_hash}, {_KEY_SLOTS})")
        salted = with_columns(
            with_slots.join(bucket_counts, "_key_slot", "left"), _salt=salt_expr
        ).drop("_key_slot", "_ways")
        return salted.repartition(tasks, *keys, "_salt") if tasks else salted

    row_hash = f"xxhash64({', '.join(['spark_partition_id()', *_scalar_columns(df)])})"
    left = add_salt(df, f"IF(_ways IS NULL, 0, int(pmod({row_hash}, _ways)))")
    right = add_salt(lookup, "explode(sequence(0, coalesce(_ways, 1) - 1))")
    return left.join(right, [*keys, "_salt"], how).drop("_salt")


def split_by_key_bitmap(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into rows whose keys may be in `lookup` and rows whose keys are definitely not.

    The lookup keys are broadcast as a bounded bitmap (a single-hash Bloom filter), so `df` is never shuffled,
    however many keys there are. Rows with equal keys, including nulls, go to the same output.
    """
    key_hash = f"xxhash64({', '.join(keys)})"
    word = f"pmod({key_hash}, {_BITMAP_WORDS})"
    bit = f"shiftleft(1L, int(shiftrightunsigned({key_hash}, 58)))"
    bitmap = F.broadcast(
        aggregate(with_columns(lookup, _word=word), ["_word"], _bits=f"bit_or({bit})")
    )
    probed = with_columns(df, _word=word).join(bitmap, "_word", "left")
    is_set = f"coalesce(_bits & {bit}, 0) != 0"
    columns = [f"`{name}`" for name in df.columns]
    return probed.filter(is_set).selectExpr(*columns), probed.filter(
        f"NOT ({is_set})"
    ).selectExpr(*columns)


def _scalar_columns(df: DataFrame) -> list[str]:
    atomic_fields = [
        field for field in df.schema if isinstance(field.dataType, AtomicType)
    ]
    return [
        f"`{field.name}`"
        for field in atomic_fields
        if not isinstance(field.dataType, VariantType)
    ]
