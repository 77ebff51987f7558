"""Skew-aware equi-joins that spread a hot key, such as a placeholder phone number, across tasks.

``lookup_join`` is for pre-aggregated inputs and leaves any remaining skew to adaptive query
execution (AQE). ``salted_lookup_join`` and ``salted_join`` are for raw rows: they count rows per key
and salt the hot keys. To skip the counting pass, supply ``sizes``, a DataFrame of keys whose
``count`` column sums to each key's row count.

All three joins are null-safe. If null keys should not match, filter them out of one side first.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, expr, lit, pmod, struct, xxhash64

from reachbook.errors import InputError
from reachbook.operators.columns import require_columns, union_by_name, drop_null_rows
from reachbook.session import shuffle_partitions

# Salt only this many of the hottest keys, to bound the broadcast size. Any other key accounts for
# less than 1 / MAX_HOT_KEYS of the work.
MAX_HOT_KEYS = 100_000
# Cap on salt buckets (slices) per key, since a replicated row holds all its salts in one array.
MAX_SLICES = 1 << 20
LOOKUP_ROWS_PER_SLICE = 10_000
JOIN_ROWS_PER_SLICE = 500
# Enough salt grid cells to spread one key across all tasks. More would only increase replication.
CELLS_PER_TASK = 8
MIN_CELLS = 512
# A task holds one salt bucket in memory, so limit buckets to this multiple of their target size.
MAX_WIDENING = 100


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``lookup_df`` to ``df`` on same-named keys with an inner, left, semi or anti join.

    Null-safe keys are hashed differently from the keys of a preceding aggregation, so each side
    gets its own shuffle before the join. AQE needs those shuffles to split a skewed partition; it
    cannot do so when one side comes directly from a ``groupBy`` on the join key.
    """
    condition = " AND ".join(f"`{key}` <=> `_other_{key}`" for key in keys)
    aliases = {key: f"_other_{key}" for key in keys}
    return df.join(lookup_df.withColumnsRenamed(aliases), expr(condition), how).drop(
        *aliases.values()
    )


def salted_lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    row_id: Sequence[str] = ("row_no",),
    rows_per_slice: int = LOOKUP_ROWS_PER_SLICE,
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Like ``lookup_join``, for a ``df`` with hot keys and a ``lookup_df`` with few rows per key.

    A hot key's rows are salted by a hash of ``row_id``, and its lookup rows replicated per salt.
    """
    _require_same_types(df, lookup_df, keys)
    hot = _find_hot_keys({"_slice": _key_counts(df, keys, sizes)}, rows_per_slice)
    salted = _slice(df, keys, hot, _slice=_hash_salt("_slice", row_id))
    replicated = _slice(lookup_df, keys, hot, _slice=_explode_salts("_slice"))
    return lookup_join(salted, replicated, [*keys, "_slice"], how).drop("_slice")


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    rows_per_slice: int = JOIN_ROWS_PER_SLICE,
    sizes: tuple[DataFrame | None, DataFrame | None] = (None, None),
) -> DataFrame:
    """Inner join on keys that may be hot on both sides.

    Such a key has a small input but a huge output, which AQE cannot predict. Both sides are salted,
    splitting the key's output into a grid of cells of about ``rows_per_slice`` squared pairs. Each
    row is replicated to every salt bucket of the other side, so a key with more cells than the
    tasks need gets larger buckets. Replication then scales with input rows rather than output
    pairs, until the buckets reach ``MAX_WIDENING``. Falls back to ``lookup_join`` if no key is hot.
    """
    _require_same_types(left, right, keys)
    left_counts, right_counts = (
        _key_counts(df, keys, counts) for df, counts in zip((left, right), sizes)
    )
    cells = max(MIN_CELLS, CELLS_PER_TASK * shuffle_partitions(left.sparkSession))
    hot = _shrink_salt_grids(
        _find_hot_keys({"_down": left_counts, "_across": right_counts}, rows_per_slice),
        cells,
    ).toArrow()
    if not hot.num_rows:
        return lookup_join(left, right, keys)
    hot = left.sparkSession.createDataFrame(hot)
    left = _slice(
        left,
        keys,
        hot,
        _down=_hash_salt("_down", left.columns),
        _across=_explode_salts("_across"),
    )
    right = _slice(
        right,
        keys,
        hot,
        _across=_hash_salt("_across", right.columns),
        _down=_explode_salts("_down"),
    )
    # Based on input sizes, Spark would broadcast one side or coalesce the cells into a few tasks.
    # The merge hint and the fixed partition count prevent that.
    left, right = _by_cell(left, keys), _by_cell(right, keys).drop(*keys)
    return left.join(right.hint("merge"), "_cell").drop("_cell")


def join_with_suffixes(
    left: DataFrame,
    right: DataFrame,
    left_on: str,
    right_on: str | None = None,
    suffixes: tuple[str, str] = ("_x", "_y"),
    match_null_keys: bool = False,
    sizes: tuple[DataFrame | None, DataFrame | None] = (None, None),
) -> DataFrame:
    """Inner join, keeping all columns from both sides and adding suffixes to overlapping names.

    A join key with the same name on both sides appears once. Null keys would pair unrelated
    people, so they do not match unless ``match_null_keys`` is set.
    """
    right_on = right_on or left_on
    require_columns(left, [left_on], "the left side")
    require_columns(right, [right_on], "the right side")
    left = left.withColumn("_key", col(left_on))
    right = right.withColumn("_key", col(right_on))
    if left_on == right_on:
        right = right.drop(right_on)
    if not match_null_keys:
        left, right = drop_null_rows(left, "_key"), drop_null_rows(right, "_key")
    shared_cols = sorted(set(left.columns) & set(right.columns) - {"_key"})
    left, right = (
        df.withColumnsRenamed({name: name + suffix for name in shared_cols})
        for df, suffix in zip((left, right), suffixes)
    )
    sizes = tuple(
        None if counts is None else counts.withColumnRenamed(key, "_key")
        for counts, key in zip(sizes, (left_on, right_on))
    )
    return salted_join(left, right, ["_key"], sizes=sizes).drop("_key")


def _require_same_types(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> None:
    """Reject mismatched key types, since equal values would be hashed and salted differently."""
    left_types = dict(left.dtypes)
    right_types = dict(right.dtypes)
    for key in keys:
        if left_types[key] != right_types[key]:
            raise InputError(
                f"cannot join a {left_types[key]} key to a {right_types[key]} key"
            )


def _key_counts(
    df: DataFrame, keys: Sequence[str], sizes: DataFrame | None
) -> DataFrame:
    source, count = (df, lit(1)) if sizes is None else (sizes, col("count"))
    return source.select(xxhash64(*keys), count)


def _find_hot_keys(
    counts_by_side: Mapping[str, DataFrame], rows_per_slice: int
) -> DataFrame:
    """Return each hot key's hash and the number of salt buckets it needs on each join side."""
    counts = union_by_name(
        [df.toDF("_key_hash", side) for side, df in counts_by_side.items()]
    )
    bucket_counts = (
        expr(
            f"least(ceil(zeroifnull(sum({side})) / {rows_per_slice}), {MAX_SLICES}) AS {side}"
        )
        for side in counts_by_side
    )
    cells = expr(" * ".join(counts_by_side))
    hot = counts.groupBy("_key_hash").agg(*bucket_counts).filter(cells > 1)
    return hot.orderBy(cells.desc(), "_key_hash").limit(MAX_HOT_KEYS)


def _shrink_salt_grids(hot: DataFrame, cells: int) -> DataFrame:
    """Shrink oversized salt grids towards ``cells``. Square cells minimize row replication."""
    factor = f"least(greatest(sqrt(_down * _across / {cells}), 1), {MAX_WIDENING})"
    bucket_counts = (
        f"ceil({side} / {factor}) AS {side}" for side in ("_down", "_across")
    )
    return hot.selectExpr("_key_hash", *bucket_counts)


def _slice(
    df: DataFrame, keys: Sequence[str], hot: DataFrame, **salt_exprs: Column
) -> DataFrame:
    """Add salt columns, computed from the bucket counts that ``hot`` lists for each row's key."""
    df = df.join(broadcast(hot), xxhash64(*keys) == col("_key_hash"), "left")
    for side, salt_expr in salt_exprs.items():
        df = df.withColumn(side, salt_expr)
    return df.drop("_key_hash")


def _hash_salt(bucket_count_col: str, row_id: Sequence[str]) -> Column:
    """Hash ``row_id`` to a salt that, unlike a random one, is stable across task retries."""
    return pmod(xxhash64(*row_id), expr(f"coalesce({bucket_count_col}, 1)"))


def _explode_salts(bucket_count_col: str) -> Column:
    return expr(f"explode(sequence(0L, coalesce({bucket_count_col}, 1) - 1))")


def _by_cell(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition by a struct of the join keys and salts, in which nulls compare equal.

    The cast makes every field nullable. A nullability mismatch between sides adds a shuffle.
    """
    keyed = df.withColumn("_cell", struct(*keys, "_down", "_across")).drop(
        "_down", "_across"
    )
    keyed = keyed.withColumn("_cell", col("_cell").cast(dict(keyed.dtypes)["_cell"]))
    return keyed.repartition(shuffle_partitions(df.sparkSession), "_cell")
