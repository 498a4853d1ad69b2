"""Flatten nested structs and arrays into columns and rows."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, NumericType, StructField, StructType

from ordermill.functions.columns import quoted
from ordermill.operators.parsing import source_name

_LEAF_ARRAY_TYPE = (
    "array<struct<field_path: string, text_value: string, number_value: double>>"
)


def flatten(df: DataFrame, expand: Mapping[str, str] | None = None) -> DataFrame:
    """Recursively flatten structs into ``parent_child`` columns and explode the selected arrays.

    ``expand`` maps the flattened name of each array to explode, outermost first, to the name of
    its 1-based position column. A null or empty array yields one row with a null position.
    Other arrays are left as they are. Raises ``ValueError`` if flattened names collide.
    """
    flat = _unnest_structs(df)
    for name, pos_col in (expand or {}).items():
        if name not in flat.columns or not isinstance(
            flat.schema[name].dataType, ArrayType
        ):
            raise ValueError(f"There is no list named {name!r} among {flat.columns}")
        _check_name_collisions([*flat.columns, pos_col])
        explode_expr = F.posexplode_outer(quoted(name)).alias(pos_col, name)
        exploded = flat.select(
            [explode_expr if col == name else quoted(col) for col in flat.columns]
        )
        flat = _unnest_structs(exploded.withColumn(pos_col, F.col(quoted(pos_col)) + 1))
    return flat


def flatten_all(df: DataFrame) -> DataFrame:
    """Like ``flatten``, but explode every array at any depth, with its position in ``<array>_no``.

    Sibling arrays are zipped by position, so a record yields one row per element of the longest
    array rather than their Cartesian product. Each directly nested array adds another ``_no``.
    """
    flat, depths = _unnest_structs(df), Counter()
    while array_cols := [
        field.name for field in flat.schema if isinstance(field.dataType, ArrayType)
    ]:
        depths.update(array_cols)
        sizes = {name: F.array_size(quoted(name)) for name in array_cols}
        pos_col = "_" * (1 + max(map(len, flat.columns)))
        positions = F.explode(
            F.sequence(F.lit(1), F.greatest(F.lit(1), *sizes.values()))
        )
        columns = []
        for name in flat.columns:
            value = F.col(quoted(name))
            if name in array_cols:
                element_pos = F.when(F.col(pos_col) <= sizes[name], F.col(pos_col))
                columns.append(element_pos.alias(name + "_no" * depths[name]))
                value = F.try_element_at(value, F.col(pos_col)).alias(name)
            columns.append(value)
        exploded = flat.withColumn(pos_col, positions).select(columns)
        _check_name_collisions(exploded.columns)
        flat = _unnest_structs(exploded)
    return flat


def extract_leaf_values(fields: Iterable[StructField]) -> Column:
    """Return an array of every string, number and boolean at any depth of the given columns.

    Each element has a ``field_path`` of source keys and 1-based array positions, and either a
    ``text_value`` or a ``number_value``. Nulls and empty containers are skipped.
    """
    empty_array = F.array().cast(_LEAF_ARRAY_TYPE)

    def collect_leaves(value: Column, data_type: DataType, *path: Column) -> Column:
        if isinstance(data_type, StructType):
            parts = (
                collect_leaves(value[x.name], x.dataType, *path, F.lit(source_name(x)))
                for x in data_type
            )
            return F.concat(empty_array, *parts)
        if isinstance(data_type, ArrayType):
            parts = F.transform(
                value,
                lambda x, i: collect_leaves(x, data_type.elementType, *path, i + 1),
            )
            return F.coalesce(F.flatten(parts), empty_array)
        values = (None, value) if isinstance(data_type, NumericType) else (value, None)
        leaf = F.array(F.struct(F.concat_ws(".", *path), *map(F.lit, values))).cast(
            _LEAF_ARRAY_TYPE
        )
        return F.when(value.isNotNull(), leaf).otherwise(empty_array)

    leaf_arrays = (
        collect_leaves(F.col(quoted(x.name)), x.dataType, F.lit(source_name(x)))
        for x in fields
    )
    return F.concat(empty_array, *leaf_arrays)


def _unnest_structs(df: DataFrame) -> DataFrame:
    leaves = [
        leaf
        for field in df.schema
        for leaf in _iter_leaf_columns(
            field.name, F.col(quoted(field.name)), field.dataType
        )
    ]
    _check_name_collisions(name for name, _ in leaves)
    return df.select(*(column.alias(name) for name, column in leaves))


def _iter_leaf_columns(
    name: str, column: Column, data_type: DataType
) -> Iterator[tuple[str, Column]]:
    if not isinstance(data_type, StructType):
        yield name, column
        return
    for field in data_type:
        yield from _iter_leaf_columns(
            f"{name}_{field.name}", column[field.name], field.dataType
        )


def _check_name_collisions(names: Iterable[str]) -> None:
    counts = Counter(name.lower() for name in names)
    if collisions := sorted(name for name, count in counts.items() if count > 1):
        raise ValueError(f"Flattened column names clash: {collisions}")
