"""Helpers for unpivoting columns into rows, so that one aggregation can cover many fields."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    return [column.alias(name) for name, column in columns.items()]


def explode_entries(
    key_column: str, entries: Mapping[str, Mapping[str, Column]]
) -> Column:
    """Explode ``entries`` into one row each, with the key in ``key_column``, then its columns.

    With aggregate expressions, this builds a report with a fixed set of rows in a single pass.
    Every row is emitted even when the input is empty.
    """
    return F.inline(to_struct_array(key_column, entries))


def to_struct_array(
    key_column: str, entries: Mapping[str, Mapping[str, Column]]
) -> Column:
    """Return the rows of :func:`explode_entries` as an array of structs.

    This allows several reports to be computed in a single pass.
    """
    structs = [
        F.struct(F.lit(key).alias(key_column), *alias_columns(columns))
        for key, columns in entries.items()
    ]
    return F.array(*structs)


def melt(
    df: DataFrame,
    fields: Iterable[str],
    data_type: str,
    id_columns: Sequence[str] = (),
    output_names: tuple[str, str] = ("field", "value"),
) -> DataFrame:
    """Unpivot ``fields`` into rows, casting values to ``data_type`` and preserving nulls."""
    values = [F.col(field).cast(data_type).alias(field) for field in fields]
    return df.unpivot(list(id_columns), values, *output_names)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name. All inputs must have the same columns."""
    result_df, *remaining_dfs = dfs
    for df in remaining_dfs:
        result_df = result_df.unionByName(df)
    return result_df


def with_columns_evaluated_once(
    df: DataFrame, columns: Mapping[str, Column]
) -> DataFrame:
    """Add expensive columns, such as parsed JSON, so that they are evaluated once per row.

    With a plain ``withColumn``, predicate pushdown duplicates the expression for every reference
    in a downstream filter. Filters on a generator's output are not pushed below the generator.
    """
    return df.select("*", F.inline(F.array(F.struct(*alias_columns(columns)))))
