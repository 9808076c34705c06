"""Table checks: repeated or null keys, orphaned references, domain rules."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def key_text(df: DataFrame, col: str) -> Column:
    """A key part as text: decimal digits, or 'yyyy-MM-dd HH:mm:ss', or 'NULL'."""
    dtype = df.schema[col].dataType
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        text = F.date_format(F.col(col), "yyyy-MM-dd HH:mm:ss")
    else:
        text = F.col(col).cast("string")
    return F.coalesce(text, F.lit("NULL"))


def repeated_keys(df: DataFrame, table: str, keys: Sequence[str]) -> DataFrame:
    """Key values that occur more than once or have a null part, with row counts.

    Counting is a partial aggregation, so a hot key folds on the map side.
    """
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"))
    any_null = F.lit(False)
    for k in keys:
        any_null = any_null | F.col(k).isNull()
    bad = counts.filter((F.col("rows") > 1) | any_null)
    text = F.concat_ws("|", *[key_text(df, k) for k in keys])
    return bad.select(F.lit(table).alias("table_name"), text.alias("key_value"), "rows")


def orphan_keys(
    child: DataFrame, child_table: str, column: str, parent: DataFrame, parent_column: str
) -> DataFrame:
    """Non-null child key values with no parent row, with the child rows carrying them.

    Child keys are counted first (one row per value), then anti-joined to the
    distinct parent keys, so the join never carries raw fact rows.
    """
    counts = (
        child.filter(F.col(column).isNotNull())
        .groupBy(F.col(column).alias("key_value"))
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    parents = parent.select(F.col(parent_column).alias("key_value")).distinct()
    return counts.join(parents, "key_value", "left_anti").select(
        F.lit(child_table).alias("child_table"),
        F.lit(column).alias("child_column"),
        F.col("key_value").cast("bigint").alias("key_value"),
        "rows",
    )


def orphan_keys_by_parent(
    references: Sequence[tuple[str, str, str, str]], tables: Mapping[str, DataFrame]
) -> DataFrame:
    """``orphan_keys`` for many references, one anti join per parent table.

    The child columns that point at the same parent are counted (one row per
    reference and key value, folded before the shuffle) and checked against
    that parent's distinct keys together, so each parent is read once.
    """
    by_parent: dict[tuple[str, str], list[tuple[str, str]]] = {}
    for child, column, parent, parent_column in references:
        by_parent.setdefault((parent, parent_column), []).append((child, column))
    results = []
    for (parent, parent_column), refs in by_parent.items():
        tagged = union_all([
            tables[child].select(
                F.lit(child).alias("child_table"), F.lit(column).alias("child_column"),
                F.col(column).cast("bigint").alias("key_value"),
            ).filter(F.col("key_value").isNotNull())
            for child, column in refs
        ])
        counts = tagged.groupBy("child_table", "child_column", "key_value").agg(
            F.count(F.lit(1)).alias("rows")
        )
        keys = tables[parent].select(F.col(parent_column).cast("bigint").alias("key_value")).distinct()
        results.append(counts.join(keys, "key_value", "left_anti").select(
            "child_table", "child_column", "key_value", "rows"
        ))
    return union_all(results)


def rule_violations(df: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """One row per rule with the number of rows breaking it, in a single scan."""
    names = list(rules)
    counts = df.agg(*[F.count_if(rules[n]).alias(f"r{i}") for i, n in enumerate(names)])
    entries = [
        F.struct(F.lit(n).alias("rule"), F.col(f"r{i}").cast("bigint").alias("violations"))
        for i, n in enumerate(names)
    ]
    return counts.select(F.inline(F.array(*entries)))


def union_all(frames: Sequence[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
