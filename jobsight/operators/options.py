"""Role options: 'All roles' plus every distinct role, for per-role reports.

Each posting belongs to two options, 'All roles' and its own role (none when
the role is NULL).  Reports expand rows to their options with one `explode`
and group by the option, so every option is computed in the same pass.
Distinct counts are done as two plain aggregations (distinct pairs first,
then counts), which spreads the 'All roles' key over many reducers instead of
sending all of its distinct values to one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ALL_ROLES = "All roles"


def with_role_option(df: DataFrame, role_col: str = "search_query") -> DataFrame:
    option = F.explode(F.array(F.lit(ALL_ROLES), F.col(role_col)))
    return df.select("*", option.alias("role_option")).where(F.col("role_option").isNotNull())


def role_options(store: DataFrame) -> DataFrame:
    """(position, role): 0 is 'All roles', then roles in code-point order."""
    roles = store.where(F.col("search_query").isNotNull()).select(F.col("search_query").alias("role")).distinct()
    numbered = roles.select(F.row_number().over(Window.orderBy("role")).cast("int").alias("position"), "role")
    first = store.sparkSession.createDataFrame([(0, ALL_ROLES)], "position int, role string")
    return first.unionByName(numbered)


def option_names(store: DataFrame) -> DataFrame:
    """(role_option): 'All roles' and every distinct non-NULL role, unordered."""
    roles = store.where(F.col("search_query").isNotNull()).select(F.col("search_query").alias("role_option")).distinct()
    return store.sparkSession.createDataFrame([(ALL_ROLES,)], "role_option string").unionByName(roles)


def distinct_count(df: DataFrame, keys: list[str], value: str, name: str) -> DataFrame:
    """Exact count of distinct non-NULL `value` per `keys`, skew-safe."""
    pairs = df.where(F.col(value).isNotNull()).select(*keys, value).distinct()
    return pairs.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))
