"""As-of joins: each fact meets the state of its entity at the fact's time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def as_of_join(
    facts: DataFrame, versions: DataFrame, key: str, at: str, since: str, columns: list[str], first_if_earlier: bool = False
) -> DataFrame:
    """Add ``columns`` of the version valid for each fact: of its ``key``, the
    one with the greatest ``since`` not after ``at``.

    The versions of a key travel as one sorted array, so each fact stays one
    row however many versions there are, and a hot key is dealt out like in any
    join. A fact before every version gets NULLs, or the first version's values
    with ``first_if_earlier``; one without a match or a time gets NULLs. Of
    versions with the same ``since`` the greatest by ``columns`` counts.
    """
    packed = versions.groupBy(F.col(key).alias("_key")).agg(
        F.array_sort(F.collect_list(F.struct(F.col(since).alias("since"), *columns))).alias("_versions")
    )
    past = F.element_at(F.filter("_versions", lambda v: v["since"] <= F.col(at)), -1)
    past = F.when(F.exists("_versions", lambda v: v["since"] <= F.col(at)), past)
    if first_if_earlier:
        ties = F.filter("_versions", lambda v: v["since"] == F.element_at("_versions", 1)["since"])
        past = F.coalesce(past, F.when(F.col(at).isNotNull(), F.element_at(ties, -1)))
    joined = facts.join(packed, facts[key] == packed["_key"], "left").withColumn("_state", past)
    return joined.select(*facts.columns, *[F.col(f"_state.{c}").alias(c) for c in columns])
