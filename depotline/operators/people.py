"""The person dimension and role lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PERSON_COLUMNS = ("name", "org_l1", "org_l2", "team")


def person_dimension(staff: DataFrame, columns: tuple[str, ...] = PERSON_COLUMNS) -> DataFrame:
    """One row per exact ``employee_no``, taken from its primary assignment if any, else another.

    Within the candidates the latest ``modified_at`` wins, then the largest ``id``. ``max_by``
    over a struct ordering aggregates partially on the map side, so a heavily repeated employee
    number is not gathered into one task.
    """
    rank = F.struct(
        F.when(F.col("is_primary"), F.lit(1)).otherwise(F.lit(0)).alias("p"),
        F.col("modified_at").alias("m"),
        F.col("id").alias("i"),
    )
    chosen = F.max_by(F.struct(*[F.col(c) for c in columns]), rank).alias("_p")
    return (
        staff.where(F.col("employee_no").isNotNull())
        .groupBy("employee_no")
        .agg(chosen)
        .select("employee_no", *[F.col(f"_p.{c}").alias(c) for c in columns])
    )


def lookup_roles(
    fact: DataFrame, people: DataFrame, roles: dict[str, str], columns: dict[str, str]
) -> DataFrame:
    """Left-join the person dimension once per role.

    ``roles`` maps a role prefix to the fact column holding the employee number; ``columns``
    maps a person column to the suffix of the added column, e.g. ``{"team": "team"}`` adds
    ``<role>_team``. Unmatched or NULL roles give NULLs.
    """
    out = fact
    for role, role_col in roles.items():
        dim = people.select(
            F.col("employee_no").alias(f"_{role}_no"),
            *[F.col(src).alias(f"{role}_{suffix}") for src, suffix in columns.items()],
        )
        out = out.join(dim, out[role_col] == dim[f"_{role}_no"], "left").drop(f"_{role}_no")
    return out
