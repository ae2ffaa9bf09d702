"""Resolve direct and nested group memberships."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storefolio.functions.values import normalize_email
from storefolio.operators.joins import (
    broadcast_if_small,
    many_to_many_join,
    max_join_rows_per_key,
    tiled_join_if_skewed,
)
from storefolio.session import checkpoint, run_concurrently

MAX_GROUPS_PER_COHORT = 64

# The length of a SHA-256 digest in Base64.
MAX_COHORT_NAME_BYTES = 44


def direct_users(memberships: DataFrame, users: DataFrame) -> DataFrame:
    """Return distinct (``group_name``, ``login_name``) pairs with the directory's ``user_email``, if any."""
    directory = users.select("login_name", normalize_email("email").alias("user_email"))
    logins = _select_members(memberships, "user", "login_name")
    # The directory grows with the memberships, so broadcasting it would save little.
    return logins.join(directory.hint("merge"), "login_name", "left").select(
        "group_name", "login_name", "user_email"
    )


def group_members(memberships: DataFrame, users: DataFrame) -> DataFrame:
    """Return ``direct_users`` plus one row with null user columns for each group without direct users."""
    is_user = (F.col("member_kind") == "user") & F.isnotnull("member_name")
    empty_groups = (
        memberships.groupBy("group_name")
        .agg(F.count_if(is_user).alias("users"))
        .where("users = 0")
        .drop("users")
    )
    return direct_users(memberships, users).unionByName(
        empty_groups, allowMissingColumns=True
    )


def resolve_nested_groups(memberships: DataFrame) -> DataFrame:
    """Return all transitive (``group_name``, ``inner_group``) pairs with the shortest path length as ``depth``.

    Self-pairs are excluded. Each iteration doubles the depth covered: a shortest path longer than the current maximum
    depth starts with a shortest path of exactly that length, so only those paths are extended. The iteration count is
    logarithmic in the nesting depth, and cycles need no special handling because they never shorten a path.
    """
    return _closure(_select_members(memberships, "group", "inner_group"))


def find_new_nested_pairs(nesting: DataFrame, new_memberships: DataFrame) -> DataFrame:
    """Return the (``group_name``, ``inner_group``) pairs that ``new_memberships`` add to ``nesting``.

    ``nesting`` must be a complete transitive closure. A new path is an existing path followed by segments, each made
    of a new edge and an existing path. Only those segments are chained, so the cost scales with the additions.
    """
    pair_columns = ["group_name", "inner_group"]
    existing = nesting.select(pair_columns)
    new_edges = checkpoint(_select_members(new_memberships, "group", "inner_group"))
    if new_edges.isEmpty():
        return new_edges

    def join_paths(left: DataFrame, right: DataFrame) -> DataFrame:
        return many_to_many_join(
            left.toDF("group_name", "via"), right.toDF("via", "inner_group"), "via"
        ).select(pair_columns)

    def find_adjacent_paths(path_column: str, edge_column: str) -> DataFrame:
        endpoints = broadcast_if_small(
            new_edges.select(F.col(edge_column).alias(path_column))
        )
        return existing.join(endpoints, path_column, "left_semi").select(pair_columns)

    chains = _closure(
        new_edges.union(
            join_paths(new_edges, find_adjacent_paths("group_name", "inner_group"))
        ).distinct()
    ).select(pair_columns)
    paths = chains.union(
        join_paths(find_adjacent_paths("inner_group", "group_name"), chains)
    ).distinct()
    return paths.where(F.col("group_name") != F.col("inner_group")).join(
        existing, pair_columns, "left_anti"
    )


def _closure(steps: DataFrame) -> DataFrame:
    closure = checkpoint(
        steps.where(F.col("group_name") != F.col("inner_group")).withColumn(
            "depth", F.lit(1)
        )
    )
    max_depth = 1
    while True:
        frontier = closure.where(F.col("depth") == max_depth).select(
            "group_name", F.col("inner_group").alias("via")
        )
        outgoing = closure.withColumnRenamed("group_name", "via")
        if not (max_rows_per_key := max_join_rows_per_key(frontier, outgoing, "via")):
            return closure
        extended = tiled_join_if_skewed(
            frontier, outgoing, "via", max_rows_per_key
        ).where(F.col("group_name") != F.col("inner_group"))
        paths = closure.union(
            extended.select("group_name", "inner_group", F.col("depth") + max_depth)
        )
        closure = checkpoint(
            paths.groupBy("group_name", "inner_group").agg(
                F.min("depth").alias("depth")
            )
        )
        max_depth *= 2


def with_descendant_groups(groups: DataFrame, nesting: DataFrame) -> DataFrame:
    """Return the distinct ``group_name`` values of ``groups`` and all their descendants."""
    descendants = nesting.join(groups, "group_name", "left_semi").select("inner_group")
    return groups.select("group_name").union(descendants).distinct()


def with_ancestor_groups(groups: DataFrame, nesting: DataFrame) -> DataFrame:
    """Return the distinct ``group_name`` values of ``groups`` and all their ancestors."""
    ancestors = nesting.join(
        groups.select(F.col("group_name").alias("inner_group")).distinct(),
        "inner_group",
    )
    return ancestors.select("group_name").union(groups.select("group_name")).distinct()


def nested_group_members(memberships: DataFrame, users: DataFrame) -> DataFrame:
    """Return each group's direct and inherited users with their email address and minimum ``depth``."""
    direct = direct_users(memberships, users)
    inner_members = direct.withColumnRenamed("group_name", "inner_group")
    inherited = many_to_many_join(
        resolve_nested_groups(memberships), inner_members, "inner_group"
    ).drop("inner_group")
    paths = direct.withColumn("depth", F.lit(0)).unionByName(inherited)
    return paths.groupBy(direct.columns).agg(F.min("depth").alias("depth"))


@dataclass(frozen=True)
class Cohorts:
    """Users grouped into cohorts by their direct group memberships.

    Users in exactly the same groups have the same read access, so a group of a million users nested in every other
    group still needs only one row per group.
    """

    nesting: DataFrame  # as returned by resolve_nested_groups
    members: DataFrame  # group_name, cohort; with nested groups resolved
    people: DataFrame  # user_email, cohort

    @classmethod
    def resolve(
        cls,
        memberships: DataFrame,
        users: DataFrame,
        target_groups: DataFrame,
        nesting: DataFrame | None = None,
    ) -> "Cohorts":
        """Assign users with an email address to cohorts and find which ``target_groups`` contain each cohort.

        ``nesting`` is computed from the memberships if not provided.
        """
        direct = (
            direct_users(memberships, users)
            .select("user_email", "group_name")
            .dropna()
            .distinct()
        )

        def build_cohorts() -> tuple[DataFrame, DataFrame]:
            user_cohorts = checkpoint(_assign_cohorts(direct))
            direct_cohorts = user_cohorts.select(
                F.explode("groups").alias("group_name"), "cohort"
            )
            singletons = user_cohorts.where(F.isnull("groups"))
            if not singletons.isEmpty():
                direct_cohorts = direct_cohorts.union(
                    direct.join(singletons, "user_email").select(direct_cohorts.columns)
                )
            return user_cohorts.drop("groups"), checkpoint(direct_cohorts.distinct())

        jobs = [lambda: nesting or resolve_nested_groups(memberships), build_cohorts]
        nesting, (user_cohorts, direct_cohorts) = run_concurrently(
            users.sparkSession, jobs
        )
        target_nesting = nesting.join(target_groups, "group_name", "left_semi")
        inner_cohorts = direct_cohorts.toDF("inner_group", "cohort")
        inherited = tiled_join_if_skewed(
            target_nesting,
            inner_cohorts,
            "inner_group",
            max_join_rows_per_key(nesting, inner_cohorts, "inner_group"),
        )
        members = direct_cohorts.join(target_groups, "group_name", "left_semi").union(
            inherited.select(direct_cohorts.columns)
        )
        return cls(nesting, members.distinct(), user_cohorts)


def _assign_cohorts(direct_memberships: DataFrame) -> DataFrame:
    """Return each ``user_email`` with its ``cohort`` and direct ``groups``.

    To bound array size, a user in more than ``MAX_GROUPS_PER_COHORT`` groups gets a singleton cohort with null
    ``groups``. All downstream joins carry the cohort name, so it is the shorter of the cohort's JSON key and its digest.
    """
    group_rank = F.row_number().over(
        Window.partitionBy("user_email").orderBy("group_name")
    )
    groups = F.sort_array(F.collect_list("group_name"))
    is_singleton = F.count("*") > MAX_GROUPS_PER_COHORT
    # Group lists never contain null, so a singleton's key cannot collide with a group list.
    cohort_key = F.to_json(F.coalesce("groups", F.array(F.lit(None), "user_email")))
    digest = F.base64(F.unhex(F.sha2(cohort_key, 256)))
    name = F.when(
        F.octet_length(cohort_key) <= MAX_COHORT_NAME_BYTES, cohort_key
    ).otherwise(digest)
    return (
        direct_memberships.withColumn("place", group_rank)
        .where(F.col("place") <= MAX_GROUPS_PER_COHORT + 1)
        .groupBy("user_email")
        .agg(F.when(~is_singleton, groups).alias("groups"))
        .select("user_email", name.alias("cohort"), "groups")
    )


def _select_members(memberships: DataFrame, kind: str, name: str) -> DataFrame:
    members = memberships.where(
        (F.col("member_kind") == kind) & F.isnotnull("member_name")
    )
    return members.select("group_name", F.col("member_name").alias(name)).distinct()
