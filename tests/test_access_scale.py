"""Tests for access resolution: shuffle size, and correctness with skewed folders and edge-case rows.

All names and email addresses are synthetic.
"""

import hashlib
import re

import pytest
from pyspark.sql import functions as F

from storefolio.operators.groups import (
    MAX_COHORT_NAME_BYTES,
    MAX_GROUPS_PER_COHORT,
    Cohorts,
)
from storefolio.operators.joins import (
    PAIR_BLOCK_ROWS,
    find_hot_keys,
    lookup_with_hot_keys,
)
from storefolio.operators.permissions import Access
from storefolio.plans.access import jobs
from storefolio.sources.tables import Tables
from tests.helpers import (
    NO_BROADCAST_CONFIG,
    assert_matches_sql,
    to_multiset,
    chunk,
    get_final_plan,
    measure_shuffle_bytes,
    write_tables,
)


def make_incompressible_name(seed, length):
    """Return a deterministic pseudorandom name that compresses poorly."""
    return hashlib.shake_128(str(seed).encode()).hexdigest(length // 2)


def test_reader_lists_are_shuffled_once(spark, tmp_path, configure):
    configure(NO_BROADCAST_CONFIG)
    n_folders = 10
    emails = [f"{make_incompressible_name(i, 400)}@stores.example" for i in range(500)]
    input_dir = write_tables(
        tmp_path,
        docs_chunks=[chunk(i, f"f{i}", f"store-{i}/a.pdf") for i in range(n_folders)],
        library_folders=[(f"store-{i}", ["office"]) for i in range(n_folders)],
        site_groups=[("office", "user", f"u{i}") for i in range(len(emails))],
        site_users=[(f"u{i}", None, email) for i, email in enumerate(emails)],
    )
    permissions_df, shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: jobs.document_permissions(spark, input_dir)
    )
    assert_matches_sql(permissions_df, input_dir, "document_permissions")
    assert shuffle_bytes < 2.5 * n_folders * sum(map(len, emails))


@pytest.mark.parametrize("most", [1, 10])
def test_hot_key_lookup_uses_skew_join_and_matches_left_join(spark, configure, most):
    size_settings = (
        "skewJoin.skewedPartitionThresholdInBytes",
        "advisoryPartitionSizeInBytes",
    )
    configure(
        NO_BROADCAST_CONFIG
        | {f"spark.sql.adaptive.{setting}": "10k" for setting in size_settings}
    )
    key_expr = "CASE WHEN id % 2 = 0 THEN 0 WHEN id % 4 = 1 THEN id % 500 END AS key"
    df = spark.range(40_000, numPartitions=8).selectExpr(key_expr, "id")
    lookup_df = df.where("NOT key <=> 5").groupBy("key").agg(F.max("id").alias("last"))
    hot_keys_df = find_hot_keys(df, "key", most)
    assert [row.key for row in hot_keys_df.collect()] == [0, None][:most]
    joined_df = lookup_with_hot_keys(df, lookup_df, "key", hot_keys_df)
    assert "skew=true" in get_final_plan(joined_df)
    assert to_multiset(joined_df.collect()) == to_multiset(
        df.join(lookup_df, "key", "left").collect()
    )


@pytest.mark.parametrize("name", ["document_permissions", "user_access_summary"])
def test_access_matches_sql_with_skewed_folders_and_edge_cases(
    spark, tmp_path, configure, name
):
    configure(NO_BROADCAST_CONFIG)
    paths = ["open/a.pdf", "closed/a.pdf", "unlisted/a.pdf", None] * (
        PAIR_BLOCK_ROWS + 1
    )
    paths += [
        "open/own/a.pdf",
        "open/own/",
        "open//a.pdf",
        "/open/a.pdf",
        "unlisted/own/a\n/b.pdf",
        "open",
        "",
    ]
    chunks = [chunk(i, f"f{i}", path) for i, path in enumerate(paths)]
    shared_with = ("ADA@stores.example", "guest@other.example", "", None)
    input_dir = write_tables(
        tmp_path,
        docs_chunks=[
            *chunks,
            *chunks[:8],
            chunk(9001, "f0", None),
            chunk(9002, "f4", "a.pdf"),
            chunk(9003, "", "a"),
        ],
        library_folders=[
            ("open", ["office", "office", None]),
            ("open/own", ["team"]),
            ("unlisted/own", ["team", "gone"]),
            ("closed", []),
        ],
        site_groups=[
            ("office", "user", "ada"),
            ("office", "group", "team"),
            ("team", "user", "bo"),
        ]
        * 2,
        site_users=[
            ("ada", "Ada", "Ada@stores.example"),
            ("bo", "Bo", "bo@stores.example"),
            ("cy", "Cy", None),
        ],
        docs_perms=[
            (f"f{i}", email)
            for i in range(0, len(paths) + 9, 3)
            for email in shared_with
        ]
        * 2,
    )
    assert_matches_sql(getattr(jobs, name)(spark, input_dir), input_dir, name)


def test_access_summary_skips_cohort_join_for_empty_folders(spark, tmp_path, configure):
    configure(NO_BROADCAST_CONFIG)
    n_teams = 200
    paths = [make_incompressible_name(i, 200) for i in range(500)]
    input_dir = write_tables(
        tmp_path,
        docs_chunks=[chunk(1, "f", f"{paths[0]}/a.pdf")],
        library_folders=[(path, ["everyone"]) for path in paths],
        site_groups=[
            row
            for n in range(n_teams)
            for row in [
                ("everyone", "group", f"team{n}"),
                (f"team{n}", "user", f"u{n}"),
            ]
        ],
        site_users=[(f"u{n}", None, f"u{n}@stores.example") for n in range(n_teams)],
        docs_perms=[("f", "u1@stores.example"), ("f", "guest@other.example")],
    )
    rows, shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: jobs.user_access_summary(spark, input_dir).collect()
    )
    assert to_multiset(row[1:] for row in rows) == {
        (True, 1, 0): n_teams,
        (False, 1, 1): 1,
    }
    assert shuffle_bytes < 10 * n_teams * len(paths)


def test_counts_shuffle_folder_cohort_pairs_once_and_ignore_duplicate_grants(
    spark, tmp_path, configure
):
    configure(NO_BROADCAST_CONFIG)
    paths = ["open/a.pdf", "open/b.pdf", "closed/a.pdf", None]
    shared_with = (
        "ADA@stores.example",
        "ada@stores.example",
        "guest@other.example",
        "",
        None,
    )
    input_dir = write_tables(
        tmp_path,
        docs_chunks=[chunk(i, f"f{i}", path) for i, path in enumerate(paths)] * 2,
        library_folders=[("open", ["office", "team", None]), ("closed", [])] * 2,
        site_groups=[
            ("office", "user", "ada"),
            ("team", "user", "ada"),
            ("team", "user", "bo"),
        ]
        * 2,
        site_users=[
            (login, None, f"{login}@stores.example") for login in ("ada", "bo", "cy")
        ],
        docs_perms=[
            (file_id, email)
            for file_id in ("f0", "f2", "f3", "unknown")
            for email in shared_with
        ],
    )
    source = Tables(spark, input_dir)
    access = Access.resolve(source)
    per_user_df = access.per_user(source.read("site_users"))
    per_document_df = access.reader_counts()
    assert sorted(per_user_df.collect()) == [
        ("ada@stores.example", True, 4, 2),
        ("bo@stores.example", True, 2, 0),
        ("cy@stores.example", True, 0, 0),
        ("guest@other.example", False, 3, 3),
    ]
    assert sorted(per_document_df.collect()) == [
        ("f0", 3),
        ("f1", 2),
        ("f2", 2),
        ("f3", 2),
    ]
    for counts_df in (per_user_df, per_document_df):
        assert (
            len(
                re.findall(
                    r"- Exchange hashpartitioning\(governing_folder.*REPARTITION",
                    get_final_plan(counts_df),
                )
            )
            == 1
        )


def test_cohort_names_are_bounded_and_unique_per_group_set(spark):
    long_name = "long" * 20
    many_groups = [f"g{i:03}" for i in range(MAX_GROUPS_PER_COHORT + 2)]
    groups_by_login = {
        "ada": ["a", "b"],
        "bo": ["b", "a", "a", None],
        "cy": ['a","b'],
        "di": [""],
        "ed": [f"{long_name}1"],
        "flo": [f"{long_name}2"],
        "gil": many_groups,
        "hal": many_groups[:-1],
        "ike": many_groups[:-2],
        "jo": ["gil@stores.example"],
    }
    rows = [
        (group, "user", login)
        for login, groups in groups_by_login.items()
        for group in groups
    ]
    memberships_df = spark.createDataFrame(
        rows, "group_name string, member_kind string, member_name string"
    )
    users_df = spark.createDataFrame(
        [(login, f"{login}@stores.example") for login in groups_by_login],
        ["login_name", "email"],
    )
    cohorts = Cohorts.resolve(
        memberships_df, users_df, memberships_df.select("group_name")
    )
    group_members = (
        cohorts.members.join(cohorts.people, "cohort").drop("cohort").collect()
    )
    assert to_multiset(group_members) == to_multiset(
        {
            (group, f"{login}@stores.example")
            for group, _, login in rows
            if group is not None
        }
    )
    cohort_names = {row.cohort for row in cohorts.people.collect()}
    assert (
        len(cohort_names) == len(groups_by_login) - 1
        and max(map(len, cohort_names)) <= MAX_COHORT_NAME_BYTES
    )
