"""Resolve read permissions for documents.

A folder's explicit grants override inherited ones, so all documents under one governing folder have the same group
readers, just as all users in one cohort have the same permissions. Access is resolved at the folder and cohort level,
and is only expanded to documents and users when the output requires reader lists.
"""

from dataclasses import dataclass, fields, replace
from functools import partial
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storefolio.functions.paths import ancestor_folders
from storefolio.functions.values import normalize_email
from storefolio.operators.groups import Cohorts
from storefolio.operators.identity import get_chunked_documents
from storefolio.operators.joins import (
    find_hot_keys,
    skew_safe_lookup,
    lookup_with_hot_keys,
    many_to_many_join,
)
from storefolio.session import checkpoint, run_concurrently
from storefolio.sources.tables import Tables


def _folders_with_grants(folders: DataFrame) -> DataFrame:
    groups = F.array_distinct(F.array_compact("granted_groups")).alias("groups")
    return folders.where(F.isnotnull("granted_groups")).select(
        F.col("folder_path").alias("governing_folder"), groups
    )


def _with_granting_ancestors(
    df: DataFrame, path: Column, folders: DataFrame
) -> DataFrame:
    """Explode to one row per ancestor folder of ``path`` and left join each ancestor's explicit grants.

    Ancestor paths are prefixes of one another, so the maximum path is the nearest ancestor.
    """
    ancestors = df.withColumn("ancestor", F.explode_outer(ancestor_folders(path)))
    # Force a sort-merge join: paths compress so well that Spark would broadcast even a table of a million folders.
    grants = _folders_with_grants(folders).hint("merge")
    return ancestors.join(
        grants, F.col("ancestor") == F.col("governing_folder"), "left"
    )


def permission_audit(folders: DataFrame) -> DataFrame:
    """Return each folder's permission state (unique or inherited), governing folder and number of granted groups."""
    state = F.when(F.isnull("granted_groups"), "inherited").otherwise("unique")
    folder_states = folders.select("folder_path", state.alias("permission_state"))
    return (
        _with_granting_ancestors(
            folder_states, F.concat("folder_path", F.lit("/")), folders
        )
        .groupBy("folder_path", "permission_state")
        .agg(
            F.max("governing_folder").alias("governing_folder"),
            F.coalesce(F.max_by(F.size("groups"), "governing_folder"), F.lit(0))
            .cast("bigint")
            .alias("group_count"),
        )
    )


def resolve_governing_folders(chunks: DataFrame, folders: DataFrame) -> DataFrame:
    """Map each ``file_id`` to the ``governing_folder`` of its latest path, or null if there is none."""
    latest_folder = F.max_by(
        chunk_folder(), F.when(F.isnotnull("full_name"), F.col("chunk_id"))
    )
    documents = (
        get_chunked_documents(chunks)
        .groupBy("file_id")
        .agg(latest_folder.alias("folder"))
    )
    return with_governing_folder(documents, "file_id", "folder", folders)


def with_governing_folder(
    df: DataFrame, key_col: str, path_col: str, folders: DataFrame
) -> DataFrame:
    """Map each ``key_col`` value to the nearest ancestor of ``path_col`` with explicit grants, or null."""
    candidates = _with_granting_ancestors(df, F.col(path_col), folders)
    return candidates.groupBy(key_col).agg(
        F.max("governing_folder").alias("governing_folder")
    )


def folder_grants(folders: DataFrame) -> DataFrame:
    """Return the distinct (``governing_folder``, ``group_name``) grants."""
    return _folders_with_grants(folders).select(
        "governing_folder", F.explode("groups").alias("group_name")
    )


def direct_shares(shares: DataFrame) -> DataFrame:
    """Return the distinct (``file_id``, ``user_email``) shares, lowercasing emails and dropping unusable ones."""
    return (
        shares.select("file_id", normalize_email("user_email").alias("user_email"))
        .dropna()
        .distinct()
    )


def document_groups(documents: DataFrame, grants: DataFrame) -> DataFrame:
    """Return the groups that can read each document, with the governing folder that grants the access."""
    return documents.join(grants, "governing_folder").select(
        "file_id", "group_name", "governing_folder"
    )


def format_reader_lists(readers: DataFrame) -> DataFrame:
    """Format each reader list as a comma-separated string and add ``reader_count``."""
    return readers.select(
        "file_id",
        F.array_join("user_emails", ",").alias("user_emails"),
        F.size("user_emails").cast("bigint").alias("reader_count"),
    )


def chunk_folder() -> Column:
    """Extract the folder, with trailing slash, from a chunk's ``full_name``; null if ``file_id`` is null or empty."""
    return F.when(
        F.col("file_id") != "",
        F.regexp_extract(F.coalesce("full_name", F.lit("")), "(?s)^.*/", 0),
    )


@dataclass(frozen=True)
class _AccessTables:
    """Base class that stores each DataFrame field as the table ``access_<field name>``."""

    @classmethod
    def load(cls, tables: Tables) -> Self:
        """Load the tables written by ``save``."""
        return cls(*(tables.read(f"access_{field.name}") for field in fields(cls)))

    def save(self, tables: Tables) -> Self:
        """Overwrite the tables so that revoked access is removed, and return an instance backed by them."""
        writes = (
            partial(tables.replace, f"access_{field.name}", getattr(self, field.name))
            for field in fields(self)
        )
        return type(self)(*run_concurrently(tables.spark, writes))


@dataclass(frozen=True)
class Places(_AccessTables):
    """Folder locations of chunks, used to resolve access per folder instead of per document.

    ``is_moved`` is true when a document has chunks in a folder but its latest path has a different governing folder.
    """

    places: DataFrame  # folder, governing_folder
    placements: DataFrame  # file_id, folder, the document's governing_folder, is_moved

    @classmethod
    def resolve(cls, chunks: DataFrame, folders: DataFrame) -> "Places":
        """Resolve the folder locations of ``chunks``."""
        return cls.of_paths(get_chunked_documents(chunks), folders)

    @classmethod
    def of_paths(cls, paths: DataFrame, folders: DataFrame) -> "Places":
        """Resolve the folders of each ``file_id``, taking the ``full_name`` with the highest ``chunk_id`` as latest."""
        recency = F.when(F.isnotnull("full_name"), F.col("chunk_id")).alias("recency")
        paths = checkpoint(
            paths.select("file_id", chunk_folder().alias("folder"), recency)
        )
        places = with_governing_folder(
            paths.select("folder").distinct(), "folder", "folder", folders
        )
        documents = (
            skew_safe_lookup(paths, places, "folder")
            .groupBy("file_id")
            .agg(
                F.max_by("governing_folder", "recency").alias("governing_folder"),
                F.collect_set(
                    F.struct("folder", F.col("governing_folder").alias("own"))
                ).alias("folders"),
            )
        )
        is_moved = ~F.col("own").eqNullSafe(F.col("governing_folder"))
        placements = documents.select("*", F.inline("folders"))
        return cls(
            places,
            placements.select(
                "file_id", "folder", "governing_folder", is_moved.alias("is_moved")
            ),
        )


@dataclass(frozen=True)
class Access(_AccessTables):
    """The tables used to derive read access."""

    documents: DataFrame  # file_id, governing_folder
    grants: DataFrame  # governing_folder, group_name
    members: DataFrame  # group_name, cohort
    people: DataFrame  # user_email, cohort
    shares: DataFrame  # file_id, user_email

    @classmethod
    def resolve(cls, source: Tables, chunks: DataFrame | None = None) -> "Access":
        """Resolve access from the synced folders, groups, users and shares. ``chunks`` defaults to the synced table."""
        folders = source.read("library_folders")
        grants = folder_grants(folders)
        actions = [
            lambda: checkpoint(
                resolve_governing_folders(chunks or source.read("docs_chunks"), folders)
            ),
            lambda: Cohorts.resolve(
                source.read("site_groups"), source.read("site_users"), grants
            ),
        ]
        documents, cohorts = run_concurrently(source.spark, actions)
        return cls(
            documents,
            grants,
            cohorts.members,
            cohorts.people,
            direct_shares(source.read("docs_perms")),
        )

    def only_for(self, users: DataFrame) -> "Access":
        """Filter access to the ``user_email`` values in ``users``."""
        return replace(
            self,
            people=self.people.join(users, "user_email", "left_semi"),
            shares=self.shares.join(users, "user_email", "left_semi"),
        )

    def only_to(self, documents: DataFrame) -> "Access":
        """Filter access to ``documents`` (``file_id``, ``governing_folder``), keeping all of their readers."""
        grants = self.grants.join(
            documents.select("governing_folder").distinct(),
            "governing_folder",
            "left_semi",
        )
        members = self.members.join(grants, "group_name", "left_semi")
        return Access(
            documents,
            grants,
            members,
            self.people,
            self.shares.join(documents, "file_id", "left_semi"),
        )

    def group_emails(self) -> DataFrame:
        """Expand group memberships to (``group_name``, ``user_email``) pairs."""
        return many_to_many_join(self.members, self.people, "cohort").drop("cohort")

    def readers(self, group_emails: DataFrame | None = None) -> DataFrame:
        """Return the sorted, distinct ``user_emails`` per ``file_id``, reusing ``group_emails`` if provided."""
        by_folder = self._folder_readers(group_emails)
        hot_keys = find_hot_keys(self.documents, "governing_folder")
        return self._with_readers(self.documents, by_folder, hot_keys).select(
            "file_id", "user_emails"
        )

    def audiences(self, places: "Places") -> DataFrame:
        """Return the ``user_emails`` that can read the chunks in each ``folder``.

        Rows with a null ``file_id`` hold the folder default. Other rows override it for that document's chunks.
        """
        moved = places.placements.where("is_moved")
        shared = places.placements.where("NOT is_moved").join(
            self.shares, "file_id", "left_semi"
        )
        locations = places.places.unionByName(
            moved.unionByName(shared), allowMissingColumns=True
        )
        readers = self._with_readers(locations, self._folder_readers(None))
        return readers.where(F.col("is_moved") | (F.size("user_emails") > 0)).select(
            "folder", "file_id", "user_emails"
        )

    def reader_counts(self) -> DataFrame:
        """Return the ``reader_count`` per ``file_id`` without materializing reader lists."""
        cohort_sizes = self.people.groupBy("cohort").count()
        folder_cohorts = replace(
            self,
            members=skew_safe_lookup(self.members, cohort_sizes, "cohort", "inner"),
        )._folder_cohorts()
        by_folder = (
            folder_cohorts.distinct()
            .groupBy("governing_folder")
            .agg(F.sum("count").alias("grouped"))
        )
        by_file = (
            self._share_only_readers(folder_cohorts)
            .groupBy("file_id")
            .agg(F.count("*").alias("shared"))
        )
        reader_count = F.zeroifnull("grouped") + F.zeroifnull("shared")
        return self._per_document(by_folder, by_file).select(
            "file_id", reader_count.alias("reader_count")
        )

    def per_user(self, users: DataFrame) -> DataFrame:
        """Count the readable and direct-share-only documents of each user who is in the directory or has access."""
        doc_counts = self.documents.groupBy("governing_folder").count()
        # Join the counts before the grants fan out by cohort. This also drops folders without documents.
        folder_cohorts = replace(
            self,
            grants=skew_safe_lookup(
                self.grants, doc_counts, "governing_folder", "inner"
            ),
        )._folder_cohorts()
        by_cohort = (
            folder_cohorts.distinct()
            .groupBy("cohort")
            .agg(F.sum("count").alias("grouped"))
        )
        via_group = skew_safe_lookup(self.people, by_cohort, "cohort", "inner")
        via_share = self._share_only_readers(folder_cohorts).select(
            "user_email", F.lit(True).alias("shared")
        )
        directory = users.select(
            normalize_email("email").alias("user_email"), F.lit(True).alias("listed")
        ).dropna()
        combined = via_group.unionByName(
            via_share, allowMissingColumns=True
        ).unionByName(directory, allowMissingColumns=True)
        return combined.groupBy("user_email").agg(
            (F.count("listed") > 0).alias("in_directory"),
            (F.zeroifnull(F.sum("grouped")) + F.count("shared")).alias("readable_docs"),
            F.count("shared").alias("direct_only_docs"),
        )

    def _folder_readers(self, group_emails: DataFrame | None) -> DataFrame:
        user_grants = many_to_many_join(
            self.grants, group_emails or self.group_emails(), "group_name"
        )
        return user_grants.groupBy("governing_folder").agg(
            F.sort_array(F.collect_set("user_email")).alias("grouped")
        )

    def _with_readers(
        self, df: DataFrame, by_folder: DataFrame, hot_keys: DataFrame | None = None
    ) -> DataFrame:
        by_file = self.shares.groupBy("file_id").agg(
            F.sort_array(F.collect_set("user_email")).alias("shared")
        )
        all_readers = F.sort_array(F.array_union("grouped", "shared"))
        empty_array = F.array().cast("array<string>")
        joined = replace(self, documents=df)._per_document(by_folder, by_file, hot_keys)
        return joined.withColumn(
            "user_emails", F.coalesce(all_readers, "grouped", "shared", empty_array)
        )

    def _folder_cohorts(self) -> DataFrame:
        """Return (``governing_folder``, ``cohort``) pairs, with one row for each group that grants the access.

        Different groups are processed in different tasks, so deduplicating before the shuffle would only waste memory.
        """
        cohort_grants = many_to_many_join(self.grants, self.members, "group_name").drop(
            "group_name"
        )
        return cohort_grants.repartition("governing_folder", "cohort")

    def _share_only_readers(self, folder_cohorts: DataFrame) -> DataFrame:
        """Return the (``file_id``, ``user_email``) pairs that have a direct share but no group access.

        ``folder_cohorts`` must include the non-null ``count`` column that the caller sums. An anti join would prune
        that column, causing the folder-cohort pairs to be computed and shuffled a second time.
        """
        shares = self.shares.join(self.documents, "file_id").join(
            self.people, "user_email", "left"
        )
        return shares.join(
            folder_cohorts, ["governing_folder", "cohort"], "left"
        ).where(F.isnull("count"))

    def _per_document(
        self,
        by_folder: DataFrame,
        by_file: DataFrame,
        hot_keys: DataFrame | None = None,
    ) -> DataFrame:
        documents = self.documents.join(by_file, "file_id", "left")
        if hot_keys is None:
            return skew_safe_lookup(documents, by_folder, "governing_folder")
        return lookup_with_hot_keys(documents, by_folder, "governing_folder", hot_keys)
