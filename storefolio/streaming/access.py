"""Streaming jobs that maintain the ``current_readers`` table, with one row per document.

Each micro-batch recomputes readers only for the documents it can affect, using only the groups with access to them.
"""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from storefolio.operators import changes, groups, permissions
from storefolio.operators.joins import broadcast_if_small
from storefolio.operators.permissions import Access
from storefolio.operators.ranking import last_per_key
from storefolio.session import checkpoint, run_concurrently
from storefolio.sources.keyed import KeyedTable
from storefolio.sources.schemas import SCHEMAS
from storefolio.sources.tables import Tables
from storefolio.streaming.sinks import start_foreach_batch

CURRENT_READERS = "current_readers"
CURRENT_DOCUMENTS = "current_documents"
INITIAL_READERS = "first_readers"
REVOCATIONS = "access_revocations"
GROUP_NESTING = "group_nesting"
GROUP_NESTING_SCHEMA = "group_name string, inner_group string"


@dataclass(frozen=True)
class _Rights:
    """Active grants, memberships and shares. ``nesting`` covers at least the group nesting in ``memberships``."""

    grants: DataFrame
    memberships: DataFrame
    users: DataFrame
    shares: DataFrame
    nesting: DataFrame

    @classmethod
    def stored(
        cls, source: Tables, memberships: DataFrame, nesting: DataFrame
    ) -> "_Rights":
        grants = permissions.folder_grants(source.read("library_folders"))
        shares = source.read("docs_perms")
        return cls(
            grants,
            memberships,
            source.read("site_users"),
            permissions.direct_shares(shares),
            nesting,
        )

    def without(self, revocations: DataFrame) -> "_Rights":
        revoked_grants = revocations.select(
            F.col("folder_path").alias("governing_folder"), "group_name"
        )
        return _Rights(
            self.grants.join(revoked_grants, revoked_grants.columns, "left_anti"),
            self.memberships.join(revocations, self.memberships.columns, "left_anti"),
            self.users,
            self.shares.join(
                permissions.direct_shares(revocations), self.shares.columns, "left_anti"
            ),
            self.nesting,
        )

    def folders_admitting(self, changed_groups: DataFrame) -> DataFrame:
        """Return each ``governing_folder`` that grants access to one of ``changed_groups`` or their ancestors."""
        affected_groups = groups.with_ancestor_groups(changed_groups, self.nesting)
        return self.grants.join(affected_groups, "group_name", "left_semi").select(
            "governing_folder"
        )

    def readers_of(self, documents: DataFrame, is_nesting_exact: bool) -> DataFrame:
        folders = documents.select("governing_folder").distinct()
        grants = checkpoint(self.grants.join(folders, "governing_folder", "left_semi"))
        granted_groups = broadcast_if_small(
            groups.with_descendant_groups(grants, self.nesting)
        )
        memberships = checkpoint(
            self.memberships.join(granted_groups, "group_name", "left_semi")
        )
        cohorts = groups.Cohorts.resolve(
            memberships, self.users, grants, self.nesting if is_nesting_exact else None
        )
        shares = self.shares.join(documents, "file_id", "left_semi")
        return Access(
            documents, grants, cohorts.members, cohorts.people, shares
        ).readers()


def refresh_permissions(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    checkpoint_dir: str,
    interval: str | None = "5 minutes",
    arrivals: DataFrame | None = None,
) -> list[StreamingQuery]:
    """Keep each document's readers up to date as group memberships are added.

    Every document starts with its direct shares. Each batch appends its new pairs to the group nesting table, then
    upserts the readers of documents whose folder grants access to a changed group or any of its ancestors.
    """
    source = Tables(spark, input_dir)
    target = Tables(spark, output_dir)
    documents_table, readers_table = _get_keyed_tables(target)
    if not readers_table.is_written():
        readers_table.replace(
            _initialize_access_tables(source, target, source.empty("site_groups"))
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        target.append("seen_memberships", batch_df, once_for=batch_id)
        target.append(
            GROUP_NESTING,
            groups.find_new_nested_pairs(
                target.read(GROUP_NESTING, GROUP_NESTING_SCHEMA), batch_df
            ),
            once_for=batch_id,
        )
        memberships = target.read("seen_memberships", batch_df.schema)
        rights = _Rights.stored(
            source, memberships, target.read(GROUP_NESTING, GROUP_NESTING_SCHEMA)
        )
        folders = broadcast_if_small(rights.folders_admitting(batch_df))
        affected_docs = checkpoint(
            target.read(documents_table.name).join(
                folders, "governing_folder", "left_semi"
            )
        )
        readers_table.upsert(
            rights.readers_of(affected_docs, is_nesting_exact=True),
            affected_docs.select("file_id"),
        )

    return [
        start_foreach_batch(
            arrivals or source.stream("site_groups"),
            process_batch,
            checkpoint_dir,
            interval,
        )
    ]


def follow_access_changes(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    checkpoint_dir: str,
    interval: str | None = "5 minutes",
    arrivals: DataFrame | None = None,
    revocations: DataFrame | None = None,
) -> list[StreamingQuery]:
    """Keep each document's readers up to date as access is revoked and files are added, moved or deleted.

    Starts from the stored permissions and consumes two tables in any order: ``library_changes`` (or ``arrivals``),
    using the latest change per file, and ``access_revocations`` (or ``revocations``). A revocation removes a share,
    membership or grant along with any duplicates. A folder that loses its last grant gives no one access.
    """
    source = Tables(spark, input_dir)
    target = Tables(spark, output_dir)
    documents_table, readers_table = _get_keyed_tables(target)
    if not readers_table.is_written():
        readers_table.replace(
            target.replace(
                INITIAL_READERS,
                _initialize_access_tables(source, target, source.read("site_groups")),
            )
        )
    change_feed = (arrivals or source.stream("library_changes")).select(
        "file_id",
        "full_name",
        *changes.CHANGE_ORDER,
        changes.leaves_a_document().alias("is_document"),
    )
    revocations = revocations or source.stream(REVOCATIONS)

    def apply_file_changes(file_changes: DataFrame, batch_id: int) -> None:
        target.append("seen_changes", file_changes, once_for=batch_id)
        ids = broadcast_if_small(file_changes.select("file_id").distinct())
        history = target.read("seen_changes", file_changes.schema).join(
            ids, "file_id", "left_semi"
        )
        current_docs = last_per_key(history, "file_id", changes.CHANGE_ORDER).where(
            "is_document"
        )
        folders = source.read("library_folders")
        documents_table.upsert(
            permissions.with_governing_folder(
                current_docs, "file_id", "full_name", folders
            ),
            ids,
        )

    def process_batch(events: DataFrame, batch_id: int) -> None:
        events = checkpoint(events)
        revoked = events.where(F.isnull("change_id")).select(revocations.columns)
        update_docs = partial(
            apply_file_changes,
            events.where(F.isnotnull("change_id")).select(change_feed.columns),
            batch_id,
        )
        run_concurrently(
            spark,
            [
                update_docs,
                partial(target.append, "seen_revocations", revoked, once_for=batch_id),
            ],
        )

        # Revocations only remove access, so the initial group nesting covers everything they can affect.
        initial_rights = _Rights.stored(
            source,
            source.read("site_groups"),
            target.read(GROUP_NESTING, GROUP_NESTING_SCHEMA),
        )
        group_folders = initial_rights.folders_admitting(
            revoked.where(F.isnotnull("member_name"))
        )
        folders = group_folders.union(revoked.select("folder_path"))
        affected_docs = target.read(documents_table.name).join(
            broadcast_if_small(folders), "governing_folder", "left_semi"
        )
        ids = checkpoint(
            affected_docs.select("file_id")
            .union(events.select("file_id").dropna())
            .distinct()
        )
        rights = initial_rights.without(
            target.read("seen_revocations", SCHEMAS[REVOCATIONS])
        )
        readers_table.upsert(
            rights.readers_of(
                checkpoint(documents_table.rows_of(ids)), is_nesting_exact=False
            ),
            ids,
        )

    return [
        start_foreach_batch(
            change_feed.unionByName(revocations, allowMissingColumns=True),
            process_batch,
            checkpoint_dir,
            interval,
        )
    ]


def current_readers(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return the reader lists maintained by ``refresh_permissions`` or ``follow_access_changes``."""
    return permissions.format_reader_lists(
        Tables(spark, output_dir).read(CURRENT_READERS)
    )


def access_changes(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return each current or removed document's readers, with lost and gained counts from ``follow_access_changes``."""
    target = Tables(spark, output_dir)
    empty_array = F.array().cast("array<string>")
    initial_readers = target.read(INITIAL_READERS, SCHEMAS[CURRENT_READERS]).toDF(
        "file_id", "first"
    )
    initial_emails = F.coalesce("first", empty_array)
    current_emails = F.coalesce("user_emails", empty_array)
    lost = F.array_except(initial_emails, current_emails)
    gained = F.array_except(current_emails, initial_emails)
    emails_by_metric = {
        "reader_count": current_emails,
        "lost_readers": lost,
        "gained_readers": gained,
    }
    return initial_readers.join(target.read(CURRENT_READERS), "file_id", "full").select(
        "file_id",
        F.isnotnull("user_emails").alias("is_current"),
        F.array_join(current_emails, ",").alias("user_emails"),
        *(
            F.size(emails).cast("bigint").alias(name)
            for name, emails in emails_by_metric.items()
        ),
    )


def _get_keyed_tables(target: Tables) -> list[KeyedTable]:
    return [
        KeyedTable(target, name, F.col("file_id"))
        for name in (CURRENT_DOCUMENTS, CURRENT_READERS)
    ]


def _initialize_access_tables(
    source: Tables, target: Tables, memberships: DataFrame
) -> DataFrame:
    """Write the source documents and the group nesting of ``memberships``, and return the resulting readers."""
    documents = permissions.resolve_governing_folders(
        source.read("docs_chunks"), source.read("library_folders")
    )
    tasks = [
        partial(_get_keyed_tables(target)[0].replace, documents),
        lambda: target.replace(
            GROUP_NESTING, groups.resolve_nested_groups(memberships).drop("depth")
        ),
    ]
    _, nesting = run_concurrently(source.spark, tasks)
    rights = _Rights.stored(source, memberships, nesting)
    return rights.readers_of(target.read(CURRENT_DOCUMENTS), is_nesting_exact=True)
