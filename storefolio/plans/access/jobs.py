"""Jobs that resolve and audit read access."""

from pyspark.sql import DataFrame, SparkSession

from storefolio.operators import groups, permissions
from storefolio.operators.permissions import Access
from storefolio.session import run_concurrently
from storefolio.sources.tables import Tables


def document_permissions(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Resolve folder grants, nested groups and direct shares into the emails of each document's readers.

    Writes each document's groups to ``docs_groups``, each group's emails to ``perms_groups`` and each document's
    reader list to ``doc_group_perms``. All three tables are overwritten so that revoked access is removed.
    """
    target = Tables.for_output(spark, output_dir)
    access = Access.resolve(Tables(spark, input_dir))

    def write_readers() -> DataFrame:
        return target.replace(
            "doc_group_perms",
            access.readers(target.replace("perms_groups", access.group_emails())),
        )

    def write_groups() -> DataFrame:
        return target.replace(
            "docs_groups", permissions.document_groups(access.documents, access.grants)
        )

    readers, _ = run_concurrently(spark, [write_readers, write_groups])
    return permissions.format_reader_lists(readers)


def document_groups(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find the groups that can read each document. A folder's explicit grants override inherited ones."""
    source = Tables(spark, input_dir)
    folders = source.read("library_folders")
    documents = permissions.resolve_governing_folders(
        source.read("docs_chunks"), folders
    )
    return permissions.document_groups(documents, permissions.folder_grants(folders))


def group_members(spark: SparkSession, input_dir: str) -> DataFrame:
    """List each group's direct users and their emails, including empty groups and users without an email."""
    source = Tables(spark, input_dir)
    return groups.group_members(source.read("site_groups"), source.read("site_users"))


def nested_group_members(spark: SparkSession, input_dir: str) -> DataFrame:
    """Expand nested groups, to any depth, into their member users."""
    source = Tables(spark, input_dir)
    return groups.nested_group_members(
        source.read("site_groups"), source.read("site_users")
    )


def permission_audit(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report whether each folder's permissions are unique or inherited, and which folder defines them."""
    return permissions.permission_audit(
        Tables(spark, input_dir).read("library_folders")
    )


def user_access_summary(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count the documents that each user can read, and those accessible only through a direct share."""
    source = Tables(spark, input_dir)
    return Access.resolve(source).per_user(source.read("site_users"))
