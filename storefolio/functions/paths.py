"""Column expressions for document library paths, registry ids and staged paths.

A file with id ``A1`` at ``store-7/Incidents/fall.pdf`` has the registry id ``A1-fall.pdf`` and is staged as
``A1_fall.pdf``.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from storefolio.functions.columns import ColumnOrName, as_column
from storefolio.functions.text import any_of_pattern, empty_to_null


def file_name(path: ColumnOrName) -> Column:
    """Return the basename of the path; null if the path is empty or ends with a slash."""
    return empty_to_null(F.substring_index(path, "/", -1))


def parent_folder(path: ColumnOrName) -> Column:
    """Return the parent folder path, or an empty string if the path has no slash."""
    return F.regexp_extract(path, r"(?s)^(.*)/", 1)


def ancestor_folders(path: ColumnOrName) -> Column:
    """Return the paths of all ancestor folders, outermost first."""
    slashes = F.regexp_extract_all(path, F.lit("/"), 0)
    return F.transform(
        slashes,
        lambda slash, index: F.call_function("substring_index", path, slash, index + 1),
    )


def has_extension(path: ColumnOrName, extensions: Iterable[str]) -> Column:
    """Check whether the path ends with a dot followed by one of ``extensions``, ignoring ASCII case."""
    return as_column(path).rlike(rf"(?i)\.{any_of_pattern(extensions)}\z")


def registry_id(file_id: ColumnOrName, path: ColumnOrName) -> Column:
    """Build a registry id of the form ``<file_id>-<file_name>``."""
    return F.concat(file_id, F.lit("-"), file_name(path))


def file_id_from_registry_id(doc_id: ColumnOrName) -> Column:
    """Extract the file id from a registry id: everything before the first hyphen."""
    return F.substring_index(doc_id, "-", 1)


def staged_path(doc_id: ColumnOrName) -> Column:
    """Convert a registry id to a staged path by replacing only its first hyphen with an underscore."""
    return F.regexp_replace(doc_id, "^([^-]*)-", "$1_")
