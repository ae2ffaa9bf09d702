"""Declared schemas of the stored tables. Input schemas are never inferred."""

SCHEMAS = {
    # File changes in the document library that are not synced yet.
    "library_changes": (
        "change_id bigint, file_id string, full_name string, modified_at timestamp_ntz, is_deleted boolean, "
        "content binary"
    ),
    # Read grants per folder: null inherits from the parent, and an empty list grants no access.
    "library_folders": "folder_path string, granted_groups array<string>",
    # One row per group and member; a member is a user or another group.
    "site_groups": "group_name string, member_kind string, member_name string",
    "site_users": "login_name string, display_name string, email string",
    # Read access granted directly to a user.
    "docs_perms": "file_id string, user_email string",
    # Resolved permissions, stored alongside the chunk index.
    "access_documents": "file_id string, governing_folder string",
    "access_grants": "governing_folder string, group_name string",
    "access_members": "group_name string, cohort string",
    "access_people": "user_email string, cohort string",
    "access_shares": "file_id string, user_email string",
    "access_places": "folder string, governing_folder string",
    "access_placements": "file_id string, folder string, governing_folder string, is_moved boolean",
    # Each row revokes a share (file_id, user_email), a membership (group_name, member_kind, member_name)
    # or a folder grant (folder_path, group_name). The other columns are null.
    "access_revocations": (
        "file_id string, user_email string, folder_path string, group_name string, member_kind string, "
        "member_name string"
    ),
    # Staging table, hash registry and chunks for the synced files.
    "staged_files": "relative_path string, last_modified timestamp_ntz, text string",
    "file_hashes": "doc_id string, sha256 string",
    "docs_chunks": (
        "chunk_id bigint, library_name string, metadata string, chunk_index int, chunk string, "
        "ingested_at timestamp_ntz, embedding array<float>"
    ),
    "library_files": (
        "full_name string, folder string, file_name string, size_bytes bigint, sha256 string, content binary"
    ),
    "decode_failures": "file_id string, full_name string, modified_at timestamp_ntz, reason string",
    # The two append-only landing tables.
    "doc_classify_raw": (
        "file_id string, file_name string, staged_file_path string, doc_type string, classify_label string, "
        "classify_ts timestamp_ntz"
    ),
    "doc_extract_raw": (
        "file_id string, file_name string, relative_path string, doc_type string, extracted string, scores string, "
        "extract_error string, model_version string, extract_ts timestamp_ntz"
    ),
    "search_requests": "request_id bigint, service_name string, body string, embedding array<float>",
    "questions": "question_id bigint, question string, user_email string, embedding array<float>",
    # Plain-language search queries, with excerpts that previous users found helpful.
    "concept_requests": "request_id bigint, query string, store_number string, helpful_excerpts array<string>",
    # Reports received as letters, and values manually entered from mailed or staged letters.
    "mailed_letters": "letter_id bigint, doc_type string, text string",
    "letter_reviews": (
        "review_id bigint, letter_id bigint, relative_path string, field_name string, finding_index int, value string"
    ),
    "task_history": (
        "run_id bigint, task_name string, scheduled_time timestamp_ntz, completed_time timestamp_ntz, state string, "
        "error_code string, error_message string"
    ),
    # Tables maintained by streaming jobs. The first column of each is its unique key.
    "current_readers": "file_id string, user_emails array<string>",
    "current_documents": "file_id string, governing_folder string",
    "store_risk": "store_number string, total_docs bigint, high_severity_docs bigint",
}
