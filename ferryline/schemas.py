"""Table schemas, key columns, and step and batch codes."""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    ByteType,
    DataType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
TIME = TimestampNTZType()
FLAG = BooleanType()
TINY = ByteType()
INT = IntegerType()
LONG = LongType()

BLOB_KEY = ["table_name", "stream_id"]
RUN_TABLE_KEY = ["run_id", "table_name"]
STAGED_BLOB_KEY = [*RUN_TABLE_KEY, "stream_id"]
VERSION_KEY = [*BLOB_KEY, "modified_on"]
TABLE_STEP_KEY = ["table_name", "step_number"]
TABLE_BATCH_KEY = [*TABLE_STEP_KEY, "batch_number"]
STEP_KEY = ["run_id", *TABLE_STEP_KEY]
BATCH_KEY = ["run_id", *TABLE_BATCH_KEY]
TOMBSTONE_KEY = ["table_name", "blob_id", "deleted_on"]

# Join and grouping keys. Spark sorts much faster when the first column is an ID.
BLOB_KEY_ID_FIRST = ["stream_id", "table_name"]
VERSION_KEY_ID_FIRST = [*BLOB_KEY_ID_FIRST, "modified_on"]

# Extract step numbers. Errors raised before or outside any step are logged as step 0.
SETUP_STEP = 0
ROOTS_STEP = 1
PARENTS_STEP = 2
CHILDREN_STEP = 3
COPY_STEPS = (ROOTS_STEP, PARENTS_STEP, CHILDREN_STEP)

# Sentinel batch numbers for step summaries and table failures in the progress log.
SUMMARY_BATCH, FAILURE_BATCH = 0, 999999

FILE_FLAGS = [
    "is_directory",
    "is_offline",
    "is_hidden",
    "is_readonly",
    "is_archive",
    "is_system",
    "is_temporary",
]
_FILE_FIELDS = dict(
    file_stream=BinaryType(),
    name=TEXT,
    path_locator=TEXT,
    parent_path_locator=TEXT,
    creation_time=TIME,
    last_write_time=TIME,
    last_access_time=TIME,
    **dict.fromkeys(FILE_FLAGS, FLAG),
)
FILE_COLUMNS = list(_FILE_FIELDS)
FILE_ATTRIBUTES = [column for column in FILE_COLUMNS if column != "file_stream"]

_CONFIG_SETTING_FIELDS = dict(
    table_name=TEXT,
    source_database=TEXT,
    source_schema=TEXT,
    source_table=TEXT,
    target_database=TEXT,
    target_schema=TEXT,
    target_table=TEXT,
    metadata_database=TEXT,
    metadata_schema=TEXT,
    metadata_table=TEXT,
    metadata_id_column=TEXT,
    metadata_modified_on_col=TEXT,
    safety_buffer_minutes=INT,
    include_updates=FLAG,
    include_deletes=FLAG,
    is_active=FLAG,
)
CONFIG_SETTING_COLUMNS = list(_CONFIG_SETTING_FIELDS)

_WATERMARK_FIELDS = dict(
    last_high_water=TIME,
    last_run_id=TEXT,
    last_run_completed_at=TIME,
    is_initial_load_done=FLAG,
)
WATERMARK_COLUMNS = list(_WATERMARK_FIELDS)

_RUN_HEADER_FIELDS = dict(
    run_id=TEXT,
    run_type=TEXT,
    requested_by=TEXT,
    run_started_at=TIME,
    run_completed_at=TIME,
    status=TEXT,
    error_message=TEXT,
)
RUN_HEADER_COLUMNS = list(_RUN_HEADER_FIELDS)

_METADATA_FIELDS = dict(
    record_id=TEXT,
    metadata_table=TEXT,
    template_id=TEXT,
    business_unit=TEXT,
    created_on=TIME,
    modified_on=TIME,
    captured_at=TIME,
)
_UNIT_LIST_FIELDS = dict(
    tenant=TEXT, line_no=INT, business_unit=TEXT, unit_name=TEXT, organisation=TEXT
)
_STAGED_FIELDS = dict(
    stream_id=TEXT,
    table_name=TEXT,
    tenant=TEXT,
    run_id=TEXT,
    received_at=TIME,
    step=INT,
    modified_on=TIME,
    **_FILE_FIELDS,
)
_PROVENANCE_FIELDS = dict(run_id=TEXT, step=INT, received_at=TIME, updated_at=TIME)
_MERGE_COUNT_FIELDS = dict(inserted=LONG, updated=LONG, skipped=LONG)


def build_schema(**columns: DataType) -> StructType:
    """Build a schema from column names and types, preserving their order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


# Struct types for a row's storage location and for a reference to chunked content.
ADDRESS_TYPE = build_schema(file=LONG, row=LONG, file_size=LONG)
_CHUNK_FIELDS = dict(
    chunks=build_schema(content_id=TEXT, size_bytes=LONG, checksum=TEXT)
)

SCHEMAS = {
    "source_blobs": build_schema(
        stream_id=TEXT, source_table=TEXT, **_FILE_FIELDS, **_CHUNK_FIELDS
    ),
    "blob_metadata": build_schema(**_METADATA_FIELDS),
    "table_config": build_schema(
        **_CONFIG_SETTING_FIELDS,
        created_at=TIME,
        updated_at=TIME,
        tenant_extract=FLAG,
        **_WATERMARK_FIELDS,
    ),
    "tenant_units": build_schema(**_UNIT_LIST_FIELDS),
    "target_blobs": build_schema(
        stream_id=TEXT,
        table_name=TEXT,
        tenant=TEXT,
        modified_on=TIME,
        **_FILE_FIELDS,
        **_PROVENANCE_FIELDS,
        **_CHUNK_FIELDS,
    ),
    "staged_blobs": build_schema(**_STAGED_FIELDS, **_CHUNK_FIELDS),
    "deletion_log": build_schema(
        table_name=TEXT,
        blob_id=TEXT,
        deleted_on=TIME,
        source=TEXT,
        reason=TEXT,
        created_at=TIME,
    ),
    "runs": build_schema(**_RUN_HEADER_FIELDS, settings=TEXT),
    "run_steps": build_schema(
        run_id=TEXT,
        table_name=TEXT,
        step_number=TINY,
        batch_number=INT,
        rows_processed=LONG,
        total_rows_processed=LONG,
        window_start=TIME,
        window_end=TIME,
        batch_started_at=TIME,
        batch_completed_at=TIME,
        status=TEXT,
        error_message=TEXT,
    ),
    "parent_queue": build_schema(
        run_id=TEXT,
        table_name=TEXT,
        stream_id=TEXT,
        business_unit=TEXT,
        processed=FLAG,
        created_at=TIME,
    ),
    "run_errors": build_schema(
        error_id=LONG,
        run_id=TEXT,
        table_name=TEXT,
        step_number=TINY,
        batch_number=INT,
        error_scope=TEXT,
        error_number=INT,
        error_severity=INT,
        error_state=INT,
        error_line=INT,
        error_procedure=TEXT,
        error_message=TEXT,
        source_key=TEXT,
        occurred_at=TIME,
    ),
    "error_rules": build_schema(
        rule_id=LONG,
        error_number=INT,
        message_pattern=TEXT,
        applies_to_step=TINY,
        applies_to_table=TEXT,
        is_fatal=FLAG,
        error_scope=TEXT,
        notes=TEXT,
    ),
    "tenants": build_schema(target_database=TEXT, tenant_extract=FLAG),
    "barred_blobs": build_schema(stream_id=TEXT),
    "rejected_units": build_schema(**_UNIT_LIST_FIELDS, verdict=TEXT),
    "clean_metadata": build_schema(**_METADATA_FIELDS),
    "quarantined_metadata": build_schema(**_METADATA_FIELDS, verdict=TEXT),
    "merge_log": build_schema(
        merged_at=TIME, run_id=TEXT, table_name=TEXT, **_MERGE_COUNT_FIELDS
    ),
    "delivery_audit": build_schema(
        run_id=TEXT, table_name=TEXT, staged_rows=LONG, **_MERGE_COUNT_FIELDS
    ),
    "blob_versions": build_schema(**_STAGED_FIELDS, **_CHUNK_FIELDS),
    "blob_chunks": build_schema(
        content_id=TEXT,
        chunk_offset=LONG,
        file_stream=BinaryType(),
        size_bytes=LONG,
        chunk_hash=LONG,
    ),
    "pending_blobs": build_schema(**_STAGED_FIELDS, **_CHUNK_FIELDS),
    "pending_deletions": build_schema(table_name=TEXT, blob_id=TEXT, deleted_on=TIME),
    "source_files": build_schema(file=LONG, file_size=LONG, file_time=LONG),
    "source_keys": build_schema(
        stream_id=TEXT,
        source_table=TEXT,
        **{column: _FILE_FIELDS[column] for column in FILE_ATTRIBUTES},
        file=LONG,
        source_address=ADDRESS_TYPE,
    ),
    "moving_configs": build_schema(**_CONFIG_SETTING_FIELDS, log_rows_purged=LONG),
    "deletion_ledger": build_schema(
        table_name=TEXT, blob_id=TEXT, deleted_on=TIME, tombstones=LONG, effect=TEXT
    ),
    "daily_errors": build_schema(
        error_day=DateType(),
        table_name=TEXT,
        error_count=LONG,
        fatal_errors=LONG,
        first_fatal_at=TIME,
    ),
    "table_progress": build_schema(
        run_id=TEXT,
        table_name=TEXT,
        table_state=TEXT,
        rows_moved=LONG,
        skipped_batches=LONG,
        last_seen=TIME,
    ),
}

# Columns populated only by this library's jobs. They read as null when missing from a file or row.
OPTIONAL_COLUMNS = {
    **dict.fromkeys(
        ["source_blobs", "staged_blobs", "blob_versions"], set(_CHUNK_FIELDS)
    ),
    "target_blobs": {*_PROVENANCE_FIELDS, *_CHUNK_FIELDS},
    "runs": {"settings"},
}

# Tables whose parts are referenced by name in configs, so they can be backed by catalog tables.
NAMED_TABLES = {"source_blobs", "blob_metadata", "target_blobs"}

# Tenant-isolated blob tables: each data file holds rows for a single tenant.
TENANT_TABLES = {"target_blobs", "staged_blobs", "blob_versions"}
