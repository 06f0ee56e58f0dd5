"""Exception types that callers may want to handle separately."""


class FerrylineError(Exception):
    """Base class for all Ferryline-specific exceptions."""


class SchemaMismatch(FerrylineError):
    """A declared column is missing from a table or has the wrong data type."""


class WriteValidationError(FerrylineError):
    """The written rows did not match the expected rows, so the write was not published."""


class NoEnabledTenantsError(FerrylineError):
    """A run targeted all enabled tenants, but no tenants are enabled."""


class DamagedExport(FerrylineError):
    """An export has no manifest, or has a missing or corrupt stripe."""


class ChunkIntegrityError(FerrylineError):
    """A chunked file has a missing, duplicate or corrupt chunk."""


class MergeValidationError(WriteValidationError):
    """A merged table did not contain the expected rows and was not published."""


class ExtractFailed(FerrylineError):
    """A fatal error stopped an extract. The run is logged and closed as ``Failed``."""

    def __init__(self, run_id: str, message: str):
        super().__init__(f"run {run_id} failed: {message}")
        self.run_id = run_id
