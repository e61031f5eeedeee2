"""Exceptions for user-actionable job failures."""


class LedgerRiskError(Exception):
    """Base class for all errors raised by this package."""


class MissingInputError(LedgerRiskError):
    """A required raw table or column is missing."""


class MissingOutputError(LedgerRiskError):
    """A job requires the output of an upstream job that has not completed."""


class UnusableDataError(LedgerRiskError):
    """The input is readable but unusable for the job, such as a ledger with no valid rows."""


class ConfigurationError(LedgerRiskError):
    """The session configuration or paths are unsafe for running the job."""


class StageError(LedgerRiskError):
    """A pipeline stage failed; downstream stages were not started."""

    def __init__(self, stage: str, cause: Exception):
        super().__init__(f"stage '{stage}' failed: {cause}")
        self.stage = stage
