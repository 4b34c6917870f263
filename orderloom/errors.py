"""Exceptions that a caller or scheduler may want to handle separately."""


class PipelineError(Exception):
    """Base class for expected pipeline errors."""


class MissingTableError(PipelineError):
    """A required table does not exist."""


class ConcurrentReleaseError(PipelineError):
    """A concurrent writer committed first, so none of this release's changes are visible."""


class UnparseableValueError(PipelineError):
    """Strict cleaning found a number, date or timestamp that cannot be parsed."""


class InvalidRatePayloadError(PipelineError):
    """The rate provider's response cannot be loaded."""


class InvalidRateTableError(PipelineError):
    """A rate table contains a null, or multiple rates for the same date and currency."""


class StaleDataError(PipelineError):
    """The last refresh or the rates are stale, so the published totals are unreliable."""


class PageError(PipelineError):
    """A page request failed, or the endpoint's data changed during pagination."""


class UnexpectedRowCountError(PipelineError):
    """A table's row count does not match the expected count."""
