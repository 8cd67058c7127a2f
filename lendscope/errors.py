"""Exceptions raised when a job's input is invalid."""


class MissingColumnsError(ValueError):
    """Raised when an input table is missing required columns."""


class DataQualityError(RuntimeError):
    """Raised when a data quality check finds rows that would make a report incorrect."""
