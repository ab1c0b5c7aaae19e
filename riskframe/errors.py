"""Exceptions that fail a job with an actionable error message."""


class RiskframeError(Exception):
    """Base class for all errors the library raises intentionally."""


class MissingInputError(RiskframeError):
    """A required table, model or feature list does not exist."""


class UnreadableInputError(RiskframeError):
    """An input exists but cannot be read."""


class MissingColumnError(RiskframeError):
    """A table is missing a required column."""


class TooManyCategoriesError(RiskframeError):
    """String columns have too many distinct values to one-hot encode."""


class TrainingDataError(RiskframeError):
    """The labelled rows cannot support a fit."""
