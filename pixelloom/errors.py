"""Exceptions that jobs report as readable messages instead of Spark stack traces."""


class PixelloomError(Exception):
    """Base class for all pixelloom-specific errors."""


class InvalidSettingError(PixelloomError, ValueError):
    """A user-supplied name or training setting is invalid."""


class MissingInputError(PixelloomError):
    """A required directory, table or model does not exist or was only partially written."""


class InvalidModelError(PixelloomError):
    """A model is incomplete, inconsistent or too large to broadcast."""


class NoTrainingDataError(PixelloomError):
    """No usable training examples remain."""


class ImageNumberError(PixelloomError):
    """An image number is not an integer or is out of range for the saved test data."""


class StaleOutputError(PixelloomError):
    """The output that a job would update was produced from a different model or dataset."""


class JobFailedError(PixelloomError):
    """A job ran but could not produce or verify its result."""
