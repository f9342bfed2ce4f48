"""Non-retryable errors caused by a job's input."""


class MissingInput(FileNotFoundError):
    """Raised when required job inputs do not exist."""

    def __init__(self, *names: str):
        super().__init__("missing input: " + ", ".join(names))


class UnusableInput(ValueError):
    """Raised when an input exists but does not have the expected schema or format."""


class MismatchedRelease(UnusableInput):
    """Raised when a model and its preprocessing come from different training runs."""
