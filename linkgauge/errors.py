"""Exception types that callers can handle separately."""

from __future__ import annotations

from collections.abc import Iterable


class InputError(ValueError):
    """Raised when a required table, file or column is missing or invalid."""


class NotFittedError(RuntimeError):
    """Raised when a model or transformer is used before it has been fitted."""


class QualityError(RuntimeError):
    """Raised when strict data quality checks fail. ``findings`` describes the failures."""

    def __init__(self, findings: Iterable[str]):
        self.findings = list(findings)
        super().__init__("; ".join(self.findings))
