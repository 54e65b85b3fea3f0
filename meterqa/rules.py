"""Validation rules: the settings that decide which meters and readings count."""

from __future__ import annotations

from dataclasses import dataclass, field

# Status markers of a good head-end read, compared exactly.
SUCCESS_STATUS = "Success"
SUCCESS_MESSAGE = "Successfully Completed"

# Readings in a complete day at 30-minute and 15-minute cadence.
COMPLETE_COUNTS = (48, 96)


@dataclass(frozen=True)
class ValidationRules:
    """What makes a meter active and a reading successful.

    ``entry_type`` is the registry entry type of the meters under validation;
    None takes every type.
    Every text comparison is exact: case, spaces and Unicode matter.
    """

    entry_type: str | None
    active_status: int = 1
    success_status: str = SUCCESS_STATUS
    success_message: str = SUCCESS_MESSAGE
    complete_counts: tuple[int, ...] = field(default=COMPLETE_COUNTS)

    def __post_init__(self) -> None:
        if not self.complete_counts:
            raise ValueError("complete_counts must name at least one count")
        if any(int(c) < 0 for c in self.complete_counts):
            raise ValueError("complete_counts must be non-negative")
