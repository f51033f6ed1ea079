"""Names for working columns beside the columns that a table brings."""

from __future__ import annotations


def unused_name(name: str, taken: list[str]) -> str:
    """``name`` with as many leading underscores as it takes to differ from all names taken, whatever their case."""
    taken = {other.lower() for other in taken}
    while name.lower() in taken:
        name = f"_{name}"
    return name
