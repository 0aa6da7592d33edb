"""Validation of caller-supplied options."""

from __future__ import annotations

from collections.abc import Collection, Iterable


def check_choices(
    option_name: str, values: Iterable[str], choices: Collection[str]
) -> None:
    """Raise a ValueError listing the valid `choices` if any of `values` is not among them."""
    unknown = sorted(set(values) - set(choices))
    if unknown:
        raise ValueError(
            f"Unknown {option_name} {unknown}; choose from {list(choices)}."
        )
