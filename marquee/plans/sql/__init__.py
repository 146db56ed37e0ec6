"""Expected-result SQL files; :func:`load` returns one by query name."""

from __future__ import annotations

from importlib import resources


def load(name: str) -> str:
    """Text of the expected-result SQL for query ``name``."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def names() -> list[str]:
    """Query names that have expected-result SQL."""
    return sorted(
        p.name[:-4]
        for p in resources.files(__package__).iterdir()
        if p.name.endswith(".sql")
    )
