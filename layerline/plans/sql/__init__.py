"""DuckDB SQL statements of what some jobs return, used to test the Spark plans.

Each file is named for what it computes and reads the input tables as views named
after them (``exam_raw``, ``exam_feed``, ``patient_roster``, ...).
"""

from __future__ import annotations

from importlib import resources


def load(name: str) -> str:
    """The text of ``<name>.sql`` from this folder."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def available() -> list[str]:
    return sorted(
        p.name[: -len(".sql")] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql")
    )
