"""DuckDB SQL twins of queries whose result SQL can state exactly.

Each ``<query>.sql`` file reads the lake's tables as views named after
them and returns the same rows as the Spark query of that name.  They are
kept beside the queries as executable specifications for the tests.
"""

from __future__ import annotations

from importlib import resources


def names() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql"))


def load(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
