"""DuckDB SQL that states what a job returns, kept beside the jobs as
``<job name>.sql`` files. The tables are expected as views named after
them; tests run each statement and compare it with the Spark job."""

from __future__ import annotations

from importlib import resources


def load(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def load_all() -> dict[str, str]:
    folder = resources.files(__package__)
    return {entry.name[:-4]: entry.read_text() for entry in folder.iterdir()
            if entry.name.endswith(".sql")}
