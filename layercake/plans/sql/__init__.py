"""Reference SQL for the queries, written for DuckDB over the landing tables registered as views.

Each ``<name>.sql`` file holds the final SELECT of one query; ``layers.sql`` holds the common
definitions of the bronze, silver and per-vehicle tables as CTEs, over the files that one of
``deliveries/*.sql`` selects. :func:`statement` joins them
into one self-contained statement. Tests run these statements and compare them with the Spark
plans.
"""

from __future__ import annotations

from functools import cache
from importlib import resources


@cache
def _text(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def available() -> list[str]:
    """Names of the queries that have reference SQL."""
    return sorted(
        p.name[:-4]
        for p in resources.files(__package__).iterdir()
        if p.name.endswith(".sql") and p.name != "layers.sql"
    )


def statement(name: str, deliveries: str = "by_arrival") -> str:
    """The self-contained reference SQL of one query.

    ``deliveries`` names the file in the folder of that name that says which files were delivered, and
    which of them form a load.
    """
    body = _text(name).strip().rstrip(";")
    glue = "\n" if body.upper().startswith("SELECT") else ",\n"
    return f"WITH {_text(f'deliveries/{deliveries}').strip()},\n{_text('layers').strip()}{glue}{body}"
