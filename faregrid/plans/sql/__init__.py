"""Reference SQL (DuckDB dialect) stating what each report returns, used to test the Spark jobs.

``trip_model_chain.sql`` defines the shared steps as common table
expressions over the four landing tables (``raw_trips``, ``legacy_trips``,
``raw_zones``, ``landed_files``, registered as views): the loaded raw trip
table, staged trips and zones, trips joined to both zone roles, and the
numbered in-city fact. Each ``<report>.sql`` is the final query over those
steps. Rounding is written as half-up rounding of the value's decimal text,
and amounts are summed as decimals, matching the jobs.
"""

from __future__ import annotations

from importlib import resources

CHAIN_FILE = "trip_model_chain.sql"


def _read(name: str) -> str:
    return resources.files(__package__).joinpath(name).read_text()


def reference_names() -> list[str]:
    """Reports that have reference SQL."""
    names = [p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql")]
    return sorted(n for n in names if n != CHAIN_FILE[:-4])


def reference_sql(name: str) -> str:
    """The complete DuckDB statement for ``name``: the shared chain followed by the report's query."""
    chain = _read(CHAIN_FILE).strip()
    body = _read(f"{name}.sql").strip()
    if body[:5].upper() == "WITH ":
        return f"WITH {chain},\n{body[5:]}"
    return f"WITH {chain}\n{body}"
