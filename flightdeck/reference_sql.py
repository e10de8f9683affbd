"""Reference SQL (DuckDB dialect) stating what each query returns.

Each ``<name>.sql`` file sits beside the module that computes the query and
is written against the raw tables ``flight_legs``, ``passengers`` and
``leg_arrivals``. The shared typed views ``legs``, ``arrivals``,
``all_legs`` (legs plus arrivals) and ``people`` (typed passengers) come from
``sources/typed_tables.sql`` and are prepended as common table expressions.
The test suite runs these statements with DuckDB and compares them with the
Spark results.
"""

from __future__ import annotations

from importlib import resources

_FOLDERS = ("operators", "plans", "sources", "streaming")


def _read(folder: str, name: str) -> str | None:
    path = resources.files("flightdeck").joinpath(folder, f"{name}.sql")
    return path.read_text() if path.is_file() else None


def _typed_views() -> str:
    text = _read("sources", "typed_tables")
    lines = [line for line in text.splitlines() if not line.lstrip().startswith("--")]
    return "\n".join(lines).strip()


def load(name: str) -> str:
    """The full DuckDB statement for query ``name``, typed views included."""
    for folder in _FOLDERS:
        body = _read(folder, name)
        if body is not None:
            break
    else:
        raise KeyError(name)
    lines = [line for line in body.splitlines() if not line.lstrip().startswith("--")]
    body = "\n".join(lines).strip().rstrip(";")
    views = _typed_views()
    if body[:5].upper() == "WITH ":
        return f"WITH {views},\n{body[5:]}"
    return f"WITH {views}\n{body}"


def available() -> list[str]:
    """Names of all queries with reference SQL."""
    names = []
    for folder in _FOLDERS:
        for entry in resources.files("flightdeck").joinpath(folder).iterdir():
            if entry.name.endswith(".sql") and entry.name != "typed_tables.sql":
                names.append(entry.name[: -len(".sql")])
    return sorted(names)
