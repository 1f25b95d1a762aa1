"""DuckDB SQL reference queries that tests use to validate the output of the relational jobs."""

from importlib.resources import files

_DEFINITIONS_FILE = "definitions.sql"


def names() -> list[str]:
    """Return the sorted names of the jobs that have a reference query."""
    file_names = (
        file.name
        for file in files(__package__).iterdir()
        if file.name != _DEFINITIONS_FILE
    )
    return sorted(
        name.removesuffix(".sql") for name in file_names if name.endswith(".sql")
    )


def build_statement(name: str) -> str:
    """Build a job's self-contained query. It expects views named after the input tables."""
    definitions_file, query_file = (
        files(__package__) / file for file in (_DEFINITIONS_FILE, f"{name}.sql")
    )
    return f"{definitions_file.read_text('utf-8')}SELECT * FROM (\n{query_file.read_text('utf-8')})"
