"""What each query returns, stated independently in plain single-machine DuckDB SQL. The tests compare the two.

A file is named after what it computes. Its line `-- uses: a, b` names other files that it reads as views.
Times are returned as UTC timestamps without a zone.
"""

import re
from importlib.resources import files

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)

# Streaming queries that must end with exactly the rows of their batch counterpart.
_QUERY_ALIASES = {
    "stream_hourly_traffic": "hourly_traffic",
    "stream_occupancy": "occupancy",
    "stream_ship_weather": "ship_weather",
    "stream_gate": "gate_crossings",
    "live_crossings_job": "detection_crossings_job",
}


def names() -> set[str]:
    """The names of all statements."""
    stored = {
        entry.name.removesuffix(".sql")
        for entry in files(__name__).iterdir()
        if entry.name.endswith(".sql")
    }
    return stored | set(_QUERY_ALIASES)


def _collect_with_dependencies(name: str, texts: dict[str, str]) -> dict[str, str]:
    """Add a file's text to `texts`, after that of everything it uses."""
    if name not in texts:
        text = files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
        for line in _USES_PATTERN.findall(text):
            for used in line.split(", "):
                _collect_with_dependencies(used, texts)
        texts[name] = text
    return texts


def statement(name: str) -> str:
    """One self-contained statement over the input tables."""
    name = _QUERY_ALIASES.get(name, name)
    views = ",\n".join(
        f"{view} AS (\n{text})"
        for view, text in _collect_with_dependencies(name, {}).items()
    )
    return f"WITH {views}\nSELECT * FROM {name}"
