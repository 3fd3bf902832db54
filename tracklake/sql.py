"""Reference SQL texts stored beside the operators, for tests of the jobs.

Each ``.sql`` file states in plain SQL what one job returns over the input
tables registered as views under their table names.  ``{name}`` placeholders
embed another statement as a subquery.
"""

from __future__ import annotations

from pathlib import Path

_ROOT = Path(__file__).parent


def statement(relative: str) -> str:
    """The SQL text of ``relative`` (e.g. ``operators/run_mart.sql``), with
    placeholders expanded and comment lines removed."""
    text = (_ROOT / relative).read_text()
    body = "\n".join(line for line in text.splitlines() if not line.lstrip().startswith("--"))
    folder = str(Path(relative).parent)
    names = {}
    for part in body.split("{")[1:]:
        name = part.split("}", 1)[0]
        if name.isidentifier():
            names[name] = "(" + statement(f"{folder}/{name}.sql") + ")"
    for name, sub in names.items():
        body = body.replace("{" + name + "}", sub)
    return body.strip().rstrip(";")
