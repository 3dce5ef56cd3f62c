"""Reference SQL implementations of the queries, in DuckDB's dialect.

The statements are written for clarity rather than scale, and share no code with the Spark plans.
They document each rule independently and allow a sample to be validated without a cluster.
"""

import re
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parents[1]
_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


class SqlCatalog:
    """Catalogue of the ``NAME.sql`` files in the package and in any additional folders.

    A statement references the extracts by name, and declares its dependencies on other statements
    in a line ``-- uses: first, second``.
    """

    def __init__(self, *folders: Path):
        paths = (
            path
            for folder in (_PACKAGE_DIR, *folders)
            for path in folder.rglob("*.sql")
        )
        self._texts = {path.stem: path.read_text(encoding="utf-8") for path in paths}

    def __contains__(self, name: str) -> bool:
        return name in self._texts

    def standalone(self, name: str) -> str:
        """Build a query that needs only the extracts, with its dependencies included as CTEs."""
        ctes = (
            f"{step} AS MATERIALIZED (\n{self._texts[step]})"
            for step in self._steps(name)
        )
        return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"

    def _steps(self, name: str) -> list[str]:
        match = _USES_PATTERN.search(self._texts[name])
        deps = match.group(1).split(", ") if match else []
        return list(
            dict.fromkeys([*(step for dep in deps for step in self._steps(dep)), name])
        )
