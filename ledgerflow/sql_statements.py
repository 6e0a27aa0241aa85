"""The DuckDB statements that restate the jobs' results, so that the two can be checked against each other."""

import re
from pathlib import Path

PACKAGE_FOLDER = Path(__file__).parent

_TABLE_REFERENCE_PATTERN = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")


class SqlStatements:
    """The ``.sql`` files under some folders, by name. One statement may read another as if it were a table."""

    def __init__(self, *folders: Path):
        files = (
            file
            for folder in folders or [PACKAGE_FOLDER]
            for file in folder.rglob("*.sql")
        )
        self._texts = {file.stem: file.read_text(encoding="utf-8") for file in files}

    def __contains__(self, name: str) -> bool:
        return name in self._texts

    def __getitem__(self, name: str) -> str:
        """A statement that runs on its own, with those that it reads put before it as common table expressions."""
        parts = ",\n".join(
            f"{part} AS (\n{self._texts[part]})" for part in self._with_sources(name)
        )
        return f"WITH {parts}\nSELECT * FROM {name}"

    def _with_sources(self, name: str) -> list[str]:
        sources = [
            source
            for source in _TABLE_REFERENCE_PATTERN.findall(self._texts[name])
            if source in self._texts
        ]
        return list(
            dict.fromkeys(
                [
                    *(
                        part
                        for source in sources
                        for part in self._with_sources(source)
                    ),
                    name,
                ]
            )
        )
