"""DuckDB reference queries that define each job's expected output.

They live in the ``sql`` directory next to the job and share no code with it, so the tests can
compare the two. A file references another like a view, with ``FROM other``. If the referenced
file reads ``FROM $rows``, pass its input with ``FROM other(input)``.
"""

import re
from pathlib import Path

_TABLE_REFERENCE_PATTERN = re.compile(r"\b(FROM|JOIN) (\w+)(?:\((\w+)\))?")


class Statements:
    """SQL files from the package and any extra directories, indexed by name."""

    def __init__(self, *extra_dirs: Path):
        self._texts = {
            file.stem: file.read_text(encoding="utf-8")
            for directory in (Path(__file__).parent, *extra_dirs)
            for file in directory.rglob("*.sql")
        }

    def __contains__(self, name: str) -> bool:
        return name in self._texts

    def standalone(self, name: str) -> str:
        """Build a query that depends only on the input tables, inlining referenced files as CTEs."""
        ctes: dict[str, str] = {}

        def resolve_reference(match: re.Match) -> str:
            keyword, reference, input_table = match.groups()
            if reference not in self:
                return match[0]
            cte_name = f"{reference}__{input_table}" if input_table else reference
            if cte_name not in ctes:
                ctes[cte_name] = _TABLE_REFERENCE_PATTERN.sub(
                    resolve_reference,
                    self._texts[reference].replace("$rows", input_table or ""),
                )
            return f"{keyword} {cte_name}"

        query = _TABLE_REFERENCE_PATTERN.sub(resolve_reference, f"SELECT * FROM {name}")
        definitions = ",\n".join(
            f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items()
        )
        return f"WITH {definitions}\n{query}"
