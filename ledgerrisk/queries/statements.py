"""Compose a SQL statement from common table expressions (CTEs)."""


class Statement(str):
    """A complete SQL statement that other statements can reference as the CTE ``name``."""

    steps: dict[str, str]

    def __new__(cls, name: str, query: str, *dependencies: "Statement") -> "Statement":
        ctes = {
            cte_name: body
            for dep in dependencies
            for cte_name, body in dep.steps.items()
        } | {name: query}
        statement = super().__new__(cls, _build_cte_query(ctes))
        statement.steps = ctes
        return statement

    def narrowed(self, cte_name: str, condition: str, **table_overrides: str) -> str:
        """Return this statement as a subquery with one CTE filtered and ``table_overrides`` shadowing stored tables."""
        ctes = (
            table_overrides
            | self.steps
            | {cte_name: f"SELECT * FROM ({self.steps[cte_name]}) WHERE {condition}"}
        )
        return f"({_build_cte_query(ctes)})"

    def __reduce__(self):
        return str, (str(self),)


def _build_cte_query(ctes: dict[str, str]) -> str:
    definitions = ",\n".join(
        f"{cte_name} AS MATERIALIZED ({body})" for cte_name, body in ctes.items()
    )
    return f"WITH RECURSIVE {definitions}\nSELECT * FROM {next(reversed(ctes))}"
