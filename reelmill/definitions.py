"""Reference implementations of the queries in DuckDB SQL, which independently define their results.

Each SQL file lives in the `sql` directory of its query's package and may use the CTEs in
`terms.sql`. The `{noun}` placeholder stands for the word that report names use for catalog entries.
"""

from importlib.resources import files

from reelmill.reports.names import DEFAULT_NOUN

TERMS_SQL = (files("reelmill") / "terms.sql").read_text(encoding="utf-8")


def read_sql_file(package: str, name: str) -> str:
    return (files(package) / "sql" / f"{name}.sql").read_text(encoding="utf-8")


def build_definition_sql(
    package: str, name: str, *input_ctes: str, noun: str = DEFAULT_NOUN
) -> str:
    """Build a single SQL statement over the raw tables, which `input_ctes` may override."""
    ctes = ",\n".join(
        [read_sql_file("reelmill.sources", "delivered_rows"), *input_ctes, TERMS_SQL]
    )
    return f"WITH {ctes}SELECT * FROM (\n{read_sql_file(package, name)})".replace(
        "{noun}", noun
    )


def build_report_changes_sql() -> str:
    """Build the SQL that diffs the five reports before and after the input tables are updated."""
    before_sql = build_definition_sql("reelmill.plans", "five_reports")
    after_sql = build_definition_sql(
        "reelmill.plans",
        "five_reports",
        read_sql_file("reelmill.plans", "updated_inputs"),
    )
    return read_sql_file("reelmill.plans", "changed_report_rows").format(
        before=before_sql, after=after_sql
    )
