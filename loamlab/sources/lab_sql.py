"""DuckDB subqueries over the raw tables, used by the SQL statements that validate job output."""

from loamlab.sources.schemas import SIDE_SHEETS, TABLES


def raw(name: str, horizons: str = "") -> str:
    """Build a table or side sheet subquery that nulls non-finite numbers and horizons not in `horizons`, if given."""
    table, predicate = (
        ("side_sheets", f"sheet = '{name}'") if name in SIDE_SHEETS else (name, "true")
    )
    replacements = [
        f"CASE WHEN isfinite({column}) THEN {column} END AS {column}"
        for column, data_type in {**TABLES, **SIDE_SHEETS}[name].items()
        if data_type == "double"
    ]
    if horizons:
        replacements.append(
            f"CASE WHEN horizon IN {tuple(horizons.split())} THEN horizon END AS horizon"
        )
    replace_clause = f"REPLACE ({', '.join(replacements)})" if replacements else ""
    return f"(SELECT * {replace_clause} FROM {table} WHERE {predicate})"
