"""Database-specific SQL syntax and capabilities."""

from collections.abc import Mapping
from dataclasses import dataclass, field


@dataclass(frozen=True)
class Dialect:
    """Settings for a SQL dialect. The defaults are safe assumptions for an unknown database."""

    quote: str = '"'
    # Most databases ignore case or trailing spaces in string equality comparisons.
    compares_text_exactly: bool = False
    has_arrays: bool = False
    # Integer SQL expression for a row's physical location.
    row_locator: str | None = None
    length_function: str = "LENGTH"
    # Whether CREATE TABLE ... AS ... WITH NO DATA preserves the source column types.
    copies_column_types: bool = False
    # The only string column type Spark can write nulls to, if the dialect has this restriction.
    nullable_text: str | None = None
    # INSERT clause required to write explicit values to an identity column.
    overriding: str = ""
    # SQL template that sets the next value of a generated key. Some databases do so automatically.
    restart_keys: str | None = (
        "ALTER TABLE {table} ALTER COLUMN {column} RESTART WITH {next_key}"
    )
    # Type that makes a single-column primary key auto-increment, where no other column can.
    generated_key_type: str | None = None
    # Whether a foreign key can be added to an existing table.
    adds_foreign_keys: bool = True
    options: Mapping[str, str] = field(default_factory=dict)


DIALECTS = {
    "derby": Dialect(copies_column_types=True, nullable_text="CLOB"),
    "mariadb": Dialect(quote="`", restart_keys=None),
    "mysql": Dialect(quote="`", restart_keys=None),
    "postgresql": Dialect(
        compares_text_exactly=True,
        has_arrays=True,
        row_locator="(ctid::text::point)[0]::bigint",
        copies_column_types=True,
        overriding="OVERRIDING SYSTEM VALUE",
        restart_keys="SELECT setval(pg_get_serial_sequence{names_as_text}, {next_key}, false)",
        # Let the server coerce strings to the target column type, such as uuid, json or an enum.
        options={"stringtype": "unspecified"},
    ),
    "sqlite": Dialect(
        row_locator="rowid",
        restart_keys=None,
        generated_key_type="INTEGER",
        adds_foreign_keys=False,
    ),
    "sqlserver": Dialect(length_function="LEN", restart_keys=None),
}
