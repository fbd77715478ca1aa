"""Push table hashing down to the database, so replica validation transfers digests instead of rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import IntegralType, StructField

from storekeep.operators.hash_tree import KeyRanges
from storekeep.sources.databases import SourceDatabase
from storekeep.sources.jdbc import JdbcDatabase


def can_compare_hashes(source: SourceDatabase, replica: SourceDatabase) -> bool:
    """Return whether both databases use the same JDBC dialect and it supports row hashing.

    Dialects format values differently, so their hashes are not comparable.
    """
    both_jdbc = isinstance(source, JdbcDatabase) and isinstance(replica, JdbcDatabase)
    return (
        both_jdbc
        and source.dialect == replica.dialect
        and source.dialect.row_hash is not None
    )


class RemoteHashedTable:
    """A :class:`~storekeep.operators.hash_tree.HashedTable` over the given ``columns`` of a JDBC table."""

    def __init__(
        self, database: JdbcDatabase, table: str, columns: Sequence[StructField]
    ):
        dialect = database.dialect
        names = [database.dialect.quote(field.name) for field in columns]
        self._database = database
        self._table = table
        self._hash = dialect.row_hash.sql(names)
        self._key = (
            names[0]
            if isinstance(columns[0].dataType, IntegralType)
            else dialect.row_hash.sql(names[:1])
        )

    def extent(self) -> tuple[int | None, int | None]:
        """Return the minimum and maximum key."""
        table = self._database.dialect.quote(self._table)
        bounds = self._database.ask(
            f"SELECT MIN({self._key}) AS lo, MAX({self._key}) AS hi FROM {table}"
        ).first()
        return tuple(None if bound is None else int(bound) for bound in bounds)

    def first_width(self) -> int:
        """Return 1, since computing digests takes one database query at any node width."""
        return 1

    def digests(self, ranges: KeyRanges, width: int) -> DataFrame:
        """Return the row count and hash sum for each node in the key ranges."""
        dialect = self._database.dialect
        node_expr = f"{self._key} - {dialect.remainder_sql.format(number=self._key, divisor=width)}"
        hash_sql = f"SELECT {node_expr} AS node, {self._hash} AS h FROM {dialect.quote(self._table)}"
        return self._database.ask(
            f"SELECT node, COUNT(*) AS n, SUM(h) AS total FROM ({hash_sql} WHERE {ranges.sql(self._key)}) hashed"
            " GROUP BY node"
        )

    def rows(self, ranges: KeyRanges) -> DataFrame:
        """Read the rows in the key ranges."""
        return self._database.read(self._table, where=ranges.sql(self._key))
