r"""Bulk load files in the Greenplum and PostgreSQL ``COPY ... FROM`` text format.

Each record is a single line: line breaks, backslashes and the separator are escaped, and null is ``\N``. Unlike
quoted CSV, the files are therefore splittable and can be loaded in parallel.
"""

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    split,
    substr,
    unhex,
    when,
)
from pyspark.sql.types import (
    AtomicType,
    BinaryType,
    BooleanType,
    IntegralType,
    StructField,
    StructType,
)

from storekeep.functions.quoting import column, replace_each
from storekeep.sources.files import SharedPath

NULL_MARKER = r"\N"
FILE_NAME_TEMPLATE = "load-{number:06d}.txt"
STATE_FILE = "_STATE"

_FILE_PATTERN = r"load-\d{6}\.txt"
_BACKSLASH = "\\"
_OCTAL_BACKSLASH = r"\134"


class BulkLoadFiles:
    """A directory of ``load-<n>.txt`` files that make up one export.

    Spark writes to a staging directory, where its commit protocol keeps one attempt per task. The committed part
    files are then renamed into place, and leftover load files are truncated so no rows from a previous export
    remain. Other files are not modified. Loaders should wait until ``_STATE`` is 'complete'; it is 'writing' while
    an export is running or after one was interrupted.
    """

    def __init__(self, spark: SparkSession, folder: str, separator: str = "|"):
        if not re.fullmatch(r"(?![\w\\.\r\n])[\x01-\x7f]", separator):
            raise ValueError(
                "the separator must be one ASCII sign that cannot be part of an escape"
            )
        self._spark = spark
        self._folder = folder
        self._separator = separator
        # Also escape the byte order mark, because readers strip it at the start of a file.
        self._escapes = {
            "\n": r"\n",
            "\r": r"\r",
            separator: f"\\{ord(separator):03o}",
            chr(0xFEFF): r"\357\273\277",
        }

    def write(self, df: DataFrame) -> str:
        """Write all columns without a header and return the export directory."""
        root = SharedPath(self._spark, self._folder)
        lines_df = df.select(concat_ws(self._separator, *map(self._encoded, df.schema)))
        root.replace_text(STATE_FILE, "writing")
        with root.staging() as staging:
            lines_df.write.text(
                f"{self._folder}/{staging}/parts", compression="none", lineSep="\n"
            )
            parts = (
                part
                for part in root.names(f"{staging}/parts")
                if part.startswith("part-")
            )
            parts_by_target = {
                FILE_NAME_TEMPLATE.format(number=index): part
                for index, part in enumerate(parts)
            }
            for name, part in parts_by_target.items():
                root.put_in_place(f"{staging}/parts/{part}", name)
        for name in {FILE_NAME_TEMPLATE.format(number=0), *self._names()}.difference(
            parts_by_target
        ):
            root.replace_text(name, "")
        root.replace_text(STATE_FILE, "complete")
        return self._folder

    def read(self, schema: StructType) -> DataFrame:
        """Read a completed export using the given schema."""
        if SharedPath(self._spark, self._folder).read_text(STATE_FILE) != "complete":
            raise RuntimeError(f"the export to {self._folder} was not finished")
        lines_df = self._spark.read.text(
            [f"{self._folder}/{name}" for name in self._names()], lineSep="\n"
        )
        cells_df = lines_df.select(
            split("value", re.escape(self._separator)).alias("cells")
        )
        return cells_df.select(
            *(
                self._decoded(col("cells")[index], field)
                for index, field in enumerate(schema)
            )
        )

    def _names(self) -> list[str]:
        return [
            name
            for name in SharedPath(self._spark, self._folder).names()
            if re.fullmatch(_FILE_PATTERN, name)
        ]

    def _encoded(self, field: StructField) -> Column:
        if not isinstance(field.dataType, AtomicType):
            raise ValueError(f"{field.name} is nested and has no place in a load file")
        value = column(field.name)
        text = (
            concat(lit(r"\x"), F.hex(value))
            if field.dataType == BinaryType()
            else value.cast("string")
        )
        skip_escaping = (
            isinstance(field.dataType, IntegralType | BooleanType)
            and self._separator != "-"
        )
        escaped = (
            text
            if skip_escaping
            else replace_each(text, {_BACKSLASH: _BACKSLASH * 2, **self._escapes})
        )
        return coalesce(escaped, lit(NULL_MARKER))

    def _decoded(self, cell: Column, field: StructField) -> Column:
        # Convert escaped backslashes to octal first so they are not mistaken for the start of another escape sequence.
        unescapes = {escape: char for char, escape in self._escapes.items()}
        unescaped = replace_each(
            cell,
            {
                _BACKSLASH * 2: _OCTAL_BACKSLASH,
                **unescapes,
                _OCTAL_BACKSLASH: _BACKSLASH,
            },
        )
        text = when(~cell.contains(_BACKSLASH), cell).when(
            cell != NULL_MARKER, unescaped
        )
        value = (
            unhex(substr(text, lit(3)))
            if field.dataType == BinaryType()
            else text.cast(field.dataType)
        )
        return value.alias(field.name)
