"""Column expressions for the repository tables.

Each function returns a ``Column`` built from Spark's own functions, so it runs
inside whole-stage code generation and never leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from repolake import settings

SECONDS_PER_DAY = 86400


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def first_language(language: Column | str = "language") -> Column:
    """Name of the first listed language; NULL for a NULL or empty list."""
    return F.get(_col(language), 0).getField("name")


def epoch_day(seconds: Column | str) -> Column:
    """UTC calendar day of a Unix time: 1970-01-01 plus floor(seconds / 86400) days.

    Day arithmetic avoids the session time zone; a value too large for a date
    gives NULL instead of an error.
    """
    days = F.floor(_col(seconds) / F.lit(SECONDS_PER_DAY)).try_cast("int")
    return F.date_from_unix_date(days)


def date_parts(day: Column | str) -> dict[str, Column]:
    """Year, month and day of month of a date, as 64-bit integers."""
    d = _col(day)
    return {
        "year": F.year(d).cast("bigint"),
        "month": F.month(d).cast("bigint"),
        "date": F.dayofmonth(d).cast("bigint"),
    }


def is_python_path(path: Column | str = "path") -> Column:
    """True when the path ends with '.py' exactly (case-sensitive)."""
    return _col(path).endswith(settings.PYTHON_SUFFIX)


def filename(path: Column | str = "path") -> Column:
    """Text after the last '/', or the whole path when it has none."""
    return F.substring_index(_col(path), "/", -1)


def extension(path: Column | str = "path") -> Column:
    """Text after the last '.' of the file name when a '.' follows its first
    character; otherwise the empty string ('.gitignore', 'Makefile')."""
    name = filename(path)
    has_ext = F.instr(F.substring(name, 2, 1 << 30), ".") > 0
    return F.when(has_ext, F.substring_index(name, ".", -1)).otherwise(F.lit(""))


def file_type(path: Column | str = "path") -> Column:
    """'Python' for a '.py' path, 'Others' for everything else."""
    return F.when(is_python_path(path), F.lit("Python")).otherwise(F.lit("Others"))


def import_lines(content: Column | str = "content") -> Column:
    """Array of the import lines of a text.

    The text is split on '\\n' only, so a '\\r' stays at the end of its piece;
    a piece counts when it starts with 'import ' or 'from ' at its first
    character.
    """
    pieces = F.split(_col(content), "\n")
    return F.filter(pieces, lambda line: is_import_line(line))


def is_import_line(line: Column | str = "line") -> Column:
    """True for a line that starts with 'import ' or 'from '."""
    c = _col(line)
    return c.startswith(settings.IMPORT_PREFIX) | c.startswith(settings.FROM_PREFIX)


def import_type(line: Column | str = "line") -> Column:
    """'import' for an 'import ' line, otherwise 'from'."""
    return F.when(_col(line).startswith(settings.IMPORT_PREFIX), F.lit("import")).otherwise(F.lit("from"))


def package_name(line: Column | str = "line") -> Column:
    """The rest of an import line after its keyword and space, untrimmed."""
    c = _col(line)
    start = F.when(c.startswith(settings.IMPORT_PREFIX), F.lit(len(settings.IMPORT_PREFIX) + 1)) \
        .otherwise(F.lit(len(settings.FROM_PREFIX) + 1))
    return F.substr(c, start)


def root_module(package: Column | str = "package_name") -> Column:
    """Leading run of ASCII letters, digits and underscores after leading
    white space; empty for relative imports."""
    return F.regexp_extract(_col(package), r"^\s*([A-Za-z0-9_]+)", 1)


def occurrences(text: Column | str, phrase: str) -> Column:
    """Non-overlapping occurrences of a literal phrase in a text; 0 for NULL."""
    t = F.coalesce(_col(text), F.lit(""))
    removed = F.length(t) - F.length(F.replace(t, F.lit(phrase), F.lit("")))
    return (removed / F.lit(len(phrase))).cast("bigint")


def line_count(content: Column | str = "content") -> Column:
    """Pieces of a text split on '\\n', not counting the empty piece after a
    final '\\n'; 0 for empty or NULL text."""
    c = _col(content)
    newlines = F.length(c) - F.length(F.replace(c, F.lit("\n"), F.lit("")))
    ends_with_newline = c.endswith("\n").cast("int")
    n = newlines + F.lit(1) - ends_with_newline
    return F.when(c.isNull() | (F.length(c) == 0), F.lit(0)).otherwise(n).cast("bigint")
