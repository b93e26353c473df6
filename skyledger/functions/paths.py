"""Path conventions for the landing folder."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from skyledger.functions.casts import read_date

# Suffix for files that the library is still writing.
UNFINISHED_SUFFIX = "-skyledger-unfinished"

# Non-data files: the library's in-progress files, and Hadoop's markers, checksums and temporary files.
TEMP_NAME_PATTERN = rf"[^/]*(?:{UNFINISHED_SUFFIX}|\._COPYING_|_\$folder\$)|_SUCCESS|_temporary|\.[^/]+\.crc"

# Segments that storage rejects, that allow path traversal or that listings skip are escaped and given this prefix.
_ESCAPE_PREFIX = "~~"
_UNSAFE_NAME_PATTERN = rf"\A(?:\.{{0,2}}|{TEMP_NAME_PATTERN})\z|\A{_ESCAPE_PREFIX}|\x00"

# Segments over the file system's name length limit are also escaped, then split across nested folders.
_MAX_NAME_BYTES = 255
_CONTINUATION_MARKER = "/~~~"


def landing_path(prefix: str, target_date: str) -> Column:
    """Build the landing path for a daily document: ``<prefix>/date=D/weather_D.json``."""
    date_str = F.col(target_date).cast("string")
    return F.concat(
        F.col(prefix),
        F.lit("/date="),
        date_str,
        F.lit("/weather_"),
        date_str,
        F.lit(".json"),
    )


def extract_partition_date(path: str) -> Column:
    """Extract the value of the last ``date=`` partition folder in the path, or ``unknown`` if there is none."""
    matches = F.regexp_extract_all(path, F.lit(r"(?:\A|/)date=([^/]*)(?=/)"))
    return F.coalesce(F.try_element_at(matches, F.lit(-1)), F.lit("unknown"))


def parse_partition_date(path: str) -> Column:
    """Parse the result of :func:`extract_partition_date` as a date, using 1970-01-01 if it is missing or invalid."""
    return F.coalesce(read_date(extract_partition_date(path)), F.lit(date(1970, 1, 1)))


def to_stored_path(path: Column) -> Column:
    """Escape a relative path so that it is valid on any file system and stays inside its root folder.

    Prefixes are user input. Safe segments are left unchanged; :func:`from_stored_path` restores
    the escaped ones.
    """

    def escape(segment: Column) -> Column:
        is_unsafe = segment.rlike(_UNSAFE_NAME_PATTERN) | (
            F.octet_length(segment) > _MAX_NAME_BYTES
        )
        encoded = F.regexp_replace(
            F.url_encode(segment), ".{200}(?=.)", f"$0{_CONTINUATION_MARKER}"
        )
        return F.when(is_unsafe, F.concat(F.lit(_ESCAPE_PREFIX), encoded)).otherwise(
            segment
        )

    return F.array_join(F.transform(F.split(path, "/"), escape), "/")


def from_stored_path(path: Column) -> Column:
    """Unescape a path produced by :func:`to_stored_path`."""

    def unescape(segment: Column) -> Column:
        encoded = F.when(
            segment.startswith(_ESCAPE_PREFIX),
            F.substr(segment, F.lit(len(_ESCAPE_PREFIX) + 1)),
        )
        return F.coalesce(F.try_url_decode(encoded), segment)

    segments = F.split(F.replace(path, F.lit(_CONTINUATION_MARKER)), "/")
    unescaped_path = F.array_join(F.transform(segments, unescape), "/")
    return F.when(path.contains(_ESCAPE_PREFIX), unescaped_path).otherwise(path)
