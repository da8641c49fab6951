"""Parsing of checksum manifest lines, ``<md5>  <path>``, and the paths they reference."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    left,
    length,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_replace,
    rtrim,
    substring_index,
)

IMAGE_EXTENSION = ".png"
SIDECAR_EXTENSION = ".txt"


def parse_manifest_path(manifest_path: Column | str, line: Column | str) -> Column:
    """Resolve the line's last token against the manifest's grandparent directory; null if blank."""
    entry = nullif(substring_index(rtrim(line), " ", -1), lit(""))
    base_dir = regexp_replace(manifest_path, r"(/+[^/]+){1,2}\z", "")
    return regexp_replace(concat(base_dir, lit("/"), entry), r"/+(?=/|\z)", "")


def parse_manifest_digest(line: Column | str) -> Column:
    """Extract the MD5 digest preceding the path, in lower case; null if the line has none."""
    digest = regexp_extract(line, r"\A *([0-9a-fA-F]{32}) +[^ ]", 1)
    return nullif(lower(digest), lit(""))


def strip_extension(path: Column) -> Column:
    """Strip the extension from an image or sidecar path, ignoring dots in directory names."""
    return left(path, length(path) - len(IMAGE_EXTENSION))
