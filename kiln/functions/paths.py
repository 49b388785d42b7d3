"""Path expressions over string columns (no file system access)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def from_uri(path: Column) -> Column:
    """The path as the file system names it; Spark's ``_metadata.file_path`` encodes it once."""
    return F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))


def parent_dir(path: Column) -> Column:
    """The path up to (not including) its last '/'."""
    return F.regexp_extract(path, r"^(.*)/[^/]*$", 1)


def base_name(path: Column) -> Column:
    """The last path segment."""
    return F.regexp_extract(path, r"([^/]*)$", 1)


def is_below(path: Column, root: Column | str) -> Column:
    """True when ``path`` equals ``root`` or lies below it."""
    r = F.lit(root) if isinstance(root, str) else root
    return (path == r) | path.startswith(F.concat(r, F.lit("/")))


def relative_to(path: Column, root: str) -> Column:
    """The part of ``path`` below ``root`` without a leading '/', '' for the root."""
    root = root.rstrip("/")
    return F.when(F.lit(root) == path, F.lit("")).otherwise(F.substr(path, F.lit(len(root) + 2)))


def rebase(path: Column, src_root: str, dest_root: str) -> Column:
    """Replace the leading ``src_root`` of ``path`` by ``dest_root`` (prefix only)."""
    rel = relative_to(path, src_root)
    dest_root = dest_root.rstrip("/") or "/"
    return F.when(rel == F.lit(""), F.lit(dest_root)).otherwise(
        F.concat(F.lit(dest_root.rstrip("/")), F.lit("/"), rel))


def ancestors(path: Column) -> Column:
    """Every proper ancestor directory of an absolute path, shortest first."""
    parts = F.split(path, "/", -1)
    chain = F.transform(F.sequence(F.lit(2), F.size(parts) - 1),
                        lambda i: F.array_join(F.slice(parts, 1, i), "/"))
    return F.when(F.size(parts) > 2, chain).otherwise(F.array().cast("array<string>"))
