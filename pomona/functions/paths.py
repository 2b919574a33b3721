"""Column expressions over object paths and run names.

All of these are built-in Spark SQL expressions, so they stay inside
whole-stage code generation and never leave the JVM.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Position of the class folder in a by-class path split on '/':
# 's3a:', '', bucket, dataset, class, file.
CLASS_SEGMENT = 4
DATASET_SEGMENT = 3
BY_CLASS_SEGMENTS = 6

# Timestamp pattern of run names: 4-digit year, month, day, '_', hour, minute, second.
RUN_STAMP_FORMAT = "yyyyMMdd_HHmmss"
RUN_STAMP_REGEX = r"[0-9]{8}_[0-9]{6}"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def path_parts(path) -> Column:
    """The path split on '/', segments kept exactly as written."""
    return F.split(_col(path), "/", -1)


def path_segment(path, index: int) -> Column:
    """0-based segment of the split path, NULL when the path is too short."""
    return F.get(path_parts(path), F.lit(index))


def label_from_path(path, index: int = CLASS_SEGMENT) -> Column:
    """Class label at a fixed segment (the analysis notebooks use segment 4)."""
    return path_segment(path, index)


def parent_dir(path) -> Column:
    """Second-to-last segment of the path, NULL when there is none."""
    parts = path_parts(path)
    return F.when(F.size(parts) >= 2, F.element_at(parts, -2))


def file_name(path) -> Column:
    """Last segment of the path."""
    return F.element_at(path_parts(path), -1)


def class_of(path) -> Column:
    """Class folder of a by-class path (exactly six segments), else NULL."""
    parts = path_parts(path)
    return F.when(F.size(parts) == BY_CLASS_SEGMENTS, F.get(parts, F.lit(CLASS_SEGMENT)))


def dataset_of(path) -> Column:
    """Dataset folder (segment 3) of a bucket path."""
    return path_segment(path, DATASET_SEGMENT)


def canonical_s3(path) -> Column:
    """Spell ``s3://`` and ``s3n://`` prefixes as ``s3a://``; nothing else changes."""
    return F.regexp_replace(_col(path), r"^s3n?://", "s3a://")


def glob_to_regex(glob: str) -> str:
    """Translate a file-name glob (``*``, ``?``, ``[...]``, ``{a,b}``) to an anchored regex.

    Wildcards never cross a '/', matching Hadoop's ``pathGlobFilter`` on names.
    """
    out = []
    i = 0
    depth = 0
    while i < len(glob):
        ch = glob[i]
        if ch == "*":
            out.append("[^/]*")
        elif ch == "?":
            out.append("[^/]")
        elif ch == "[":
            j = glob.find("]", i + 1)
            if j < 0:
                out.append(re.escape(ch))
            else:
                body = glob[i + 1:j]
                if body.startswith("!"):
                    body = "^" + body[1:]
                out.append("[" + body.replace("\\", "\\\\") + "]")
                i = j
        elif ch == "{":
            depth += 1
            out.append("(?:")
        elif ch == "}" and depth:
            depth -= 1
            out.append(")")
        elif ch == "," and depth:
            out.append("|")
        elif ch == "\\" and i + 1 < len(glob):
            i += 1
            out.append(re.escape(glob[i]))
        else:
            out.append(re.escape(ch))
        i += 1
    return "^" + "".join(out) + "$"


def name_matches(path, glob: str) -> Column:
    """True when the last '/'-separated segment matches the glob, case-sensitively."""
    return file_name(path).rlike(glob_to_regex(glob))


def run_stamp(ts) -> Column:
    """Run start time as ``YYYYMMDD_HHMMSS`` in UTC, whatever the session's time zone."""
    return F.date_format(F.to_utc_timestamp(_col(ts), F.current_timezone()), RUN_STAMP_FORMAT)


def run_name(kind: str, nb_images, nb_slaves, ts, suffix: str = "") -> Column:
    """``<kind>_<images>_<slaves>_<stamp><suffix>``; NULL when any part is NULL."""
    parts = [_col(nb_images), _col(nb_slaves), _col(ts)]
    any_null = parts[0].isNull() | parts[1].isNull() | parts[2].isNull()
    name = F.concat(
        F.lit(kind + "_"), parts[0].cast("string"), F.lit("_"), parts[1].cast("string"),
        F.lit("_"), run_stamp(parts[2]), F.lit(suffix),
    )
    return F.when(~any_null, name)


def stamp_from_name(path) -> Column:
    """The first ``YYYYMMDD_HHMMSS`` stamp in the file name, read as a UTC timestamp."""
    stamp = F.regexp_extract(file_name(path), RUN_STAMP_REGEX, 0)
    return F.when(stamp != "", F.try_to_timestamp(F.concat(stamp, F.lit(" +0000")), F.lit(RUN_STAMP_FORMAT + " Z")))


def run_key_of_report(path) -> Column:
    """``<a>_<b>_<c>`` of ``report_<a>_<b>_<c>.csv`` or ``report_<a>_<b>_<c> (<k>).csv``."""
    return _extract_or_null(file_name(path), r"^report_([0-9]+_[0-9]+_" + RUN_STAMP_REGEX + r")(?: \([0-9]+\))?\.csv$")


def run_key_of_projection(path) -> Column:
    """``<a>_<b>_<c>`` of ``pca_<a>_<b>_<c>.csv``."""
    return _extract_or_null(file_name(path), r"^pca_([0-9]+_[0-9]+_" + RUN_STAMP_REGEX + r")\.csv$")


def run_config_of_projection(path) -> tuple[Column, Column]:
    """(nb_images, nb_slaves) read from a ``pca_<n>_<s>_<stamp>.csv`` name."""
    name = file_name(path)
    pattern = r"^pca_([0-9]+)_([0-9]+)_"
    return (
        _try_int(F.regexp_extract(name, pattern, 1)),
        _try_int(F.regexp_extract(name, pattern, 2)),
    )


def _try_int(c: Column) -> Column:
    return F.when(c != "", c.try_cast("int"))


def _extract_or_null(c: Column, pattern: str) -> Column:
    value = F.regexp_extract(c, pattern, 1)
    return F.when(value != "", value)


def rebase_path(path, old_root: str, new_root: str) -> Column:
    """Replace a leading ``old_root`` by ``new_root``; other paths are unchanged."""
    c = _col(path)
    old = old_root.rstrip("/")
    new = new_root.rstrip("/")
    return F.when(
        c.startswith(old + "/"), F.concat(F.lit(new), F.substring(c, len(old) + 1, 1 << 30))
    ).otherwise(c)
