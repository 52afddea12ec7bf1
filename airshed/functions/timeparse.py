"""Parsing of reading times.

Readings carry local times with an offset, written in several near-ISO forms:
a space instead of ``T``, no seconds, a ``.000`` fraction, ``Z`` or ``+00:00``,
the text ``Na`` or null.  Two readings of that text are offered:

- :func:`utc_instant` converts to a UTC instant (the pipeline's default).
- :func:`local_wall_clock` keeps the wall-clock time written in the text and
  ignores the offset (the single-file route).

Each row is parsed on its own; a row that does not match gives null rather
than failing the job.  Everything is a native Column expression.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# date, 'T' or one space, HH:MM, optional :SS, optional fraction, then Z or +-HH:MM
UTC_PATTERN = r"^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2})(:\d{2})?(\.\d+)?(Z|[+-]\d{2}:\d{2})$"
# The same with the offset optional; applied after spaces became 'T'.
LOCAL_PATTERN = r"^(\d{4}-\d{2}-\d{2})T(\d{2}:\d{2})(:\d{2})?(\.\d+)?(Z|[+-]\d{2}:\d{2})?$"


def _group(text: Column, pattern: str, idx: int) -> Column:
    return F.regexp_extract(text, pattern, idx)


def _seconds(text: Column, pattern: str) -> Column:
    sec = _group(text, pattern, 3)
    return F.when(sec == "", F.lit(":00")).otherwise(sec)


# Seconds are added where the text goes straight from HH:MM to its offset.
_NO_SECONDS = r"^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2})(Z|[+-])"


def utc_instant(text: Column | str) -> Column:
    """The UTC instant written in ``text``, or null when it is not a valid time.

    One regular expression validates the form; a second adds ``:00`` where
    seconds are missing; the ISO cast then applies the offset.
    """
    t = F.col(text) if isinstance(text, str) else text
    iso = F.regexp_replace(t, _NO_SECONDS, "$1T$2:00$3")
    return F.when(t.rlike(UTC_PATTERN), iso.try_cast("timestamp"))


def original_text(text: Column | str) -> Column:
    """The time text with spaces turned into ``T``."""
    t = F.col(text) if isinstance(text, str) else text
    return F.replace(t, F.lit(" "), F.lit("T"))


def local_wall_clock(text: Column | str) -> Column:
    """Wall-clock time written in ``text``: offset ignored, fraction dropped."""
    t = original_text(text)
    local = F.concat(_group(t, LOCAL_PATTERN, 1), F.lit(" "), _group(t, LOCAL_PATTERN, 2), _seconds(t, LOCAL_PATTERN))
    return F.when(t.rlike(LOCAL_PATTERN), local.try_cast("timestamp_ntz"))


def iso_seconds(ts: Column | str) -> Column:
    """``YYYY-MM-DDTHH:MM:SS`` text of a timestamp."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_format(c, "yyyy-MM-dd'T'HH:mm:ss")


def clean_value(value: Column | str) -> Column:
    """NaN means missing: turn it into null so averages and maxima skip it."""
    v = F.col(value) if isinstance(value, str) else value
    return F.when(~F.isnan(v), v)


def file_day(file_name: Column | str) -> Column:
    """The local day a reading file covers, from the ``yyyymmdd`` in its name."""
    f = F.col(file_name) if isinstance(file_name, str) else file_name
    digits = F.regexp_extract(f, r"location-\d+-(\d{8})\.csv(\.gz)?$", 1)
    return F.when(digits != "", F.try_to_date(digits, "yyyyMMdd"))


def parse_request_date(text: Column | str) -> Column:
    """A request date given as ``YYYY-MM-DD`` or ``YYYYMMDD`` (white space around it ignored), else null."""
    t = F.regexp_replace(F.col(text) if isinstance(text, str) else text, r"^\s+|\s+$", "")
    dashed = F.when(t.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_date(t, "yyyy-MM-dd"))
    compact = F.when(t.rlike(r"^\d{8}$"), F.try_to_date(t, "yyyyMMdd"))
    return F.coalesce(dashed, compact)
