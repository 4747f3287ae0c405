"""Time text in formats that the caller names, such as ``DD/MM/YYYY HH:MM``."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

EXPORT_FORMATS = ("YYYY-MM-DD HH:MM:SS", "YYYY-MM-DD", "DD/MM/YYYY HH:MM", "DD-MM-YYYY")
# A time format's parts; MM is the month, and the minute after HH.
_PARTS = re.compile(r"(?P<year>YYYY)|(?P<day>DD)|(?P<hour>HH)|(?P<two>MM)|(?P<second>SS)")


def _places(template: str) -> dict[str, tuple[int, int]]:
    """Where each part begins (from 1) and how long it is."""
    found: dict[str, tuple[int, int]] = {}
    for part in _PARTS.finditer(template):
        name = part.lastgroup
        if name == "two":
            name = "minute" if "hour" in found else "month"
        if name in found:
            raise ValueError(f"time format {template!r} names its {name} twice")
        found[name] = (part.start() + 1, len(part.group()))
    if not {"year", "month", "day"} <= set(found) or re.search("[A-Za-z]", _PARTS.sub("", template)):
        raise ValueError(f"time format {template!r} needs YYYY, MM and DD, and knows HH, MM and SS")
    return found


def parse_format(text: Column, template: str) -> Column:
    """``text`` as ``timestamp_ntz`` if all of it fits ``template`` and the time exists."""
    places = _places(template)

    def part(name: str) -> Column:
        return F.substring(text, *places[name]) if name in places else F.lit("00")

    shape = "".join("[0-9]" if c.isalpha() else re.escape(c) for c in template)
    value = F.concat(part("year"), F.lit("-"), part("month"), F.lit("-"), part("day"), F.lit(" "),
                     part("hour"), F.lit(":"), part("minute"), F.lit(":"), part("second"))
    return F.when(text.rlike(f"^{shape}\\z"), value.try_cast("timestamp_ntz"))


def parse_formats(text: Column, templates: tuple[str, ...] = EXPORT_FORMATS) -> Column:
    """``text`` by the first of the formats that reads it, else null."""
    return F.coalesce(*[parse_format(text, t) for t in templates])
