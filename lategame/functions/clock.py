"""Game-clock parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The only accepted clock text: one or two digits, a colon, two digits, nothing else.
# ``\z`` (not ``$``) so that a trailing line break does not slip through.
CLOCK_PATTERN = r"^([0-9]{1,2}):([0-9]{2})\z"


def seconds_left(clock: Column | str = "time_remaining") -> Column:
    """Seconds left in the period from countdown text ``m:ss`` or ``mm:ss``.

    ``'4:32'`` gives 272 and ``'12:00'`` gives 720. Anything else (empty, padded,
    fractional, bare seconds, placeholders, NULL) gives NULL, so a malformed clock
    can never pass a clock test.
    """
    c = F.col(clock) if isinstance(clock, str) else clock
    minutes = F.regexp_extract(c, CLOCK_PATTERN, 1).try_cast("int")
    seconds = F.regexp_extract(c, CLOCK_PATTERN, 2).try_cast("int")
    return F.when(c.rlike(CLOCK_PATTERN), minutes * 60 + seconds).cast("int")
