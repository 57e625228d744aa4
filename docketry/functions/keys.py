"""Display keys built by concatenating id parts without a separator."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def display_key(*parts: Column | str) -> Column:
    """Concatenate key parts, printing integral ids as integers; NULL if any part is NULL.

    These keys are for display only: without a separator, case 1 with
    participant 23 prints like case 12 with participant 3, so joins and
    groupings always use the parts themselves.
    """
    cols = [F.col(p) if isinstance(p, str) else p for p in parts]
    return F.concat(*[c.cast("string") for c in cols])


def case_id(district: Column | str = "district", caseid: Column | str = "caseid") -> Column:
    return display_key(district, caseid)


def participant_id(district: Column | str = "district", caseid: Column | str = "caseid",
                   pid: Column | str = "id") -> Column:
    return display_key(district, caseid, pid)


def full_name(first: Column | str, last: Column | str) -> Column:
    """First and last name joined by a space; NULL when either part is NULL."""
    f = F.col(first) if isinstance(first, str) else first
    g = F.col(last) if isinstance(last, str) else last
    return F.concat(f, F.lit(" "), g)
