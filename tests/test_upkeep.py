"""The stored defendant table after a release equals a full rebuild."""

from collections import Counter

from test_timing import FOLDERS, in_order, squished

from docketry.functions.clean import clean_strings
from docketry.plans import upkeep
from docketry.plans.wide_table import WIDE_COLUMNS, build_wide_table
from docketry.sources.store import read_current


@FOLDERS
def test_changed_cases_are_replaced(spark, request, folder, scratch):
    base = request.getfixturevalue(folder)
    old, new = ({(squished(r.district), r.id): tuple(v for c, v in r.asDict().items() if c not in ("district", "id")) for r in in_order(spark, base, t)}
                for t in ("prior_cases", "cases"))
    changed = {f"{d}{c}" for d, c in old.keys() | new.keys() if old.get((d, c)) != new.get((d, c))}
    rows = upkeep.incremental_defendant_table(spark, base, scratch).collect()
    full = Counter(tuple(r) for r in clean_strings(build_wide_table(spark, base)).collect())
    assert Counter(tuple(r)[:-1] for r in rows) == full and len(rows[0]) == len(WIDE_COLUMNS) + 1
    assert {r.refreshed for r in rows} == {True, False} and all(r.refreshed == (r.case_id in changed) for r in rows)
    again = upkeep.apply_release(spark, base, scratch).select(*WIDE_COLUMNS).collect()
    assert Counter(map(tuple, again)) == full
    assert read_current(spark, scratch, upkeep.TABLE).count() == len(rows)
