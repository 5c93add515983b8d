import datetime as dt
import random

import pytest

from tablesync.plans import case_upkeep
from tablesync.tables import SCHEMAS_DDL
from tests.expected import assert_matches_sql


def day(n):
    return dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc) + dt.timedelta(days=n)


def cases_of(spark, rows):
    return spark.createDataFrame([(i, 1, plu, day(s), None if e is None else day(e), status, 0.5) for i, plu, s, e, status in rows],
                                 SCHEMAS_DDL["stock_cases"])


@pytest.mark.parametrize("tables", ["sf0001", "odd"])
def test_jobs_match_sql(spark, request, tables):
    base = request.getfixturevalue(tables)
    assert_matches_sql(case_upkeep.cases_close_by_sales(spark, base), base, case_upkeep.CLOSED_BY_SALES_SQL)
    assert_matches_sql(case_upkeep.cases_archive_closed(spark, base), base, case_upkeep.ARCHIVED_CASES_SQL)


def test_overlapping_cases_merge_as_in_a_plain_search(spark):
    rng = random.Random(4)
    rows = []
    for i in range(150):
        start, status = rng.randint(0, 60), rng.choice([1, 2, 2, 2, 2, 2])
        rows.append((i, rng.randint(1, 8), start, rng.choice([None, start - 1, start + 2, start + 5]) if status == 2 else None, status))
    # A union of all pairs that overlap, repeated until nothing changes.
    end = {i: 10**6 if status == 1 else None if e is None else max(s, e) for i, _, s, e, status in rows}
    group = {row[0]: row[0] for row in rows}
    order = {row[0]: (row[2], row[0]) for row in rows}
    changed = True
    while changed:
        changed = False
        for a in rows:
            for b in rows:
                i, j = a[0], b[0]
                if a[1] == b[1] and None not in (end[i], end[j]) and a[2] <= end[j] and b[2] <= end[i] and group[i] != group[j]:
                    first = min(group[i], group[j], key=order.get)
                    group[i] = group[j] = first
                    changed = True
    checks = spark.createDataFrame([(k, k % 160, 1, day(1), None, None) for k in range(300)] * 2, SCHEMAS_DDL["shelf_checks"])
    cases, moved = case_upkeep.merge_overlapping(cases_of(spark, rows), checks)
    found = {row["case_id"]: row for row in case_upkeep.checks_per_case(cases, moved).collect()}
    assert set(found) == set(group.values()) and len(found) < len(rows)
    for kept, row in found.items():
        members = [r for r in rows if group[r[0]] == kept]
        assert row["merged_cases"] == len(members)
        assert row["check_count"] == sum(group.get(k % 160) == kept for k in range(300))
        if len(members) > 1:
            still_open = any(r[4] == 1 for r in members)
            last = max(end[r[0]] for r in members)
            assert row["status"] == (1 if still_open else 2)
            assert row["close_date"] == (None if still_open else day(last).replace(tzinfo=None))
    again, _ = case_upkeep.merge_overlapping(cases.drop("merged_cases"), moved)
    assert again.where("merged_cases > 1").isEmpty()


def test_a_stopped_move_leaves_each_case_in_one_table(spark, tmp_path, monkeypatch):
    rows = [(1, 1, 0, 3, 2), (2, 1, 0, None, 1), (3, 1, 0, None, 2), (4, 1, 0, 40, 2)]
    archive = case_upkeep.CaseArchive(spark, str(tmp_path / "cases"))
    archive.create(cases_of(spark, rows))

    def stop(*_):
        raise InterruptedError

    with monkeypatch.context() as patch:
        patch.setattr(archive, "_write_live", stop)
        with pytest.raises(InterruptedError):
            archive.move_closed()
    def stores():
        return {(row["case_id"], row["store"]) for row in archive.read().collect()}

    assert stores() == {(i, "live") for i in range(1, 5)}
    for _ in range(2):
        archive.move_closed()
        assert archive.read().count() == 4
        assert stores() == {(1, "archive"), (2, "live"), (3, "live"), (4, "archive")}
    assert archive.last_move() == 1
