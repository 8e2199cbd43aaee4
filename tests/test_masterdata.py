"""Calendar, multi-key loads and key resolution on small built rows."""

from __future__ import annotations

import datetime as dt
import random

from millwright.operators import masterdata


def test_calendar_days_weeks_and_names(spark):
    rows = masterdata.calendar(spark, "2024-12-30", "2025-01-02").collect()
    assert [r["date_key"] for r in rows] == [20241230, 20241231, 20250101]
    first = rows[0]
    assert first["iso_week"] == 1 and first["iso_weekday"] == 1 and first["day_name"] == "Monday"
    assert rows[2]["month_name"] == "January" and rows[2]["quarter"] == 1
    for r in rows:
        assert r["iso_weekday"] == r["day"].isoweekday() and r["iso_week"] == r["day"].isocalendar()[1]
    tr = masterdata.calendar(spark, "2025-01-04", "2025-01-05", "tr").first()
    assert tr["day_name"] == "Cumartesi" and tr["is_weekday"] is False


def load_one_by_one(target, source):
    """Add rows in order unless a stored or added one has the same code or name."""
    codes, names, out = {c for c, _ in target}, {n for _, n in target}, []
    for place, code, name in sorted(source):
        known = "code" if code is not None and code in codes else "name" if name is not None and name in names else None
        out.append((place, known is None, known))
        if known is None:
            codes.add(code)
            names.add(name)
    return out


def test_insert_missing_matches_on_code_or_name_in_order(spark):
    pick = random.Random(4)
    chain = [(1000 + i, f"c{i}", f"c{i + 1}" if i % 2 else f"n{i}") for i in range(20)]
    source = [(i, pick.choice([None, *"abcdefghijkl"]), pick.choice([None, *"mnopqrstuvwx"])) for i in range(80)] + chain
    source += [(200, "FR", "France"), (201, "FR", "France"), (202, "FR", "Frankreich"), (203, "XX", "France")]
    target = [("a", "m"), (None, "n"), ("b", None)]
    held = spark.createDataFrame(target, "code string, name string")
    offered = spark.createDataFrame(source, "place int, code string, name string").repartition(4)
    found = masterdata.insert_missing(held, offered, ["place"], code="code", name="name")
    assert sorted((r.place, r.added, r.known_by) for r in found.collect()) == load_one_by_one(target, source)
    grown = held.unionByName(found.filter("added AND code IS NOT NULL AND name IS NOT NULL").select("code", "name"))
    again = masterdata.insert_missing(grown, offered.dropna(), ["place"], code="code", name="name")
    assert again.filter("added").join(found.filter("added"), "place").isEmpty()


def test_resolve_keys_reports_the_unmatched(spark):
    dim = spark.createDataFrame([(1, "KRV-001"), (2, "ALM-001")], "branch_id int, branch_code string")
    src = spark.createDataFrame([("KRV-001", 5), ("XXX-009", 6), (None, 7)], "branch_code string, qty int")
    ok, missing = masterdata.resolve_keys(src, dim, "branch_code", "branch_code", "branch_id")
    assert [(r["branch_id"], r["qty"]) for r in ok.collect()] == [(1, 5)]
    assert sorted(r["qty"] for r in missing.collect()) == [6, 7]


def test_calendar_for_covers_the_stored_span(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 2, 27, 10),), (dt.datetime(2024, 3, 1, 8),)], "ts timestamp_ntz")
    assert [r["date_key"] for r in masterdata.calendar_for(df, "ts").collect()] == [20240227, 20240228, 20240229, 20240301]


def merge_one_by_one(stored, reports):
    """Apply address reports in order: partner, type, line, code -> primary."""
    book = {}
    for *key, primary in stored:
        key = (key[0], key[1], key[2] or "", key[3] or "")
        book[key] = book.get(key, False) or bool(primary)
    touched = set()
    for _, partner, kind, line, code, primary in sorted(reports, key=lambda r: r[0]):
        touched.add((partner, kind))
        key = (partner, kind, line or "", code or "")
        book.setdefault(key, False)
        if primary:
            book.update({k: k == key for k in book if k[:2] == key[:2]})
    return {k: v for k, v in book.items() if k[:2] in touched}


def test_last_primary_report_decides(spark):
    # made-up addresses for the test
    pick = random.Random(5)
    row = lambda: (pick.randrange(6), pick.choice(("HQ", "SHIPPING")), pick.choice((None, "", "Main St 1", "Side St 2", "New St 3")), pick.choice((None, "", "34000")))
    stored = [(*row(), pick.choice((None, True, False))) for _ in range(40)] + [(9, "HQ", "Main St 1", None, True)]
    reports = [(i, *row(), pick.choice((None, True, False, False))) for i in range(12)] + [(50, 9, "HQ", "New St 3", None, True), (51, 9, "HQ", "Main St 1", "", False)]
    columns = "partner_id bigint, address_type string, address_line string, postal_code string, is_primary boolean"
    merged = masterdata.merge_addresses(spark.createDataFrame(stored, columns), spark.createDataFrame(reports, "seq bigint, " + columns)).collect()
    assert {tuple(r)[:4]: r.is_primary for r in merged} == merge_one_by_one(stored, reports)


def test_table_counts_wide_has_one_column_per_year(spark, sf_small):
    from millwright.operators import listings
    from millwright.sources.tables import load_tables

    t = load_tables(spark, sf_small)
    wide = {r["table_name"]: r for r in listings.table_counts_wide(t, (2022, 2023, 2024)).collect()}
    long = listings.table_counts(t).collect()
    for r in long:
        if r["year"] in (2022, 2023, 2024):
            assert wide[r["table_name"]][str(r["year"])] == r["rows"]
    assert all(w["all_years"] == sum(r["rows"] for r in long if r["table_name"] == name) for name, w in wide.items())
