import datetime as dt

import pytest
from pyspark.sql import functions as F

from tempest.plans import ingest, summary
from tempest.session import scratch_path
from tempest.sources.tables import read_table
from tests.oracle import duck


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_refreshed_summary_equals_one_made_anew(spark, data_root, folder):
    stored, raw = [read_table(spark, f"{data_root}/{folder}", n) for n in ("weather_readings", "weather_raw")]
    path, again = scratch_path(spark, "summary"), scratch_path(spark, "compacted")
    summary._add_part(summary.daily_sums(stored), path, "0")
    before = {(r.city, r.date): r for r in summary.stored_summary(spark, path).collect()}
    added = ingest.new_readings(stored, ingest.load_candidates(ingest.stage_raw_latest(raw)), dt.datetime(2025, 12, 1))
    changed = summary.refresh_daily_summary(added, path, "1").collect()
    anew = summary.daily_summary(summary.daily_sums(ingest.load_readings(stored, raw)))
    present = {(r.city, r.date): r for r in summary.stored_summary(spark, path).collect()}
    assert present == {(r.city, r.date): r for r in anew.collect()}

    assert sum(r.reading_count - r.old_reading_count for r in changed) == added.count() > 0
    days = {(r.city, r.date): r for r in changed}
    assert {k for k, r in present.items() if before.get(k) != r} <= set(days)
    for key, row in days.items():
        old = before.get(key)
        assert (row.old_reading_count, row.old_avg_temp_c) == ((old.reading_count, old.avg_temp_c) if old else (0, None))
        assert (row.reading_count, row.avg_temp_c) == (present[key].reading_count, present[key].avg_temp_c)

    # repeating a load adds nothing, and compacting changes nothing
    assert sorted(map(str, summary.refresh_daily_summary(added, path, "1").collect())) == sorted(map(str, changed))
    summary.compact(spark, path, again)
    assert {(r.city, r.date): r for r in summary.stored_summary(spark, again).collect()} == present


def test_monthly_documents_from_daily_sketches(spark, sf_small):
    exact = {(r.requested_name, r.period.date() if hasattr(r.period, "date") else r.period): r
             for r in duck(sf_small, summary.DISTINCT_DOCUMENTS_MONTHLY_SQL).itertuples()}
    got = summary.distinct_documents_monthly_approx_from_tables(spark, sf_small).collect()
    assert len(got) == len(exact)
    off = [abs(r.approx_documents / exact[r.requested_name, r.period].documents - 1) for r in got]
    assert sum(x > 0.05 for x in off) <= 0.05 * len(off)
    assert all(r.landed_rows == exact[r.requested_name, r.period].landed_rows for r in got)
