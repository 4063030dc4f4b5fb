"""Dashboard datasets under slicers against SQL with the same filters."""

from __future__ import annotations

from plantpulse.operators import dashboard
from plantpulse.operators.prepare import Slicers, slice_fact
from plantpulse.tables import open_tables
from tests.conftest import assert_same_rows, duck_for, rows_of_duck, rows_of_spark, sf_dir

_STAR_WHERE = """
FROM production_records p
JOIN (SELECT machine_id, MIN(machine_type) AS machine_type, MIN(line) AS line,
             MIN(plant_section) AS plant_section
      FROM machine_registry WHERE machine_id IS NOT NULL GROUP BY machine_id) d
  ON p.machine_id = d.machine_id
"""


def test_kpis_by_machine_and_month_under_slicers(spark):
    folder = sf_dir("odd")
    t = open_tables(spark, folder)
    s = Slicers(
        date_from="2023-03-01",
        date_to="2024-06-30",
        sections=["Section 1", "Section 3"],
        machine_types=["L", "M"],
        shifts=["Night"],
    )
    got = dashboard.kpis_by_grain(t.production, t.machines, by=["machine_id", "month"], slicers=s).select(
        "machine_id", "month", "records", "total_units", "failure_count"
    )
    sql = f"""
    SELECT p.machine_id, CAST(month(p.shift_date) AS INTEGER) AS month, COUNT(*) AS records,
           CAST(SUM(units_produced) AS BIGINT) AS total_units, COUNT(NULLIF(failure_type, '')) AS failure_count
    {_STAR_WHERE}
    WHERE p.shift_date BETWEEN DATE '2023-03-01' AND DATE '2024-06-30'
      AND d.plant_section IN ('Section 1', 'Section 3') AND d.machine_type IN ('L', 'M')
      AND p.shift = 'Night'
    GROUP BY 1, 2
    """
    assert_same_rows(rows_of_spark(got), rows_of_duck(duck_for(folder), sql))


def test_slice_fact_keeps_unmatched_without_machine_slicers(spark):
    folder = sf_dir("odd")
    t = open_tables(spark, folder)
    s = Slicers(date_from="2024-01-01", shifts=["Day"])
    got = slice_fact(t.production, t.machines, s).count()
    sql = "SELECT COUNT(*) FROM production_records WHERE shift_date >= DATE '2024-01-01' AND shift = 'Day'"
    assert got == duck_for(folder).execute(sql).fetchone()[0]


def test_month_change_reads_prior_month_outside_date_range(spark):
    folder = sf_dir("sf0.01")
    t = open_tables(spark, folder)
    s = Slicers(date_from="2023-05-01", date_to="2023-07-31")
    got = dashboard.mom_oee_change(t.production, t.machines, s).collect()
    assert [str(r.month) for r in got] == ["2023-05-01", "2023-06-01", "2023-07-01"]
    full = {r.month: r for r in dashboard.mom_oee_change(t.production, t.machines).collect()}
    for r in got:
        assert r.prior_oee == full[r.month].prior_oee and r.prior_oee > 0


def test_measure_subset(spark):
    t = open_tables(spark, sf_dir("sf0.01"))
    df = dashboard.kpis_by_grain(t.production, t.machines, by=["shift"], measures=["oee", "records"])
    assert df.columns == ["shift", "oee", "records"]
    full = {r.shift: r for r in dashboard.kpis_by_grain(t.production, t.machines, by=["shift"]).collect()}
    for r in df.collect():
        assert r.oee == full[r.shift].oee and r.records == full[r.shift].records
