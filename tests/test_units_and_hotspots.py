"""Hand-worked rows for the log of sent units and the map of hot spots."""

import math
import statistics
from datetime import datetime

from emberline.plans import hotspots, unit_responses
from emberline.sources import tables
from emberline.sources.feed import as_feed


def test_units_of_each_incident(spark, scratch):
    feed = as_feed(spark.createDataFrame(
        [(1, "1", "2020-01-01T10:00:00"), (2, "1", "2020-01-01T09:00:00"), (3, "2", "bad")], "src_row long, incident_number string, call_time string"))
    log = [("1", "E1", "2020-01-01T10:02:30"), ("1", "E1", "2020-01-01T10:01:30"), ("1", "E1", "2020-01-01T09:30:00"),
           ("1", "E2", "2020-01-01 10:01:30"), ("1", "E3", "2020-01-01T10:05:00"), ("1", "E4", None), ("1", "e1", "garbage"),
           ("2", "E1", "2020-01-01T10:00:00"), ("3", "E1", "2020-01-01T10:00:00"), ("N/A", None, None), ("1", "NULL", None)]
    rows = spark.createDataFrame([(i, *r) for i, r in enumerate(log)], "response_id long, incident_number string, unit string, arrival_time string")
    units = unit_responses.load_unit_responses(feed, rows, scratch)
    at = lambda minute, second: datetime(2020, 1, 1, 10, minute, second)
    assert {tuple(r) for r in units.collect()} == {
        ("1", "E1", at(1, 30), 1.5, 1), ("1", "E2", at(1, 30), 1.5, 1), ("1", "E3", at(5, 0), 5.0, 3), ("1", "E4", None, None, None),
        ("1", "e1", None, None, None), ("2", "E1", at(0, 0), None, 1)}
    aside = tables.read_published(spark, tables.table_dir(scratch, None, unit_responses.QUARANTINE_TABLE))
    assert {(r.response_id, r.incident_number, r.reason) for r in aside.collect()} == {
        (8, "3", "unknown incident"), (9, "N/A", "no incident number"), (10, "1", "no unit")}


def spots(spark, points):
    rows = spark.createDataFrame(points, "latitude double, longitude double")
    return {(r.cell_x, r.cell_y): (r.incidents, r.z_score) for r in hotspots.incident_hotspots(rows).collect()}


def test_hot_cells_stand_out(spark):
    cells = {(0, 0): 9, (1, 0): 7, (1, 1): 5, (40, 40): 1, (-60, 7): 1, (90, -3): 2}
    points = [((y + 0.5) / 200, (x + 0.5) / 200) for (x, y), n in cells.items() for _ in range(n)]
    found = spots(spark, points + [(0.0, 0.0), (90.5, 1.0), (1.0, -181.0), (None, None), (math.nan, 1.0)])
    n, mean, deviation = len(cells), statistics.mean(cells.values()), statistics.pstdev(cells.values())
    for (x, y), own in cells.items():
        near = [c for (a, b), c in cells.items() if abs(a - x) <= 1 and abs(b - y) <= 1]
        w = len(near)
        z = (sum(near) - mean * w) / (deviation * math.sqrt((n * w - w * w) / (n - 1)))
        assert found[x, y][0] == own and abs(found[x, y][1] - z) < 2e-6
    assert len(found) == n


def test_cells_without_contrast_have_no_score(spark):
    assert spots(spark, []) == {}
    assert spots(spark, [(1.001, 1.001)]) == {(200, 200): (1, None)}
    assert spots(spark, [(1.001, 1.001), (5.001, 5.001)]) == {(200, 200): (1, None), (1000, 1000): (1, None)}
    assert spots(spark, [(1.001, 1.001), (1.001, 1.001), (1.006, 1.001)]) == {(200, 200): (2, None), (200, 201): (1, None)}
