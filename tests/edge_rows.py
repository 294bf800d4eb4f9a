"""Small invented feed rows covering the cleaning edge cases."""

from emberline.schemas import FEED_TEXT_COLUMNS

# Columns given per row; every other feed column is null.  The third action of
# incident 102 is a single space.
EDGE_COLUMNS = (
    "incident_number", "call_date", "call_time", "address", "battalion", "supervisor_district",
    "neighborhood_district", "geo_point", "action_taken_primary", "action_taken_secondary",
    "action_taken_other", "property_loss", "number_units_responding", "civilian_injuries",
    "firefighter_injuries",
)
EDGE_ROWS = (
    ("101", "2024-01-01", "2024-01-01T08:15:30", "100 MAIN ST", "B01", "06", "Harbor", "POINT (-122.41 37.77)",
     "Extinguish", "Investigate", "", "0", "2", "0", "0"),
    ("102", "2024-01-31", "2024-02-01T00:10:05", "OAK ST / 5TH AVE", "B01", "06", "Harbor", "POINT(-122.5 37.7)",
     "", "Ventilate", " ", "999.5", "2.9", "1", "0"),
    ("101", "2024-01-05", "2024-01-05T09:00:00", "1 LATER RD", "B09", "09", "Hill", "POINT (1 2)",
     "Rescue", "", "", "50000", "9", "5", "5"),
    ("N/A", "2024-01-06", "2024-01-06T10:00:00", "2 NOKEY RD", "B09", "09", "Hill", "POINT (1 2)",
     "Rescue", "", "", "70000", "9", "5", "5"),
    ("103", "2024-02-05", "bad", "12A PINE ST", "NA", "NULL", "", "junk", "N/A", "", "", "1000", "5f", "0", "2"),
    ("104", "2024-02-06", "2024-02-06T23:59:59", "", "B02", "03", "Hill", "", "Rescue", "Rescue", "Salvage",
     "10000", "4", "", ""),
    ("105", "2024-02-07", "2024-02-07T08:00:00", "100 1/2 ELM ST", "B02", "03", "Hill", "POINT (-122.4 x)",
     "None", "", "", "-5", "-1.7", "0", "0"),
    ("106", "2024-02-12", "2024-02-12T12:00:00", "500", "B01", "06", "Hill", "POINT (-122.3 37.8 9)",
     "", "", "", "1,500", "3", "0", "0"),
)


def edge_feed(spark):
    """The edge rows as a feed table, with src_row in file order."""
    rows = []
    for pos, values in enumerate(EDGE_ROWS):
        given = dict(zip(EDGE_COLUMNS, values))
        rows.append((pos, *[given.get(c) for c in FEED_TEXT_COLUMNS]))
    schema = "src_row bigint, " + ", ".join(f"{c} string" for c in FEED_TEXT_COLUMNS)
    return spark.createDataFrame(rows, schema)
