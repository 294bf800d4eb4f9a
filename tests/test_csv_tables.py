"""The CSV jobs against a brute-force reading of the same files with
Python's csv module."""

import csv
import io

import pandas as pd
import pytest

from emberline.plans import catalog
from emberline.schemas import HEADER_MAP


def python_files(folder):
    lines = pd.read_parquet(f"{folder}/incident_csv_lines.parquet").sort_values(["file_name", "line_number"])
    files = {}
    for name, group in lines.groupby("file_name"):
        files[name] = "\n".join(group["line"].tolist())
    return files


def parse(text):
    # csv.reader skips nothing: blank lines come back as empty lists
    return list(csv.reader(io.StringIO(text)))


def blank_lines(text):
    inside, blanks = False, 0
    for line in text.split("\n"):
        if not inside and line == "":
            blanks += 1
        if line.count('"') % 2 == 1:
            inside = not inside
    return blanks


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_record_audit_matches_python_csv(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    want = {}
    for name, text in python_files(folder).items():
        rows = [r for r in parse(text) if r]
        header, body = rows[0], rows[1:]
        want[name] = (len(header), len(body), sum(len(r) < len(header) for r in body),
                      sum(len(r) > len(header) for r in body), blank_lines(text))
    got = {r["file_name"]: tuple(r)[1:] for r in catalog.csv_record_audit(spark, folder).collect()}
    assert got == want


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_schema_report_and_coordinates_match_python_csv(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    report = {r["file_name"]: (r["absent_columns"], r["unmapped_headers"])
              for r in catalog.feed_schema_report(spark, folder).collect()}
    coords = {(r["file_name"], r["record_index"]): (r["latitude"], r["longitude"])
              for r in catalog.latlon_coordinates(spark, folder).collect()}
    want_coords = {}
    for name, text in python_files(folder).items():
        rows = [r for r in parse(text) if r]
        header = rows[0]
        absent = [w for o, w in HEADER_MAP.items() if o not in header]
        unmapped = [h for h in header if h not in HEADER_MAP]
        assert report[name] == (absent, unmapped)
        if "point" not in header and "latitude" in header and "longitude" in header:
            la, lo = header.index("latitude"), header.index("longitude")
            for i, r in enumerate(rows[1:], start=1):
                want_coords[(name, i)] = (_num(r, la), _num(r, lo))
    assert coords == want_coords


def _num(row, i):
    import re
    tokens = {"", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN", "<NA>",
              "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null"}
    if i >= len(row) or row[i] in tokens:
        return 0.0
    if re.fullmatch(r"\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*", row[i]):
        return float(row[i])
    return 0.0


def _csv_feed_frame(folder):
    """Records of every file parsed with Python's csv module, as feed rows
    with the file's column fallbacks flagged."""
    out = []
    for name, text in python_files(folder).items():
        rows = [r for r in parse(text) if r]
        header = rows[0]
        for i, r in enumerate(rows[1:], start=1):
            def field(h):
                return r[header.index(h)] if h in header and header.index(h) < len(r) else None
            rec = {"file_name": name, "record_index": i}
            for original, working in HEADER_MAP.items():
                rec[working] = field(original)
            rec["latitude"], rec["longitude"] = field("latitude"), field("longitude")
            rec["has_point"] = "point" in header
            rec["has_coords"] = "latitude" in header and "longitude" in header
            rec["has_address"] = "Address" in header
            rec["has_call_time"] = "Alarm DtTm" in header
            out.append(rec)
    return pd.DataFrame(out)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_csv_refresh_matches_python_csv_and_sql_rules(spark, data_dir, scale):
    import duckdb
    from emberline.plans import staging as rules
    folder = f"{data_dir}/{scale}"
    frame = _csv_feed_frame(folder)
    con = duckdb.connect()
    con.register("records", frame)
    text_cols = [c for c in frame.columns if c not in ("file_name", "record_index") and not c.startswith("has_")]
    nulled = ", ".join(f"CASE WHEN {c} IN ({rules._TOKENS_SQL}) THEN NULL ELSE {c} END AS {c}" for c in text_cols)
    point = "regexp_extract(geo_point, '^[^(]*\\(\\s*([^\\s()]+)\\s+([^\\s()]+)', {})"
    sql = f"""
    WITH n AS (SELECT file_name, record_index, has_point, has_coords, has_address, has_call_time, {nulled}
               FROM records),
    f AS (SELECT DISTINCT ON (incident_number) * FROM n WHERE incident_number IS NOT NULL
          ORDER BY incident_number, file_name, record_index),
    p AS (SELECT *, {rules.timestamp_sql('call_date')} AS d_ts, {rules.timestamp_sql('call_time')} AS t_ts,
                 {rules.coordinate_sql(point.format(1))} AS lon_v, {rules.coordinate_sql(point.format(2))} AS lat_v,
                 coalesce(address, '') AS addr FROM f)
    SELECT incident_number,
           CASE WHEN has_call_time THEN CAST(CAST(d_ts AS DATE) + CAST(t_ts AS TIME) AS TIMESTAMP)
                ELSE d_ts END AS incident_datetime,
           CASE WHEN has_address THEN addr END AS address,
           CASE WHEN has_point THEN (CASE WHEN lon_v IS NOT NULL AND lat_v IS NOT NULL AND isfinite(lat_v)
                                          AND isfinite(lon_v) THEN lat_v ELSE 0.0 END)
                WHEN has_coords THEN {rules.double_sql('latitude')} END AS latitude,
           {rules.ACTIONS_SQL} AS actions_taken,
           {rules.double_sql('property_loss')} AS property_loss,
           {rules.count_sql('number_units_responding')} AS number_units_responding
    FROM p"""
    want = {r[0]: (r[1], r[2], r[3], tuple(r[4]), r[5], r[6]) for r in con.execute(sql).fetchall()}
    got = {r["incident_number"]: (r["incident_datetime"], r["address"], r["latitude"], tuple(r["actions_taken"]),
                                  r["property_loss"], r["number_units_responding"])
           for r in catalog.csv_refresh(spark, folder).collect()}
    assert got == want
