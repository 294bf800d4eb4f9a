import csv
import io

# Invented CSV files: quoted commas, doubled quotes, a quoted line break, a
# blank line, a short and an over-long record, and a file without a point.
FILE_A = [
    'Incident Number,Incident Date,Alarm DtTm,Address,point,Estimated Property Loss,Action Taken Primary',
    '201,2024-01-01,2024-01-01T10:00:00,"1 ELM ST, REAR",POINT (-1.5 2.5),100,"Say ""hi"""',
    '',
    '202,2024-01-02,2024-01-02T11:00:00,"multi',
    'line",POINT (1 2),5,x',
    '203,2024-01-03',
    '204,2024-01-04,2024-01-04T12:00:00,9 OAK,POINT (3 4),7,y,extra,more',
    '201,2024-01-09,2024-01-09T09:00:00,LATER,POINT (9 9),1,z',
]
FILE_B = [
    'Incident Number,Incident Date,latitude,longitude,Ignition Cause',
    '301,2024-02-01,37.5,bad,arson',
    '201,2024-02-02, 1e1 ,-2,',
]


def lines_df(spark):
    rows = [("a.csv", i + 1, line) for i, line in enumerate(FILE_A)]
    rows += [("b.csv", i + 1, line) for i, line in enumerate(FILE_B)]
    return spark.createDataFrame(rows, "file_name string, line_number bigint, line string")


def python_records(lines):
    text = "\n".join(lines)
    return [r for r in csv.reader(io.StringIO(text)) if r]


def test_csv_files_read_like_the_line_route(spark, scratch):
    from emberline.plans.staging import build_staging
    from emberline.sources.csv_files import read_csv_feed
    folder = f"{scratch}/export"
    import os
    os.makedirs(folder)
    # the same invented export split into two files sharing one header
    header, body = FILE_A[0], [line for line in FILE_A[1:]]
    with open(f"{folder}/part-1.csv", "w") as f:
        f.write("\n".join([header, *body[:4]]) + "\n")
    with open(f"{folder}/part-2.csv", "w") as f:
        f.write("\n".join([header, *body[4:]]) + "\n")
    read = read_csv_feed(spark, folder)
    assert "call_number" in read.feed.absent and "address" not in read.feed.absent
    assert [r["src_row"] for r in read.feed.rows.orderBy("src_row").collect()] == list(range(1, 6))
    got = {r["incident_number"]: r for r in build_staging(read.feed).collect()}
    assert sorted(got) == ["201", "202", "203", "204"]
    assert got["201"]["address"] == "1 ELM ST, REAR" and got["202"]["address"] == "multi\nline"
    assert got["201"]["actions_taken"] == ['Say "hi"']
    assert read.malformed.count() >= 1
