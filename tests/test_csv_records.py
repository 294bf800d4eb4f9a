"""CSV records of files cut into many blocks and read by many tasks."""

import csv
import io
import os
import random

import pytest

from emberline.plans import jobs

SCHEMA = "file_name string, line_number long, line string"


def made_up_file(seed, count=60):
    """Invented records with quoted commas, quotes, line breaks and blank lines."""
    rng, out = random.Random(seed), io.StringIO()
    writer = csv.writer(out, lineterminator="\n")
    writer.writerow(["Incident Number", "Address", "City"])
    for k in range(count):
        writer.writerow([k, rng.choice(["1 A ST", 'the "old" mill', "2 B, REAR", "x\n\ny", "a\n\"b\"\nc", ""]), "SF"][:rng.choice([2, 3, 3, 3])])
        if rng.random() < 0.2:
            out.write("\n")
    return out.getvalue()


def python_records(text):
    return [r for r in csv.reader(io.StringIO(text)) if r]


def test_load_with_a_header_map_and_numeric_keys(spark, scratch):
    os.makedirs(f"{scratch}/csv")
    for name, text in {"a": "ID,Town\n007,SF\n7,LA\nx7,LA\n", "b": "Town,ID,latitude,longitude\nNY, 8 ,1e999,2\nNY,07,1,1\n"}.items():
        with open(f"{scratch}/csv/{name}.csv", "w") as f:
            f.write(text)
    result = jobs.run_full_refresh(spark, f"{scratch}/csv", f"{scratch}/w", source_format="csv", numeric_keys=True,
                                   header_map={"ID": "incident_number", "Town": "city"})
    rows = {r.incident_number: (r.city, r.latitude, r.longitude) for r in jobs.read_staging(spark, f"{scratch}/w").collect()}
    assert result.rows == 3 and rows == {"7": ("SF", None, None), "x7": ("LA", None, None), "8": ("NY", 0.0, 2.0)}
