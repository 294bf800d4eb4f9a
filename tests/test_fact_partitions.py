import datetime as dt

import pytest

from emberline.plans.fact_partitions import merge_fact, publish_fact, published_periods, read_fact

SCHEMA = "incident_id long, date_time_key date, property_loss_amount long"


def day(k):
    return dt.date(2024, 1, 1) + dt.timedelta(days=k) if k is not None else None


def rows(spark, *items):
    return spark.createDataFrame([(i, day(d), loss) for i, d, loss in items], SCHEMA)


def content(spark, folder):
    return {r.incident_id: (r.date_time_key, int(r.property_loss_amount)) for r in read_fact(spark, folder).collect()}


def test_a_merge_of_one_day_leaves_the_other_days_alone(spark, scratch):
    publish_fact(rows(spark, *[(k, k % 10, 1) for k in range(100)], (500, None, 1)), scratch)
    before = published_periods(spark, scratch)
    assert len(before) == 11
    batch = rows(spark, (3, 3, 7), (200, 3, 8))
    for _ in range(2):  # a repeated merge changes nothing
        assert merge_fact(batch, scratch) == ["2024-01-04"]
        after = published_periods(spark, scratch)
        assert {p for p in before if before[p] != after[p]} == {"2024-01-04"} and after.keys() == before.keys()
        found = content(spark, scratch)
        assert len(found) == 102 and found[3] == (day(3), 7) and found[200] == (day(3), 8) and found[13] == (day(3), 1)


def test_incidents_that_change_their_date(spark, scratch):
    publish_fact(rows(spark, (1, 0, 1), (2, 1, 1), (3, 40, 1), (4, None, 1)), scratch, every="month")
    assert merge_fact(rows(spark, (1, 40, 2), (4, 70, 2)), scratch, every="month") == ["2024-01", "2024-02", "2024-03", "none"]
    assert content(spark, scratch) == {1: (day(40), 2), 2: (day(1), 1), 3: (day(40), 1), 4: (day(70), 2)}
    assert merge_fact(rows(spark), scratch, every="month") == []
    with pytest.raises(ValueError, match="repeated"):
        merge_fact(rows(spark, (9, 1, 1), (9, 2, 1)), scratch, every="month")
    assert len(content(spark, scratch)) == 4
