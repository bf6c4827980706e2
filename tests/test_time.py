"""Wall-clock conversions across a clock change of the session's zone."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from genrepulse.functions.time import utc_as_wall_clock, wall_clock_as_utc, wall_clock_hour


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_wall_clock_does_not_depend_on_the_session_zone(spark, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        # 02:30 on 8 March does not exist in New York.
        values = ["2026-03-08 02:30:15.123456", "2026-03-20 02:59:59.999999", "1969-12-31 23:10:00"]
        ts = F.col("t").cast("timestamp_ntz")
        rows = spark.createDataFrame([(v,) for v in values], "t string").select(
            F.unix_micros(wall_clock_as_utc(ts)).alias("micros"),
            utc_as_wall_clock(wall_clock_as_utc(ts)).cast("string").alias("back"),
            wall_clock_hour(ts).cast("string").alias("hour"),
        )
        assert [tuple(r) for r in rows.collect()] == [
            (1772937015123456, values[0], "2026-03-08 02:00:00"),
            (1773975599999999, values[1], "2026-03-20 02:00:00"),
            (-3000000000, values[2], "1969-12-31 23:00:00"),
        ]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
