"""How rooms are filled: nights sold per month, and bookings that clash."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsmith.functions.text import text_key
from rowsmith.plans.common import CLEAN_BOOKINGS_SQL, clean_bookings
from rowsmith.sources.tables import read_table

# Days of a slice of the calendar in which stays in one room are compared.
SLICE_DAYS = 7


def stays(bookings: DataFrame) -> DataFrame:
    """Bookings that hold a known room for at least one night."""
    return bookings.where(F.col("room_id").isNotNull() & (F.col("check_out_date") > F.col("check_in_date")))


def nights_sold(bookings: DataFrame) -> DataFrame:
    """``room_id``, ``month`` and the number of its nights that some booking sells.

    The nights of a month are the bits of a number, so overlapping bookings are
    merged by OR before the shuffle and no row per night is made.
    """
    last = F.date_sub("check_out_date", 1)
    months = stays(bookings).select(
        "room_id",
        "check_in_date",
        "check_out_date",
        F.explode(F.sequence(F.trunc("check_in_date", "month"), F.trunc(last, "month"), F.expr("INTERVAL 1 MONTH"))).alias("month"),
    )
    start = F.greatest("check_in_date", "month")
    nights = F.date_diff(F.least(F.col("check_out_date"), F.add_months("month", 1)), start)
    one = F.lit(1).cast("bigint")
    bits = F.call_function("shiftleft", F.call_function("shiftleft", one, nights) - one, F.dayofmonth(start) - 1)
    return months.groupBy("room_id", "month").agg(F.bit_count(F.bit_or(bits)).cast("bigint").alias("nights"))


def monthly_room_occupancy(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of the available room nights that were sold, per month and room type."""
    rooms = read_table(spark, source_dir, "rooms").select("room_id", text_key("room_type").alias("room_type")).distinct()
    sizes = rooms.groupBy(F.col("room_type").alias("type")).agg(F.count("*").alias("rooms"))
    sold = (
        nights_sold(clean_bookings(spark, source_dir))
        .join(rooms, "room_id")
        .groupBy("month", "room_type")
        .agg(F.sum("nights").alias("nights_sold"))
    )
    available = F.col("rooms") * F.dayofmonth(F.last_day("month"))
    return sold.join(sizes, F.col("room_type").eqNullSafe(F.col("type"))).select(
        "month",
        "room_type",
        "nights_sold",
        available.alias("nights_available"),
        (F.col("nights_sold") / available).alias("occupancy"),
    )


MONTHLY_ROOM_OCCUPANCY_SQL = f"""
    WITH b AS ({CLEAN_BOOKINGS_SQL}),
    n AS (SELECT DISTINCT room_id, unnest(generate_series(check_in_date, check_out_date - 1, INTERVAL 1 DAY))::DATE AS night
          FROM b WHERE check_out_date > check_in_date),
    r AS (SELECT DISTINCT room_id, rtrim(lower(room_type), ' ') AS room_type FROM rooms),
    t AS (SELECT room_type, count(*) AS rooms FROM r GROUP BY room_type),
    s AS (SELECT date_trunc('month', night)::DATE AS month, room_type, count(*) AS nights_sold
          FROM n JOIN r USING (room_id) GROUP BY ALL)
    SELECT month, s.room_type, nights_sold, rooms * day(last_day(month)) AS nights_available,
           nights_sold / (rooms * day(last_day(month)))::DOUBLE AS occupancy
    FROM s JOIN t ON s.room_type IS NOT DISTINCT FROM t.room_type
"""


def _slice(day: Column) -> Column:
    return F.floor(F.unix_date(day) / SLICE_DAYS)


def clashing_stays(bookings: DataFrame) -> DataFrame:
    """Pairs of bookings that hold the same room for a common night.

    Stays meet per room and slice of the calendar, so a busy room is spread over
    as many keys as it has weeks. A pair that shares several slices is reported
    in the one where its first common night lies.
    """
    held = stays(bookings).select("booking_id", "room_id", F.col("check_in_date").alias("start"), F.col("check_out_date").alias("end"))
    held = held.withColumn("slice", F.explode(F.sequence(_slice(F.col("start")), _slice(F.date_sub("end", 1)))))
    a, b = held.alias("a"), held.alias("b")
    start, end = F.greatest("a.start", "b.start"), F.least("a.end", "b.end")
    return a.join(
        b,
        (F.col("a.room_id") == F.col("b.room_id"))
        & (F.col("a.slice") == F.col("b.slice"))
        & (F.col("a.booking_id") < F.col("b.booking_id"))
        & (start < end)
        & (F.col("a.slice") == _slice(start)),
    ).select(
        F.col("a.room_id").alias("room_id"),
        F.col("a.booking_id").alias("first_booking_id"),
        F.col("b.booking_id").alias("second_booking_id"),
        F.date_diff(end, start).alias("shared_nights"),
    )


def double_booked_rooms(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pairs of bookings that hold the same room for at least one common night."""
    return clashing_stays(clean_bookings(spark, source_dir))


DOUBLE_BOOKED_ROOMS_SQL = f"""
    WITH b AS ({CLEAN_BOOKINGS_SQL}), s AS (SELECT * FROM b WHERE check_out_date > check_in_date)
    SELECT x.room_id, x.booking_id AS first_booking_id, y.booking_id AS second_booking_id,
           least(x.check_out_date, y.check_out_date) - greatest(x.check_in_date, y.check_in_date) AS shared_nights
    FROM s x JOIN s y ON x.room_id = y.room_id AND x.booking_id < y.booking_id
     AND x.check_in_date < y.check_out_date AND y.check_in_date < x.check_out_date
"""
