"""Read-only hotel reports: bookings, guests, rooms and payments.

Each report reads the raw tables, cleans re-sent rows where its rule says so,
and leaves join strategy to the planner: guests and rooms are joined by key,
and adaptive execution broadcasts them only after measuring them, and splits
the partition of the corporate travel desk, which holds a large share of all
bookings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsmith.functions.text import has_word, same_text, starts_with_ignore_case, text_key
from rowsmith.operators.relational import count_matches, not_in, rows_at_max
from rowsmith.plans.common import CLEAN_BOOKINGS_SQL, clean_bookings
from rowsmith.sources.tables import read_table, table_path

# ---------------------------------------------------------------- booking report

BOOKING_REPORT_SQL = f"""
    WITH b AS ({CLEAN_BOOKINGS_SQL})
    SELECT b.booking_id, g.customer_name, b.check_in_date, r.room_type, b.total_amount
    FROM b JOIN guests g ON g.customer_id = b.customer_id
           JOIN rooms r ON r.room_id = b.room_id
"""


def booking_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each booking with its guest's name, check-in date, room type and amount.

    Bookings whose guest or room is missing or unknown drop out (inner joins).
    """
    b = clean_bookings(spark, source_dir)
    g = read_table(spark, source_dir, "guests").select("customer_id", "customer_name")
    r = read_table(spark, source_dir, "rooms").select("room_id", "room_type")
    return (
        b.join(g, "customer_id")
        .join(r, "room_id")
        .select("booking_id", "customer_name", "check_in_date", "room_type", "total_amount")
    )


# --------------------------------------------------------------- active bookings

ACTIVE_BOOKINGS_SQL = f"""
    WITH b AS ({CLEAN_BOOKINGS_SQL})
    SELECT b.booking_id, g.customer_name, r.room_type, b.check_in_date, b.check_out_date
    FROM b JOIN guests g ON g.customer_id = b.customer_id
           JOIN rooms r ON r.room_id = b.room_id
    WHERE rtrim(lower(r.room_status)) = 'occupied'
"""

# The view is kept as SQL text, which Spark resolves again on every use, so it
# follows whatever the base views point at when it is read. A booking id is
# kept when all its rows agree: per column, all NULL, or none NULL with equal
# minimum and maximum (plain aggregates, so the grouping stays hash-based).
_VIEW_COLUMNS = ("customer_id", "room_id", "check_in_date", "check_out_date", "total_amount")
_AGREEMENT = ",\n               ".join(
    f"count({c}) AS n_{c}, min({c}) AS lo_{c}, max({c}) AS hi_{c}" for c in _VIEW_COLUMNS
)
_ALL_AGREE = " AND ".join(f"(n_{c} = 0 OR (n_{c} = n AND lo_{c} = hi_{c}))" for c in _VIEW_COLUMNS)

ACTIVE_BOOKINGS_VIEW = (
    """
    CREATE OR REPLACE TEMPORARY VIEW {view} AS
    WITH grouped AS (
        SELECT booking_id, count(*) AS n,
               """
    + _AGREEMENT
    + """
        FROM {bookings} GROUP BY booking_id
    ), b AS (
        SELECT booking_id, lo_customer_id AS customer_id, lo_room_id AS room_id,
               lo_check_in_date AS check_in_date, lo_check_out_date AS check_out_date
        FROM grouped WHERE """
    + _ALL_AGREE
    + """
    )
    SELECT b.booking_id, g.customer_name, r.room_type, b.check_in_date, b.check_out_date
    FROM b JOIN {guests} g ON g.customer_id = b.customer_id
           JOIN {rooms} r ON r.room_id = b.room_id
    WHERE rtrim(lower(r.room_status)) = 'occupied'
"""
)


def register_active_bookings(
    spark: SparkSession,
    bookings: str = "bookings",
    guests: str = "guests",
    rooms: str = "rooms",
    view: str = "active_bookings",
) -> DataFrame:
    """Create the ``active_bookings`` view over the named base tables or views.

    A booking is active when its room's status is 'Occupied' (ignoring case and
    trailing blanks); stay dates play no part.
    """
    spark.sql(ACTIVE_BOOKINGS_VIEW.format(view=view, bookings=bookings, guests=guests, rooms=rooms))
    return spark.table(view)


def active_bookings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bookings whose room is occupied, read through the ``active_bookings`` view.

    The base views are SQL text over the tables' folders, which Spark resolves on
    every use, so the view also shows files that arrive later.
    """
    for name in ("bookings", "guests", "rooms"):
        path = table_path(source_dir, name).replace("`", "``")
        spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW _rowsmith_{name} AS SELECT * FROM parquet.`{path}`")
    return register_active_bookings(
        spark, "_rowsmith_bookings", "_rowsmith_guests", "_rowsmith_rooms"
    )


# ----------------------------------------------------------- rooms never booked

ROOMS_NEVER_BOOKED_SQL = """
    SELECT * FROM rooms WHERE room_id NOT IN (SELECT room_id FROM bookings)
"""


def rooms_never_booked(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rooms whose id is ``NOT IN`` the booked room ids, with SQL's NULL rule."""
    rooms = read_table(spark, source_dir, "rooms")
    bookings = read_table(spark, source_dir, "bookings")
    return not_in(rooms, "room_id", bookings, "room_id")


# ----------------------------------------------------------------- repeat guests

REPEAT_GUESTS_SQL = f"""
    WITH b AS ({CLEAN_BOOKINGS_SQL})
    SELECT g.customer_id, g.customer_name, count(b.booking_id) AS booking_count
    FROM b JOIN guests g ON g.customer_id = b.customer_id
    GROUP BY g.customer_id, g.customer_name
    HAVING count(b.booking_id) > 1
"""


def repeat_guests(spark: SparkSession, source_dir: str) -> DataFrame:
    """Guests with two or more bookings and their booking counts.

    Bookings are counted per guest before the join, so the join meets one row
    per guest however many bookings the travel desk holds.
    """
    counts = (
        clean_bookings(spark, source_dir)
        .groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("booking_count"))
        .where(F.col("booking_count") > 1)
    )
    guests = read_table(spark, source_dir, "guests").select("customer_id", "customer_name")
    return counts.join(guests, "customer_id").select("customer_id", "customer_name", "booking_count")


# -------------------------------------------------------------- largest bookings

LARGEST_BOOKINGS_SQL = f"""
    WITH b AS ({CLEAN_BOOKINGS_SQL})
    SELECT * FROM b WHERE total_amount = (SELECT max(total_amount) FROM b)
"""


def largest_bookings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every booking whose amount equals the largest amount, ties kept."""
    return rows_at_max(clean_bookings(spark, source_dir), "total_amount")


# --------------------------------------------------------------- monthly revenue

MONTHLY_REVENUE_SQL = f"""
    WITH b AS ({CLEAN_BOOKINGS_SQL}),
    m AS (SELECT range::INTEGER AS month FROM range(1, 13))
    SELECT m.month, CAST(sum(b.total_amount) AS DECIMAL(38,2)) AS revenue
    FROM m LEFT JOIN b ON month(b.check_in_date) = m.month
    GROUP BY m.month
"""


def revenue_by_month(bookings: DataFrame) -> DataFrame:
    """Sum of amounts by month number of check-in, pooling years; all 12 months.

    A month without a non-NULL amount has NULL revenue, not zero. The sum is
    partial-aggregated to at most 12 rows before meeting the 12-row calendar.
    """
    spark = bookings.sparkSession
    sums = bookings.groupBy(F.month("check_in_date").alias("month")).agg(
        F.sum("total_amount").cast("decimal(38,2)").alias("revenue")
    )
    months = spark.range(1, 13).select(F.col("id").cast("int").alias("month"))
    return months.join(F.broadcast(sums), "month", "left").select("month", "revenue")


def monthly_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue for each month number 1 to 12 over all years of bookings."""
    return revenue_by_month(clean_bookings(spark, source_dir))


# ------------------------------------------------------------- guest days stayed

GUEST_DAYS_STAYED_SQL = f"""
    WITH b AS ({CLEAN_BOOKINGS_SQL}),
    top AS (SELECT customer_id, max(booking_id) AS top FROM b GROUP BY customer_id)
    SELECT g.customer_id,
           CAST(date_diff('day', b.check_in_date, b.check_out_date) AS INTEGER) AS days_stayed
    FROM guests g LEFT JOIN top ON top.customer_id = g.customer_id
                  LEFT JOIN b ON b.booking_id = top.top
"""


def guest_days_stayed(spark: SparkSession, source_dir: str) -> DataFrame:
    """For each guest, the length in days of their booking with the highest id.

    NULL when either date is missing or the guest has no booking. The latest
    booking is picked with a partial aggregation of (booking_id, days) structs.
    """
    b = clean_bookings(spark, source_dir)
    days = F.datediff("check_out_date", "check_in_date")
    last = b.groupBy("customer_id").agg(
        F.max(F.struct(F.col("booking_id"), days.alias("days"))).alias("_last")
    )
    guests = read_table(spark, source_dir, "guests").select("customer_id")
    return guests.join(last, "customer_id", "left").select(
        "customer_id", F.col("_last.days").cast("int").alias("days_stayed")
    )


# ------------------------------------------------------- guests without bookings

GUESTS_WITHOUT_BOOKINGS_SQL = """
    SELECT customer_id, customer_name FROM guests g
    WHERE NOT EXISTS (SELECT 1 FROM bookings b WHERE b.customer_id = g.customer_id)
"""


def guests_without_bookings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Guests that no bookings row names (an anti join).

    Booked guest ids are made distinct first, map-side, so a guest with a huge
    share of the bookings sends one row per task to the join instead of all of
    them (the skew handling of adaptive execution cannot split the right side
    of an anti join).
    """
    guests = read_table(spark, source_dir, "guests").select("customer_id", "customer_name")
    booked = read_table(spark, source_dir, "bookings").select("customer_id").distinct()
    return guests.join(booked, "customer_id", "left_anti")


# -------------------------------------------------------- bookings per room type

BOOKINGS_PER_ROOM_TYPE_SQL = f"""
    WITH b AS ({CLEAN_BOOKINGS_SQL})
    SELECT r.room_type, count(b.booking_id) AS booking_count
    FROM rooms r LEFT JOIN b ON b.room_id = r.room_id
    GROUP BY r.room_type
"""


def bookings_per_room_type(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bookings per exact room type text, types without bookings included (0).

    Bookings are first counted per room, then summed per type.
    """
    rooms = read_table(spark, source_dir, "rooms").select("room_id", "room_type")
    per_room = count_matches(rooms, "room_id", clean_bookings(spark, source_dir), "room_id", "n")
    return per_room.groupBy("room_type").agg(F.sum("n").cast("bigint").alias("booking_count"))


# ------------------------------------------------------------- guest name prefix

GUEST_NAME_PREFIX_SQL = """
    SELECT customer_id, customer_name FROM guests WHERE starts_with(lower(customer_name), 'j')
"""


def guests_with_name_prefix(spark: SparkSession, source_dir: str, prefix: str) -> DataFrame:
    """Guests whose name starts with ``prefix``, ignoring case (``LIKE 'J%'``)."""
    guests = read_table(spark, source_dir, "guests").select("customer_id", "customer_name")
    return guests.where(starts_with_ignore_case("customer_name", prefix))


def guest_name_prefix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Guests whose name starts with 'J' in any case."""
    return guests_with_name_prefix(spark, source_dir, "J")


# ----------------------------------------------------------------- word searches

WORDS_SQL = "list_transform(regexp_extract_all({col}, '[\\p{{L}}\\p{{N}}]+'), lambda w: lower(w))"

PAYMENT_METHOD_SEARCH_SQL = f"""
    SELECT DISTINCT payment_id, booking_id, payment_method FROM payments
    WHERE list_contains({WORDS_SQL.format(col='payment_method')}, 'cash')
"""

ROOM_TEXT_SEARCH_SQL = f"""
    SELECT room_id, room_type, room_status FROM rooms
    WHERE list_contains({WORDS_SQL.format(col='room_type')}, 'suite')
      AND list_contains({WORDS_SQL.format(col='room_status')}, 'available')
"""


def payments_with_word(spark: SparkSession, source_dir: str, word: str) -> DataFrame:
    """Payments whose method holds ``word`` as a whole word; copies count once."""
    payments = read_table(spark, source_dir, "payments").select(
        "payment_id", "booking_id", "payment_method"
    )
    return payments.where(has_word("payment_method", word)).distinct()


def payment_method_search(spark: SparkSession, source_dir: str) -> DataFrame:
    """Payments whose method contains the word 'cash' (not 'Cashback')."""
    return payments_with_word(spark, source_dir, "cash")


def rooms_with_words(spark: SparkSession, source_dir: str, type_word: str, status_word: str) -> DataFrame:
    """Rooms whose type holds ``type_word`` and whose status holds ``status_word``."""
    rooms = read_table(spark, source_dir, "rooms").select("room_id", "room_type", "room_status")
    return rooms.where(has_word("room_type", type_word) & has_word("room_status", status_word))


def room_text_search(spark: SparkSession, source_dir: str) -> DataFrame:
    """Available suites: the word 'suite' in the type and 'available' in the status."""
    return rooms_with_words(spark, source_dir, "suite", "available")


# ------------------------------------------------ approximate distinct per month

def approx_distinct_guests_per_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct guests checking in per calendar month.

    HyperLogLog++ sketches merge across partitions, so the estimate needs no
    shuffle of guest ids; a 1% relative standard deviation keeps estimates well
    inside 5% of the exact count.
    """
    bookings = read_table(spark, source_dir, "bookings")
    return bookings.groupBy(F.trunc("check_in_date", "month").alias("month_start")).agg(
        F.approx_count_distinct("customer_id", rsd=0.01).cast("double").alias("distinct_guests")
    )


EXACT_DISTINCT_GUESTS_PER_MONTH_SQL = """
    SELECT date_trunc('month', check_in_date)::DATE AS month_start,
           CAST(count(DISTINCT customer_id) AS DOUBLE) AS distinct_guests
    FROM bookings GROUP BY 1
"""


# -------------------------------------------------------------- revenue by state

GUEST_REVENUE_BY_STATE_SQL = f"""
    WITH b AS ({CLEAN_BOOKINGS_SQL})
    SELECT rtrim(lower(g.customer_state)) AS customer_state, count(*) AS booking_count,
           CAST(sum(b.total_amount) AS DECIMAL(38,2)) AS revenue
    FROM b JOIN guests g ON g.customer_id = b.customer_id
    GROUP BY 1
"""


def guest_revenue_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bookings and revenue per guest state, states compared ignoring case and trailing blanks.

    Bookings are first reduced to one row per guest (count and sum), so the
    travel desk's many bookings cost one row in the join; states are then
    grouped on their comparison key. Guests without a state form one group.
    """
    per_guest = clean_bookings(spark, source_dir).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("total_amount").alias("amount")
    )
    guests = read_table(spark, source_dir, "guests").select(
        "customer_id", text_key("customer_state").alias("customer_state")
    )
    return per_guest.join(guests, "customer_id").groupBy("customer_state").agg(
        F.sum("n").cast("bigint").alias("booking_count"),
        F.sum("amount").cast("decimal(38,2)").alias("revenue"),
    )
