"""Working time over a factory calendar, computed with joins instead of per-row recursion.

Monday to Friday are worked, except where the calendar's overrides say otherwise. So days count by
arithmetic on weekdays, and only the span from the first to the last override needs a table. Days are
numbered by the worked days since that span's start (negative before it), and the working clock of an
instant ``t`` is::

    clock(t) = worked_before(day(t)) * L + (worked(day(t)) ? sum over shifts of clip(time_of_day(t) - start, 0, length) : 0)

where ``L`` is the working time of one day. The working time between two instants is the difference of
their clocks. A deadline after a budget ``b`` lands on the worked day number ``k``, which is
``clock(start) + b - 1`` over ``L``, rounded down, at offset ``clock(start) + b - k * L`` into that
day's shifts; the ``- 1`` makes a budget that ends exactly at a shift's end give that end. Everything is
integer microseconds, every join is a broadcast equi-join against the span's table, whose size follows
from the dates of the overrides and not from the data, and no date is out of range.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.text import col_
from ..functions.time import date_lit, tod_micros

MINUTE_US = 60_000_000
DAY_US = 24 * 60 * MINUTE_US


def _minutes(hhmm: str) -> int:
    h, m = hhmm.split(":")
    return int(h) * 60 + int(m)


@dataclass(frozen=True)
class Shift:
    """A half-open working interval of the day, ``[start, end)``, as ``HH:MM``."""

    start: str
    end: str

    @property
    def start_us(self) -> int:
        return _minutes(self.start) * MINUTE_US

    @property
    def length_us(self) -> int:
        return (_minutes(self.end) - _minutes(self.start)) * MINUTE_US


# The factory's two shifts: 08:30-12:00 and 13:30-17:30 (450 working minutes a day).
DEFAULT_SHIFTS: tuple[Shift, ...] = (Shift("08:30", "12:00"), Shift("13:30", "17:30"))

# A Monday from which weekdays are counted.
MONDAY = date(1970, 1, 5)


def is_weekday(day: Column) -> Column:
    return F.dayofweek(day).between(2, 6)


def weekdays_before(day: Column) -> Column:
    """Mondays to Fridays from ``MONDAY`` up to the day before ``day``; negative for earlier days."""
    n = F.datediff(day, date_lit(MONDAY)).cast("long")
    return ((n - F.pmod(n, F.lit(7))) / 7 * 5).cast("long") + F.least(F.pmod(n, F.lit(7)), F.lit(5))


def weekday_at(count: Column) -> Column:
    """The weekday with ``count`` weekdays before it."""
    rest = F.pmod(count, F.lit(5))
    return F.date_add(date_lit(MONDAY), ((count - rest) / 5 * 7 + rest).cast("int"))


def work_calendar(
    spark: SparkSession,
    overrides: DataFrame,
    start: date,
    end: date,
    shifts: tuple[Shift, ...] = DEFAULT_SHIFTS,
) -> DataFrame:
    """One row per date in ``[start, end]``: ``day, is_workday, work_minutes, cum_minutes``.

    A date with an override whose ``is_rest`` is true rests; otherwise one with an override whose
    ``is_rest`` is false is worked (a make-up day); otherwise Monday to Friday are worked. Rows
    with NULL ``is_rest`` are ignored, and repeated rows change nothing.
    """
    day_minutes = sum(s.length_us for s in shifts) // MINUTE_US
    n_days = (end - start).days + 1
    days = spark.range(n_days).select(F.date_add(date_lit(start), F.col("id").cast("int")).alias("day"))
    flags = (
        overrides.where(F.col("is_rest").isNotNull() & F.col("day").between(date_lit(start), date_lit(end)))
        .groupBy("day")
        .agg(F.bool_or("is_rest").alias("_any_rest"), F.bool_or(~F.col("is_rest")).alias("_any_work"))
    )
    worked = (
        F.when(F.col("_any_rest"), F.lit(True))
        .when(F.col("_any_work"), F.lit(True))
        .otherwise(is_weekday(F.col("day")))
    )
    worked = F.when(F.col("_any_rest"), F.lit(False)).otherwise(worked)
    cal = days.join(F.broadcast(flags), "day", "left").select(
        "day",
        worked.alias("is_workday"),
        F.when(worked, F.lit(day_minutes)).otherwise(F.lit(0)).cast("long").alias("work_minutes"),
    )
    # The calendar is bounded by its date range, so one ordered window over it is cheap.
    before = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    return cal.withColumn("cum_minutes", F.coalesce(F.sum("work_minutes").over(before), F.lit(0)).cast("long"))


class WorkCalendar:
    """A calendar with the clock, deadline and elapsed-time operators.

    ``start`` and ``end`` bound the table of days; by default they are the first and last override.
    Beyond them weekdays are worked.
    """

    def __init__(
        self,
        spark: SparkSession,
        overrides: DataFrame,
        start: date | None = None,
        end: date | None = None,
        shifts: tuple[Shift, ...] = DEFAULT_SHIFTS,
    ):
        self.shifts = shifts
        self.day_us = sum(s.length_us for s in shifts)
        flags = overrides.where("is_rest IS NOT NULL").groupBy("day").agg(F.bool_or("is_rest").alias("rests"))
        if start and end:
            flags = flags.where(F.col("day").between(date_lit(start), date_lit(end)))
        moved = (~F.col("rests")).cast("int") - is_weekday(F.col("day")).cast("int")
        first, last, n_moved = flags.agg(F.min("day"), F.max("day"), F.sum(moved)).first()
        self.start, self.end = start or first or MONDAY, end or last or MONDAY
        self.days = work_calendar(spark, overrides, self.start, self.end, shifts)
        # Weekdays up to the span and up to its end, and the days worked in it.
        count = lambda day: (day - MONDAY).days // 7 * 5 + min((day - MONDAY).days % 7, 5)
        self._before, self._after = count(self.start), count(self.end + timedelta(days=1))
        self._worked = self._after - self._before + (n_moved or 0)
        number = F.expr(f"cum_minutes div {self.day_us // MINUTE_US}")
        self._by_day = F.broadcast(
            self.days.select(F.col("day").alias("_cal_day"), F.col("is_workday").alias("_cal_work"), number.alias("_cal_number"))
        )
        self._by_number = F.broadcast(self.days.where("is_workday").select(number.alias("_wk_number"), F.col("day").alias("_wk_day")))

    def with_workday(self, df: DataFrame, day: str | Column, out: str, number: str | None = None) -> DataFrame:
        """Add ``out``, whether the date ``day`` is worked, and in ``number`` how many worked days precede it."""
        day = col_(day)
        joined = df.join(self._by_day, day == F.col("_cal_day"), "left")
        outside = weekdays_before(day) - F.when(day < date_lit(self.start), F.lit(self._before)).otherwise(F.lit(self._after - self._worked))
        added = {out: F.coalesce("_cal_work", is_weekday(day))}
        if number:
            added[number] = F.coalesce("_cal_number", outside)
        return joined.withColumns(added).drop("_cal_day", "_cal_work", "_cal_number")

    def with_worked_day(self, df: DataFrame, number: str, out: str) -> DataFrame:
        """Add ``out``, the worked day that ``number`` worked days precede, as :meth:`with_workday` counts them."""
        df = df.join(self._by_number, F.col(number) == F.col("_wk_number"), "left")
        outside = F.col(number) + F.when(F.col(number) < 0, F.lit(self._before)).otherwise(F.lit(self._after - self._worked))
        return df.withColumn(out, F.coalesce("_wk_day", weekday_at(outside))).drop("_wk_number", "_wk_day")

    # --- clock ------------------------------------------------------------------------------

    def _in_day_us(self, tod: Column) -> Column:
        parts = [F.least(F.greatest(tod - F.lit(s.start_us), F.lit(0)), F.lit(s.length_us)) for s in self.shifts]
        total = parts[0]
        for p in parts[1:]:
            total = total + p
        return total

    def with_clock(self, df: DataFrame, ts: str | Column, out: str) -> DataFrame:
        """Add ``out``: working microseconds from the calendar's start up to ``ts``, negative before it; NULL if NULL."""
        tmp, work, number = (f"_clk_{name}_{out}" for name in ("ts", "work", "number"))
        df = self.with_workday(df.withColumn(tmp, col_(ts)), F.to_date(F.col(tmp)), work, number)
        clock = F.col(number) * F.lit(self.day_us) + F.when(F.col(work), self._in_day_us(tod_micros(F.col(tmp)))).otherwise(F.lit(0))
        return df.withColumn(out, clock).drop(tmp, work, number)

    # --- deadline ---------------------------------------------------------------------------

    def with_deadline(
        self, df: DataFrame, start: str | Column, budget_minutes: float, out: str, clock_col: str | None = None
    ) -> DataFrame:
        """Add ``out``: the earliest instant at which ``budget_minutes`` of working time after ``start`` ran out.

        A start outside a shift counts from the next shift start; a budget that ends at a shift's
        end gives that end; a zero budget gives the start; a NULL start gives NULL.
        """
        budget_us = int(round(budget_minutes * MINUTE_US))
        start_c = col_(start)
        own_clock = clock_col is None
        if own_clock:
            clock_col = f"_dl_clock_{out}"
            df = self.with_clock(df, start_c, clock_col)
        if budget_us == 0:
            res = df.withColumn(out, start_c)
            return res.drop(clock_col) if own_clock else res
        x, k, day = (f"_dl_{name}_{out}" for name in ("x", "k", "day"))
        df = df.withColumn(x, F.col(clock_col) + F.lit(budget_us))
        df = df.withColumn(k, F.expr(f"({x} - 1 - pmod({x} - 1, {self.day_us})) div {self.day_us}"))
        df = self.with_worked_day(df, k, day)
        offset = F.col(x) - F.col(k) * F.lit(self.day_us)
        tod = None
        done = 0
        for s in self.shifts:
            piece = F.lit(s.start_us) + offset - F.lit(done)
            tod = F.when(offset <= F.lit(done + s.length_us), piece) if tod is None else tod.when(
                offset <= F.lit(done + s.length_us), piece
            )
            done += s.length_us
        due = F.timestamp_add("MICROSECOND", tod, F.col(day).cast("timestamp_ntz"))
        df = df.withColumn(out, F.when(start_c.isNotNull(), due))
        df = df.drop(x, k, day)
        return df.drop(clock_col) if own_clock else df

    # --- elapsed working time ---------------------------------------------------------------

    def with_minutes_between(
        self,
        df: DataFrame,
        start: str | Column,
        end: str | Column,
        out: str,
        start_clock: str | None = None,
    ) -> DataFrame:
        """Add ``out``: working minutes (double) in ``[start, end)``; NULL if an end is NULL or reversed."""
        s, e = col_(start), col_(end)
        own = start_clock is None
        if own:
            start_clock = f"_mb_s_{out}"
            df = self.with_clock(df, s, start_clock)
        end_clock = f"_mb_e_{out}"
        df = self.with_clock(df, e, end_clock)
        minutes = (F.col(end_clock) - F.col(start_clock)).cast("double") / F.lit(float(MINUTE_US))
        df = df.withColumn(out, F.when(s.isNotNull() & e.isNotNull() & (e >= s), minutes))
        df = df.drop(end_clock)
        return df.drop(start_clock) if own else df


def sla_status(due: Column, actual: Column, as_of: Column) -> Column:
    """``on_time``/``late``/``pending`` against a deadline; NULL when there is no deadline."""
    return (
        F.when(due.isNull(), F.lit(None).cast("string"))
        .when(actual.isNull(), F.when(as_of <= due, F.lit("pending")).otherwise(F.lit("late")))
        .when(actual <= due, F.lit("on_time"))
        .otherwise(F.lit("late"))
    )
