"""Typing the cells of bid workbooks with column expressions.

A cell arrives as a struct of its ``kind`` (number, text, boolean or error) and
its ``text`` as the file holds it.  Dates are serial numbers in the 1900 or 1904
system or typed text; amounts are numbers or typed text with grouped digits.
Nothing is lost without a trace: a cell that can't be read as its column's kind
gives null and a fault with the text as typed.

Text matching is what costs time here.  So usual cells take a short way of plain
expressions, which Spark compiles, and for all others each pattern is applied
once and its result passed on (:func:`_with`), which it interprets.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lanerates.sources.xlsx import BOOLEAN, ERROR, HEADER_COLUMNS, NUMBER, TEXT

NUMERIC_COLUMNS = ["rate", "km", "l1_bid", "l2_bid", "l3_bid"]
#: Cell texts read as missing values.
NULL_TOKENS = ["", "NA", "N/A", "NULL", "#N/A", "NaN"]
UNREADABLE_CELL = "unreadable cell"

MONTHS = ["january", "february", "march", "april", "may", "june", "july", "august",
          "september", "october", "november", "december"]

# Plain digits or groups of them (25,000 and 1,25,000), then decimals and an exponent.
_NUMBER = r"^[-+]?(\d{1,3}(,\d{2,3})*,\d{3}|\d+)?(\.\d*)?([eE][-+]?\d+)?$"
_YEAR_FIRST = r"^(\d{4})[-/](\d{2})[-/](\d{2})(?:[T ](.+?)(?:Z|[-+]\d{2}:?\d{2})?)?$"
_YEAR_LAST = r"^(\d{1,2})([-/. ])(\d{1,2}|[A-Za-z]{3,9})\2(\d{4}|\d{2})(?:[ T,]+(.+))?$"
#: Dates as forms and exports write them, 15/05/2023 08:30:15.
_USUAL_DATE = r"^\d\d/\d\d/\d{4} \d\d:\d\d:\d\d$"
_CLOCK = r"^(\d{1,2}):(\d{2})(?::(\d{2}(?:\.\d{1,6})?))?\s*([AaPp][Mm])?$"

#: Days from the 1900 system's day 0 to the 1904 system's.
_DAYS_TO_1904 = 1462
#: Serial days of the years 1 to 9999.
_FIRST_DAY, _DAY_AFTER_LAST = -693_593, 2_958_466
_LARGEST_DOUBLE = 1.7976931348623157e308
#: Separates the groups of a match; no XML text can hold it.
_BETWEEN = "\x01"


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often ``use`` names it."""
    return F.transform(F.array(value), use)[0]


def _groups(text: Column, pattern: str, *numbers: int) -> Column:
    """The texts of a pattern's groups from one match, '' for those that are absent."""
    return F.split(F.regexp_replace(text, pattern, _BETWEEN.join(f"${n}" for n in numbers)), _BETWEEN)


def _finite(text: Column) -> Column:
    return _with(text.try_cast("double"), lambda number: F.when(F.abs(number) <= _LARGEST_DOUBLE, number))


def shown(cell: Column) -> Column:
    """A cell's text as a reader of the sheet sees it: whole numbers without decimals."""
    def digits(number: Column) -> Column:
        size = F.abs(number)
        return (F.when((size < 1e16) & (number == F.floor(number)), number.try_cast("bigint").cast("string"))
                .when((size >= 1e-3) & (size < 1e7) | (size >= 1e16), number.cast("string"))
                .otherwise(F.regexp_replace(number.try_cast("decimal(38,20)").cast("string"), r"0+$", "")))

    return (F.when(cell["kind"] == NUMBER, F.coalesce(_with(_finite(cell["text"]), digits), cell["text"]))
            .when(cell["kind"] == BOOLEAN, F.when(F.trim(cell["text"]).isin("1", "true"), "TRUE").otherwise("FALSE"))
            .otherwise(cell["text"]))


def text_value(cell: Column) -> Column:
    """The text of a cell, null for errors and for numeric cells without a number."""
    def other(cell: Column) -> Column:
        readable = (cell["kind"] != ERROR) & ((cell["kind"] != NUMBER) | _finite(cell["text"]).isNotNull())
        return F.when(readable, shown(cell))

    return F.when(cell["kind"] == TEXT, cell["text"]).otherwise(_with(cell, other))


def number_text(cell: Column) -> Column:
    """The digits of the amount in a numeric cell or in one typed as text, else null."""
    typed = F.trim(cell["text"])
    return (F.when(cell["kind"] == NUMBER, cell["text"])
            .when((cell["kind"] == TEXT) & typed.rlike(_NUMBER), F.replace(typed, F.lit(","), F.lit(""))))


def serial_timestamp(days: Column) -> Column:
    """The moment that lies ``days`` after the 1900 system's day 0, to the millisecond."""
    whole = F.floor(days)
    seconds = F.round((days - whole) * 86_400, 3).cast("decimal(18,6)")
    moment = F.lit("1899-12-30").cast("timestamp_ntz") + F.make_dt_interval(whole.cast("int"), F.lit(0), F.lit(0), seconds)
    return F.when((days >= _FIRST_DAY) & (days < _DAY_AFTER_LAST), moment)


def typed_timestamp(text: Column, day_first: bool) -> Column:
    """A date with an optional time as people type it, else null.

    Dates are day first (15/05/2023) unless ``day_first`` is false; a date that
    only fits the other order is null, not guessed at.
    """
    day, month = (1, 4) if day_first else (4, 1)
    usual = F.when(text.rlike(_USUAL_DATE), F.concat(text.substr(7, 4), F.lit("-"), text.substr(month, 2), F.lit("-"),
                                                     text.substr(day, 2), text.substr(11, 9)))

    def other(text: Column) -> Column:
        # Year, month, day and clock, or year, day, month and clock.
        order = (4, 3, 1, 5) if day_first else (4, 1, 3, 5)
        date = (F.when(text.rlike(_YEAR_FIRST), _groups(text, _YEAR_FIRST, 1, 2, 3, 4))
                .when(text.rlike(_YEAR_LAST), F.transform(_groups(text, _YEAR_LAST, *order), lambda part: F.trim(part))))
        return _with(date, lambda date: _with(_groups(F.when(date[3] == "", "0:00").otherwise(date[3]), _CLOCK, 1, 2, 3, 4),
                                              lambda clock: _moment(date, clock)))

    return F.coalesce(usual.try_cast("timestamp_ntz"), _with(text, other))


def _moment(date: Column, clock: Column) -> Column:
    """The moment of a date (year, month, day) and a clock (hour, minute, second, am or pm) given as texts.

    A month's name may also stand in the day's place.
    """
    def month(text: Column) -> Column:
        named = F.array_position(F.transform(F.array(*map(F.lit, MONTHS)), lambda name: name.startswith(F.lower(text))), True)
        return F.coalesce(text.try_cast("int"), named.cast("int"))

    swapped = date[2].rlike("^[A-Za-z]")
    year = date[0].try_cast("int") + F.when(F.length(date[0]) == 2, 2000).otherwise(0)
    hour, half = clock[0].try_cast("int"), F.lower(F.get(clock, F.lit(3)))
    hour = (F.when(half == "", hour)
            .when(hour.between(1, 12), hour % 12 + F.when(half == "pm", 12).otherwise(0)))
    second = F.coalesce(F.get(clock, F.lit(2)).try_cast("decimal(16,6)"), F.lit(0).cast("decimal(16,6)"))
    return F.try_make_timestamp_ntz(
        year, month(F.when(swapped, date[2]).otherwise(date[1])), F.when(swapped, date[1]).otherwise(date[2]).try_cast("int"),
        hour, F.get(clock, F.lit(1)).try_cast("int"), F.when(second < 60, second))


def typed_bids(rows: DataFrame, day_first: bool = True) -> DataFrame:
    """``rows`` of cells with typed bid columns and ``faults``, one for each cell that can't be read.

    Rows that carry faults of their whole workbook keep those.
    """
    date = F.col("ts")
    digits = {"ts": F.when(date["kind"] == NUMBER, date["text"])} | {name: number_text(F.col(name)) for name in NUMERIC_COLUMNS}
    # Each step's columns are computed once and named several times in the next.
    typed = rows.withColumns({f"{name}_value": text.try_cast("double") for name, text in digits.items()})
    finite = {name: F.when(F.abs(f"{name}_value") <= _LARGEST_DOUBLE, F.col(f"{name}_value")) for name in digits}
    finite["ts"] += F.when(F.col("date1904"), _DAYS_TO_1904).otherwise(0)
    typed = typed.withColumns({f"{name}_value": value for name, value in finite.items()})
    typed = typed.withColumn("ts_value", F.when(date["kind"] == NUMBER, serial_timestamp(F.col("ts_value")))
                             .when(date["kind"] == TEXT, typed_timestamp(F.trim(date["text"]), day_first)))
    unread = {header: F.col(name).isNotNull() & F.col(f"{name}_value").isNull() for header, name in HEADER_COLUMNS.items()
              if name in digits}
    found = F.array(*[F.when(is_unread, F.struct(F.lit(header).alias("column_name"),
                                                 F.col(HEADER_COLUMNS[header]).alias("cell")))
                      for header, is_unread in unread.items()])
    listed = F.transform(F.filter(found, lambda each: ~each["cell"]["text"].isin(NULL_TOKENS)), lambda each: F.struct(
        F.lit(UNREADABLE_CELL).alias("reason"), F.col("sheet_row").alias("sheet_row"),
        each["column_name"].alias("column_name"), shown(each["cell"]).alias("cell_text")))
    none = F.array().cast(rows.schema["faults"].dataType)
    values = {name: F.col(f"{name}_value") if name in digits else
              F.when(~F.col(name)["text"].isin(NULL_TOKENS), text_value(F.col(name))) for name in HEADER_COLUMNS.values()}
    values["faults"] = F.coalesce("faults", F.when(reduce(or_, unread.values()), listed).otherwise(none))
    return typed.withColumns(values).drop(*[f"{name}_value" for name in digits])
