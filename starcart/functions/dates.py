"""Calendar attributes, independent of the locale and the session time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from starcart.functions import ColumnOrName

# Portuguese abbreviations for months (January first) and weekdays (Monday first).
MONTH_NAMES = (
    "Jan",
    "Fev",
    "Mar",
    "Abr",
    "Mai",
    "Jun",
    "Jul",
    "Ago",
    "Set",
    "Out",
    "Nov",
    "Dez",
)
WEEKDAY_NAMES = ("Seg", "Ter", "Qua", "Qui", "Sex", "Sab", "Dom")

SATURDAY = 5


def date_literal(day: date) -> Column:
    """Return a date literal, cast from a string to avoid time zone conversion."""
    return F.lit(day.isoformat()).cast("date")


def month_start(day: ColumnOrName) -> Column:
    """Return the first day of the month, which is cheaper to group and sort by than its label."""
    return F.trunc(day, "month")


def month_label(day: ColumnOrName) -> Column:
    """Format the month as ``YYYY-MM``."""
    return F.substring_index(month_start(day).cast("string"), "-", 2)


def calendar_attributes(day: ColumnOrName) -> dict[str, Column]:
    """Return the eight calendar dimension attributes by column name; all null for a null date."""
    month, weekday = F.month(day), F.weekday(day)
    return {
        "ano": F.year(day),
        "mes": month,
        "nome_mes": F.get(F.lit(list(MONTH_NAMES)), month - 1),
        "ano_mes": month_label(day),
        "trimestre": F.quarter(day),
        "dia_semana": weekday,
        "nome_dia": F.get(F.lit(list(WEEKDAY_NAMES)), weekday),
        "fim_de_semana": weekday >= SATURDAY,
    }
