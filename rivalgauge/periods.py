"""Month ranges and reporting periods derived from the run date."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from datetime import date, datetime

RECENT_MONTHS = 3
HISTORY_MONTHS = 24


def add_months(day: date, months: int) -> date:
    """Shift `day` by `months` and return the first day of the resulting month."""
    years, month = divmod(day.month - 1 + months, 12)
    return date(day.year + years, month + 1, 1)


@dataclass(frozen=True)
class MonthRange:
    """An inclusive range of calendar months. `first` and `last` must be month start dates."""

    first: date
    last: date

    def __post_init__(self) -> None:
        if self.first.day != 1 or self.last.day != 1 or self.first > self.last:
            raise ValueError(
                f"{self.first} to {self.last} is not a range of month starts"
            )

    @classmethod
    def parse(cls, text: str) -> MonthRange:
        """Parse a range such as `2024-09..2025-08`, or a single month such as `2025-08`."""
        first, _, last = text.partition("..")
        return cls(
            *(
                datetime.strptime(month, "%Y-%m").date()
                for month in (first, last or first)
            )
        )

    @classmethod
    def ending(cls, last: date, count: int) -> MonthRange:
        """Return the range of `count` months ending with `last`."""
        return cls(add_months(last, 1 - count), last)

    @property
    def stop(self) -> date:
        """The exclusive upper bound: the first day after the range."""
        return add_months(self.last, 1)

    def formatted(self, pattern: str) -> tuple[str, str]:
        """Format both bounds with a `strftime` pattern."""
        return self.first.strftime(pattern), self.last.strftime(pattern)

    def __str__(self) -> str:
        return "..".join(self.formatted("%Y-%m"))

    def __len__(self) -> int:
        return (
            (self.last.year - self.first.year) * 12
            + self.last.month
            - self.first.month
            + 1
        )

    def __iter__(self) -> Iterator[date]:
        return (add_months(self.first, offset) for offset in range(len(self)))


@dataclass(frozen=True)
class RunCalendar:
    """The periods of a run. Files are named by run month; reports cover the previous month."""

    run_date: date

    @property
    def stamp(self) -> str:
        """The run month as `YYYYMM`, used as the dataset name prefix."""
        return f"{self.run_date:%Y%m}"

    @property
    def period(self) -> str:
        """The run month as `YYYY-MM`, used as the snapshot name."""
        return f"{self.run_date:%Y-%m}"

    @property
    def report_month(self) -> date:
        """The last complete month."""
        return add_months(self.run_date, -1)

    @property
    def recent_months(self) -> MonthRange:
        """The months selected in dashboards and requested from the traffic service."""
        return MonthRange.ending(self.report_month, RECENT_MONTHS)

    @property
    def trailing_window(self) -> MonthRange:
        """The report month and the preceding two years: 25 months in total."""
        return MonthRange.ending(self.report_month, HISTORY_MONTHS + 1)
