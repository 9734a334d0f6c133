"""Parameters of the batch reports: a period and a target page path."""

import json
import re
from dataclasses import dataclass
from datetime import UTC, datetime

_BOUND_PATTERN = re.compile(
    r"[0-9]{4}-[0-9]{2}-[0-9]{2}( ([01][0-9]|2[0-3]):[0-9]{2}:[0-9]{2})?"
)
_PAGE_ID_PATTERN = re.compile(r"0|-?[1-9][0-9]{0,17}")
_DATE_LENGTH = len("yyyy-MM-dd")


class InvalidParameters(ValueError):
    """Raised when a job's parameters fail validation."""


def _to_epoch_second(bound: str) -> int:
    return int(datetime.fromisoformat(bound).replace(tzinfo=UTC).timestamp())


def _validate_bound(bound: object) -> str | None:
    if bound is None or isinstance(bound, str) and not bound.strip(" "):
        return None
    if not isinstance(bound, str) or not _BOUND_PATTERN.fullmatch(bound):
        raise InvalidParameters(
            f"{bound!r} is neither yyyy-MM-dd nor yyyy-MM-dd HH:mm:ss"
        )
    try:
        _to_epoch_second(bound)
    except ValueError as error:
        raise InvalidParameters(f"{bound!r} is not a real date") from error
    return bound


@dataclass(frozen=True)
class Period:
    """A range of action times in UTC. Each bound is a date, a timestamp, or blank for unbounded.

    Bounds are inclusive and compare lexicographically. A date sorts before every timestamp on that day, so a
    date-only end bound excludes the whole day.
    """

    start: str | None = None
    end: str | None = None

    def __post_init__(self) -> None:
        object.__setattr__(self, "start", _validate_bound(self.start))
        object.__setattr__(self, "end", _validate_bound(self.end))

    @property
    def is_bounded(self) -> bool:
        return bool(self.start or self.end)

    @property
    def first_second(self) -> int | None:
        """The inclusive lower bound in epoch seconds."""
        return _to_epoch_second(self.start) if self.start else None

    @property
    def last_second(self) -> int | None:
        """The inclusive upper bound in epoch seconds."""
        if not self.end:
            return None
        return _to_epoch_second(self.end) - (1 if len(self.end) == _DATE_LENGTH else 0)


def parse_page_path(text: object) -> tuple[int, ...]:
    """Parse a comma-separated list of page ids."""
    if not isinstance(text, str) or not all(
        _PAGE_ID_PATTERN.fullmatch(page_id) for page_id in text.split(",")
    ):
        raise InvalidParameters(f"{text!r} is not a comma-separated list of page ids")
    return tuple(int(page_id) for page_id in text.split(","))


def _reject_json_constant(name: str) -> None:
    raise ValueError(f"{name} is not a JSON value")


# The funnel from the home page to a completed purchase.
PURCHASE_PATH = (1, 2, 3, 4, 5, 6, 7)


@dataclass(frozen=True)
class ReportParams:
    """Parameters for one run of the batch reports."""

    period: Period = Period()
    path: tuple[int, ...] = PURCHASE_PATH

    @classmethod
    def from_json(cls, text: str) -> "ReportParams":
        """Parse ``{"startDate": ..., "endDate": ..., "targetPageFlow": ...}``; other keys are ignored."""
        try:
            fields = json.loads(text, parse_constant=_reject_json_constant)
        except (TypeError, ValueError) as error:
            raise InvalidParameters(f"the parameters are not JSON: {error}") from error
        if not isinstance(fields, dict):
            raise InvalidParameters("the parameters are not a JSON object")
        period = Period(fields.get("startDate"), fields.get("endDate"))
        return cls(period, parse_page_path(fields.get("targetPageFlow")))

    def to_json(self) -> str:
        page_flow = ",".join(map(str, self.path))
        return json.dumps(
            {
                "startDate": self.period.start,
                "endDate": self.period.end,
                "targetPageFlow": page_flow,
            }
        )


# Default parameters for the named queries.
DEFAULT_REPORT = ReportParams(Period("2024-01-05", "2024-01-25"), PURCHASE_PATH)
