"""Site and payroll constants that every job reads from one place.

The values describe the company the engine was built for: two door-reader
systems, one local zone, a 10:00-19:00 office day and fixed credit slots.
Jobs take a ``Policy`` argument so that another company can override any of
them without touching the transformations.
"""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class Policy:
    # Offset of local time from UTC, in minutes (+05:30, no daylight saving).
    zone_offset_minutes: int = 330

    # Source tags of the two door-reader systems.
    csv_source: str = "MSACCESS"
    staged_source: str = "MSSQL"

    # Direction tokens, compared case-sensitively: exported file, then staged system.
    csv_in_token: str = "main door In"
    csv_out_token: str = "main door Out"
    staged_in_token: str = "in"
    staged_out_token: str = "out"

    # Site label of each source, in the order the facility list shows them.
    site_labels: tuple[tuple[str, str], ...] = (
        ("MSACCESS", "Harbour View Centre"),
        ("MSSQL", "Riverside Tech Park"),
    )

    # Punches are accepted from 05:00:00 to the end of 23:59 local time.
    first_punch_hour: int = 5
    last_punch_hour: int = 23

    # An exit this long after an entry still ends its session when shifts cross midnight.
    longest_shift_hours: int = 14

    # Minutes in which nobody gets from one site to another.
    shortest_journey_minutes: int = 30

    # Office day in local time, minutes after midnight (10:00 and 19:00).
    office_start_minute: int = 600
    office_end_minute: int = 1140

    # Credit rows, UTC minutes after midnight of the credited date.
    holiday_start_minute: int = 270  # 04:30
    holiday_end_minute: int = 750  # 12:30
    full_leave_start_minute: int = 270  # 04:30
    full_leave_end_minute: int = 810  # 13:30
    half_leave_start_minute: int = 270  # 04:30
    half_leave_end_minute: int = 510  # 08:30
    holiday_hours: float = 8.0
    full_leave_hours: float = 8.0
    half_leave_hours: float = 4.0

    # Leave requests in these states are never credited; NULL state never is either.
    excluded_leave_states: tuple[str, ...] = ("refuse",)

    # Holidays are credited only while an analytic account matches this ILIKE pattern.
    account_pattern: str = "%kestrel%communications%"

    # Text markers written into attendance and staging rows.
    reject_reason: str = "This data already available in ERP system "
    invalid_remark: str = "Invalid entries"
    holiday_remark: str = "public holidays"
    holiday_facility: str = "PUBLIC_HOLIDAY"
    leave_remark: str = "LEAVE"
    leave_facility: str = "LEAVE"

    # Site of the exported file system and of the staged system.
    csv_facility: str = "Harbour View Centre"
    staged_facility: str = "Riverside Tech Park"

    # Datetime layout of the exported punch file.
    csv_datetime_format: str = "yyyy-MM-dd HH:mm:ss"

    # Rows of a lookup side that may be broadcast without a shuffle join.
    broadcast_row_limit: int = 2_000_000

    # A pairing group (source, person, local day) with more punches than this
    # is numbered by range partitioning instead of one window task; None
    # skips the check.
    hot_group_rows: int | None = 1_000_000

    extra: dict = field(default_factory=dict, compare=False, hash=False)

    def site_label(self, source: str) -> str:
        return dict(self.site_labels)[source]

    def in_token(self, source: str) -> str:
        return self.csv_in_token if source == self.csv_source else self.staged_in_token

    def out_token(self, source: str) -> str:
        return self.csv_out_token if source == self.csv_source else self.staged_out_token

    @property
    def credit_facilities(self) -> tuple[str, str]:
        return (self.holiday_facility, self.leave_facility)


DEFAULT = Policy()
