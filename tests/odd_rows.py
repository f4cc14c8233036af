"""Random deliveries with frequent edge cases and a hot key that holds a third of the rows.

All data, including the malformed text, is synthetic.
"""

import math
from collections.abc import Sequence
from datetime import date, datetime, timedelta
from random import Random

REP_IDS = [-3, 0, 2**62, *range(1, 25)]
HCP_IDS = [-10, 0, 2**63 - 1, *range(1, 150)]
UNLISTED_IDS = [900, 901, 902]
REGIONS = ["North", "South", "East", "north", " North", "Süd", "", None]
SPECIALTIES = ["Oncology", "Cardiology", "Unknown", "oncology ", "", None]
CHANNELS = ["in-person", "virtual", "email"] * 5 + [
    "Email",
    "unknown",
    ' a "visit", then\na call\\ ',
    "line\r\nend\r",
    "\U0001f4de",
    "￥",
    "",
    None,
]
PRODUCTS = ["Alpha", "Beta", "alpha", "", None]
QUOTAS = [100.0, 200.0, 400.0, 640.0, 800.0, 2350.5, 0.0, -0.5, -300.0, math.nan, None]
SCORES = [50.0, 10.0, 30.0, 47.5, 70.0, 99.0, 99.5, 0.5, -5.0, 150.0, math.nan, None]
VOLUMES = [*map(float, range(40)), -1.5, -60.0, 0.9, 7.5, 400.0, math.nan, None]
EDGE_CASE_DATES = [
    "2024-02-29",
    "2024-12-01",
    "2026-01-01",
    "0001-01-01",
    "1582-10-10",
    "9999-12-31",
    "2025-02-29",
    "2025-13-01",
    "13/01/2025",
    "2025-1-5",
    "1/5/2025",
    " 2025-01-05",
    "2025-01-05\n",
    "2025-01-05T",
    "2025-01-05 10:00:00",
    "+025-01-05",
    "٢٠٢٥-٠١-٠٥",
    "2025",
    "soon",
    "",
    None,
]
SPREADSHEET_DATE_FORMATS = [
    "%Y/%m/%d",
    "%Y%m%d",
    "%d/%m/%Y",
    " %d %b %Y",
    "%b %d, %Y ",
    "%Y-%m-%dT23:59:59",
]
CSV_FIELDS = ["7", "9041.0", "-3", "", '""', '"12"'] * 6 + [
    "1.5",
    "1e3",
    "NaN",
    "+1",
    "1.",
    " 1",
    "9223372036854775807.0",
    "9223372036854775808",
    '"a, ""b"""',
    'a"b',
    '"a"b',
    '"open',
    "ü",
]
CSV_WIDTHS = {"reps": 4, "hcps": 5, "calls": 5, "rx": 6, "other": 2}


def make_edge_case_deliveries(seed: int) -> dict[str, list[tuple]]:
    """Generate rows for every delivery type, in random storage order."""
    generator = _RowGenerator(seed)
    return {
        "reps_export": generator.numbered([generator.rep() for _ in range(70)]),
        "hcps_export": generator.numbered([generator.hcp() for _ in range(400)]),
        "calls_export": generator.numbered([generator.call() for _ in range(2_500)]),
        "rx_export": generator.numbered(
            [generator.prescription() for _ in range(5_000)]
        ),
        "rx_corrections": generator.numbered(
            [generator.prescription() for _ in range(600)]
        ),
        "calls_manual": generator.numbered(
            [generator.call(SPREADSHEET_DATE_FORMATS) for _ in range(600)]
        ),
        "calls_feed": generator.redelivered(
            [(generator.moment(), *generator.call()) for _ in range(900)]
        ),
        "hcp_changes": generator.redelivered([generator.change() for _ in range(600)]),
        "export_lines": generator.numbered([generator.csv_line() for _ in range(900)]),
    }


class _RowGenerator(Random):
    def numbered(self, rows: list[tuple]) -> list[tuple]:
        line_numbers = self.sample(range(-5, 3 * len(rows)), len(rows))
        return [
            (line_number, *row)
            for line_number, row in zip(line_numbers, rows, strict=True)
        ]

    def redelivered(self, rows: list[tuple]) -> list[tuple]:
        messages = self.numbered(rows)
        return [self.skewed(messages) for _ in range(2 * len(messages))]

    def skewed(self, values: Sequence) -> object:
        return values[0] if self.random() < 1 / 3 else self.choice(values)

    def rep(self) -> tuple:
        name = self.choice(["A. Rao", 'B. "Bo" Li\nleft in May', None])
        return self.skewed(REP_IDS), name, self.skewed(REGIONS), self.choice(QUOTAS)

    def hcp(self, ids: Sequence[int] = HCP_IDS) -> tuple:
        attributes = self.skewed(SPECIALTIES), self.skewed(REGIONS), self.skewed(SCORES)
        return (
            self.skewed(ids),
            *attributes,
            self.skewed(REP_IDS + UNLISTED_IDS + [None] * 4),
        )

    def call(self, extra_formats: Sequence[str] = ()) -> tuple:
        rep_id = self.skewed(REP_IDS + UNLISTED_IDS)
        hcp_id = self.skewed(HCP_IDS + UNLISTED_IDS)
        call_date = self.date_text(self.moment().date(), extra_formats)
        return self.record_id(), rep_id, hcp_id, call_date, self.choice(CHANNELS)

    def prescription(self) -> tuple:
        month = self.date_text(
            date(2025, self.randint(1, 12), self.choice([1] * 12 + [15]))
        )
        hcp_id = self.skewed(HCP_IDS + UNLISTED_IDS)
        volumes = self.choices(VOLUMES, k=2)
        return self.record_id(), hcp_id, self.skewed(PRODUCTS), month, *volumes

    def change(self) -> tuple:
        realigned_at = datetime(2025, 7, 1)
        bulk_changed_at = self.choice(
            [realigned_at, realigned_at + timedelta(microseconds=1)]
        )
        changed_at = bulk_changed_at if self.random() < 0.3 else self.moment()
        return changed_at, self.random() < 0.2, *self.hcp(HCP_IDS + UNLISTED_IDS)

    def csv_line(self) -> tuple:
        file_name = self.choice(list(CSV_WIDTHS))
        field_count = CSV_WIDTHS[file_name] + self.choice([0] * 10 + [-1, 1])
        line = ",".join(self.choices(CSV_FIELDS, k=field_count))
        return file_name, self.choice(
            [line] * 20 + ["", "rep_id,rep_name,region,quarterly_quota"]
        )

    def record_id(self) -> int | None:
        return None if self.random() < 0.06 else self.skewed(range(-20, 9_000))

    def moment(self) -> datetime:
        return datetime(2025, 1, 1) + timedelta(hours=12 * self.randrange(735))

    def date_text(self, day: date, extra_formats: Sequence[str] = ()) -> str | None:
        if self.random() < 0.1:
            return self.choice(EDGE_CASE_DATES)
        return day.strftime(self.choice(["%Y-%m-%d", "%m/%d/%Y", *extra_formats]))
