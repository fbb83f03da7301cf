"""Small synthetic input tables with many nulls, ties, duplicates and malformed values."""

import random
import uuid
from collections import defaultdict
from datetime import datetime, timedelta

from quarterbook.sources.schemas import HISTORY_COLUMNS
from tests.workbook_builder import build_sheet_xml, build_workbook

SERIES = (1, 2, 3, -4)
NAMES = (
    "Total employment",
    "Salt Office",
    "salt  office",
    "Salt Offices",
    "Silt Offices",
    "Salt\xa0Office ",
    "Mills & Weirs Agency",
    "Mills and Weirs Agency",
    "Mills and Weirs Agency (HQ)",
    "Caf\N{LATIN SMALL LETTER E WITH ACUTE} Board",
    "Cafe\N{COMBINING ACUTE ACCENT} Board",
    "\U00020bb7 Harbour Works",
    "Night Watch",
    "Ab",
    "abcde",
    "",
    'The "Long", Office\nof Lists',
    "\U00020bb7" * 200,
)
HEADERS = [None, None, *["Headcount", "Full Time Equivalent"] * 2]
HISTORY_HEADERS = {
    "department_or_agency": (
        "Ministerial department/executive agency/selected non-ministerial department"
    )
}


class _TableGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.ids = [self.uuid() for _ in range(70)]
        self.tables: dict[str, list[dict]] = defaultdict(list)

    def uuid(self) -> str:
        return str(uuid.UUID(int=self.random.getrandbits(128), version=4))

    def pick(self, *options):
        return self.random.choice(options)

    def mostly(self, default, *edge_cases, rate: float = 0.1):
        return self.pick(*edge_cases) if self.random.random() < rate else default

    def some_id(self) -> str | None:
        return self.mostly(
            self.pick(*self.ids[: self.pick(12, 70)]), None, "unregistered"
        )

    def moment(self) -> datetime:
        return datetime(2024, 12, 1) + timedelta(hours=12 * self.random.randrange(120))

    def bounds(self) -> dict:
        start_year = self.random.randrange(2019, 2024)
        return {
            "start_year": self.mostly(start_year, None, rate=0.3),
            "start_quarter": self.mostly(self.pick(1, 2, 3, 4), None, 0, 5),
            "end_year": self.mostly(start_year + self.pick(0, 0, 1, 2), None, rate=0.3),
            "end_quarter": self.mostly(self.pick(1, 2, 3, 4), None, 0, 5),
        }

    def add(self, table: str, copies: int = 1, **row) -> None:
        self.tables[table] += [row] * copies

    def register(self) -> None:
        successor_names = (
            *NAMES[:8],
            "Indeterminate",
            "Indeterminate",
            "Non-civil service",
            None,
        )
        for idx, organisation_id in enumerate(self.ids):
            self.add(
                "organisations",
                id=organisation_id,
                series_id=SERIES[idx % 3],
                name=self.mostly(self.pick(*NAMES), None),
                type=self.pick("Agency", "Department", None),
                **self.bounds(),
            )
            flag = self.pick(1, 1, 0, 2, None)
            self.add(
                "core_flags",
                idx % 2,
                organisation_id=self.some_id(),
                is_core_department=flag,
            )
            for _ in range(2):
                self.add(
                    "group_spells",
                    self.mostly(1, 2),
                    organisation_id=self.some_id(),
                    group_id=self.pick(*self.ids[:3], None),
                    group_name="Group",
                    group_short_name=self.pick("A", "B", None),
                    **self.bounds(),
                )
            self.add(
                "latest_successors",
                self.mostly(1, 0, 2, rate=0.3),
                organisation_id=self.mostly(organisation_id, self.some_id()),
                latest_organisation_name=self.pick(*successor_names),
                latest_organisation_short_name=self.pick("L", "Indeterminate", None),
                latest_determinate_organisation_name=self.pick(*successor_names),
                latest_determinate_organisation_short_name=self.pick("D", None),
            )
            self.add(
                "organisation_links",
                self.mostly(1, 0, 2, rate=0.2),
                predecessor_id=self.mostly(organisation_id, self.some_id(), rate=0.2),
                successor_id=self.mostly(
                    self.ids[idx - 1], organisation_id, self.some_id(), rate=0.2
                ),
                link_type=self.pick("rename", "merger", "split", None),
            )
            self.add(
                "name_reviews",
                review_id=idx,
                series_id=1,
                reported_name=self.pick(*NAMES),
                organisation_id=self.some_id(),
                is_match=self.pick(True, False, None),
                raised_at=self.moment(),
            )
        iterations = [
            {"from_year": None, "to_year": 2020, "suffix": " - 2020 iteration"},
            {"from_year": 2022, "to_year": 2022, "suffix": None},
            {"from_year": 2022, "to_year": None, "suffix": " - 2022 iteration"},
        ]
        self.add(
            "label_rules",
            organisation_name=NAMES[0],
            group_label="All",
            type_label="Total",
        )
        self.add(
            "label_rules",
            organisation_name="Night Watch",
            group_label="Security services",
        )
        self.add(
            "label_rules",
            organisation_name=NAMES[1],
            latest_suffix=" - new",
            iterations=iterations,
        )

    def figure(self) -> int | None:
        return self.mostly(
            self.pick(10, 30, 30, 35, 90, 95), None, 0, -5, 2_000_000_000, rate=0.15
        )

    def ledger(self) -> None:
        for _ in range(1200):
            idx = self.random.randrange(self.pick(12, 12, 70))
            self.add(
                "staff_ledger",
                id=self.uuid(),
                series_id=self.mostly(SERIES[idx % 3], *SERIES, rate=0.05),
                year=self.mostly(
                    self.pick(2020, 2021, 2022, 2023), None, 2016, rate=0.05
                ),
                quarter=self.mostly(self.pick(1, 2, 3, 4), None, 0, 5, rate=0.05),
                organisation_id=self.mostly(
                    self.ids[idx], None, None, "unregistered", rate=0.2
                ),
                organisation_name=self.mostly(
                    NAMES[idx % len(NAMES)], *NAMES, rate=0.3
                ),
                headcount=self.figure(),
                fte=self.figure(),
                original=self.mostly(
                    self.pick("Original", "Restated"), None, "restated", "Restated "
                ),
            )
            if self.random.random() < 0.1:
                self.add(
                    "staff_ledger",
                    **self.tables["staff_ledger"][-1] | {"id": self.uuid()},
                )

    def history_row(self, row: dict) -> dict:
        cells = {
            column: self.pick("A", "Agency", "-", None) for column in HISTORY_COLUMNS
        }
        for column in ("year", "quarter", "headcount", "fte"):
            text = ".." if row[column] is None else str(row[column])
            cells[column] = self.mostly(
                text, f"{text}.0", f"\xa0{text}.7 ", "1,240", "300", "", "N/A"
            )
        suffix = self.mostly(
            "", " - 2020 iteration", "-\t2017iteration x", " - 2020 Iteration"
        )
        cells["organisation"] = self.mostly(
            row["organisation_name"] + suffix, "-", None, rate=0.03
        )
        cells["original"] = self.mostly(
            row["original"], "Original, but later withdrawn", rate=0.03
        )
        return cells

    def history(self) -> None:
        rows = [
            row for row in self.tables["staff_ledger"] if row["series_id"] in (1, 2)
        ]
        for row in rows[:500]:
            self.add(
                "collated_history", series_id=row["series_id"], **self.history_row(row)
            )
        for file_idx in range(4):
            columns = self.random.sample(HISTORY_COLUMNS, len(HISTORY_COLUMNS))
            columns = {2: columns[1:], 3: [*columns, "fte"]}.get(file_idx, columns)
            header = [
                HISTORY_HEADERS.get(c, f" {c.replace('_', ' ').upper()}?")
                for c in columns
            ]
            data_rows = [self.history_row(row) for row in rows[500:540]]
            grid = {0: [*header, None, "Notes"]}
            grid |= {
                2 * idx + 1: [cells[c] for c in columns]
                for idx, cells in enumerate(data_rows)
            }
            content = build_workbook(
                {"Notes": "", "Data.Collated": build_sheet_xml(grid)}
            )
            self.file(f"history {file_idx}.xlsx", self.pick(1, 2), "history", content)

    def file(self, path: str, series_id: int, kind: str, content: bytes) -> None:
        fields = {
            "source_file": path,
            "series_id": series_id,
            "kind": kind,
            "content": content,
        }
        self.add("workbook_files", received_at=self.moment(), **fields)

    def label(self, period: int) -> str | None:
        year = (period - 1) // 4
        quarter = (period - 1) % 4 + 1
        month = datetime(year, quarter * 3 - self.pick(0, 1, 2), 1)
        valid_label = self.pick(
            f"{month:%B %Y}", f"{month:%b %Y}\xa0".upper(), f"{year} q{quarter}"
        )
        return self.mostly(
            valid_label, None, f"Q5 {year}", f"Sept {year}", f"Q1  {year}", rate=0.04
        )

    def sheet(self, period: int) -> dict[int, list]:
        low_rate = {"rate": 0.03}
        previous_period = self.mostly(
            period - 1, period, period - 2, period + 1, rate=0.2
        )
        rows = {
            0: [self.mostly(" Staff by body 1", "Other table", None, " ", **low_rate)],
            2: [None, None, self.label(period), None, self.label(previous_period)],
            3: self.mostly(HEADERS, HEADERS[:5], ["Body", *HEADERS[1:]], **low_rate),
            5: self.mostly([""], [" "], [], **low_rate),
            6: ["First group\t"],
            7: [
                "Salt (excl. pans) Bureau 12",
                None,
                "10",
                "..",
                "5.9",
                " -5.9\N{EM SPACE}",
            ],
        }
        for row_idx in self.random.sample(range(8, 40), 6):
            footnote = self.pick(
                "", " 2 3", "\N{ARABIC-INDIC DIGIT THREE}", "\N{SUPERSCRIPT TWO}", " "
            )
            figures = [
                self.mostly(self.pick("10", "25", "..", "", None), "n/a", rate=0.004)
                for _ in "1234"
            ]
            cells = [self.pick(*NAMES, "..", "42") + footnote, "..", *figures]
            rows[row_idx] = cells[: self.mostly(6, 3, 1)]
        rows[9_000] = [
            self.mostly("Total employment7", "Total", **low_rate),
            None,
            "95",
            "90",
        ]
        return rows

    def releases(self) -> None:
        replacements = [
            {"old_text": "Bureau", "new_text": "Office"},
            {"old_text": None, "new_text": "x"},
            {"old_text": "", "new_text": "x"},
            None,
        ]
        null_replacements = [{"old_text": "Salt", "new_text": None}]
        chained = [*replacements, {"old_text": "  Office", "new_text": " Office"}]
        for release_id, entry_idx in enumerate(
            self.random.sample(range(-9_000, 9_000), 90)
        ):
            series_id = self.pick(*SERIES, 5, 6)
            period = self.random.randrange(8095, 8108)
            path = self.mostly("s/{}.xlsx", "_{}", "../é [{}]*.xlsx", "a:%20{}.xlsx")
            path = path.format(release_id)
            low_rate = {"rate": 0.03}
            self.add(
                "release_manifest",
                self.mostly(1, 0, **low_rate),
                release_id=release_id,
                series_id=series_id,
                entry_idx=entry_idx,
                year=self.mostly((period - 1) // 4, None, **low_rate),
                quarter=self.mostly((period - 1) % 4 + 1, None, 5, **low_rate),
                source_file=self.mostly(path, None, "s/1.xlsx", "s/2.xlsx"),
                sheet_name=self.mostly("Table 9", None, "table 9", **low_rate),
                expected_title=self.mostly("Staff by body", "", None, **low_rate),
                expected_first_group=self.mostly("First group", None, **low_rate),
                na_values=self.mostly(
                    [".."], ["..", None, "", ".."], ["..", "[x]"], None
                ),
                name_removals=self.mostly(
                    ["(excl. pans)", None, ""], None, [], ["(unused)"]
                ),
                name_replacements=self.mostly(
                    replacements, None, null_replacements, chained, rate=0.2
                ),
                listed_at=self.mostly(self.moment(), None),
            )
            rows = self.mostly(self.sheet(period), {}, {4: []}, rate=0.05)
            for row_idx, cells in rows.items():
                self.add(
                    "release_sheets",
                    release_id=release_id,
                    row_idx=row_idx,
                    cells=cells,
                )
            content = build_workbook(
                {
                    "Table 1": build_sheet_xml({0: ["x"]}),
                    "Table 9": build_sheet_xml(rows),
                }
            )
            content = self.mostly(
                content, b"", content[:900], b"<html>not a workbook</html>"
            )
            self.file(path, self.mostly(series_id, 7, **low_rate), "release", content)
            if self.random.random() < 0.2:
                self.file(
                    f"copies/{release_id} (1).xlsx",
                    series_id,
                    self.mostly("release", "other"),
                    content,
                )


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for every input table."""
    generator = _TableGenerator(seed)
    generator.register()
    generator.ledger()
    generator.history()
    generator.releases()
    return generator.tables
