"""Labels, limits and sheet positions shared by publishers and consumers of the figures."""

from dataclasses import dataclass

# The two vintages: a release reports its own quarter and restates the previous one.
ORIGINAL = "Original"
RESTATED = "Restated"

# The last row of every release. It is loaded like any other row, so sums must exclude it.
TOTAL_ROW = "Total employment"

# Sentinel values in the successor lookup for organisations that split or left the civil service.
INDETERMINATE = "Indeterminate"
NON_CIVIL_SERVICE = "Non-civil service"

# Maximum string lengths in the ledger, in code points.
TEXT_LIMITS = {"organisation_name": 200, "original": 20}

# The sheet name and NA tokens of a manually maintained history workbook.
HISTORY_SHEET = "Data.Collated"
HISTORY_NA_VALUES = ("-", "..", "N/A")

# Matches a footnote marker: a name's trailing decimal digits, in any script.
FOOTNOTE_PATTERN = r"(?<!\p{Nd})\p{Nd}++\z"


@dataclass(frozen=True)
class SheetLayout:
    """Zero-based row and cell positions in a release sheet.

    Each quarter spans two adjacent cells, headcount and then FTE, under one period label.
    Matches of `footnote_pattern`, a Java regular expression, are removed from every name.
    """

    title_row: int = 0
    label_row: int = 2
    header_row: int = 3
    first_body_row: int = 5
    name_cell: int = 0
    new_cell: int = 2
    previous_cell: int = 4
    measure_headers: tuple[str, str] = ("Headcount", "Full Time Equivalent")
    last_row_name: str = TOTAL_ROW
    footnote_pattern: str = FOOTNOTE_PATTERN

    @property
    def figure_cells(self) -> dict[str, int]:
        """The cell index of each of a row's four figures, keyed by column name."""
        return {
            "new_headcount": self.new_cell,
            "new_fte": self.new_cell + 1,
            "previous_headcount": self.previous_cell,
            "previous_fte": self.previous_cell + 1,
        }


STANDARD_LAYOUT = SheetLayout()
