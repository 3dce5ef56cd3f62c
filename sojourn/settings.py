"""Parameters of the study: dates, periods and the facilities whose records need correcting."""

import json
import re
from dataclasses import dataclass, fields
from datetime import date, datetime

EXTRACTION_MONTH = "2310"


def parse_extraction_month(text: str) -> date:
    """Parse a YYMM delivery month and return its first day: ``2310`` is 1 October 2023."""
    if not re.fullmatch(r"[0-9]{2}(0[1-9]|1[0-2])", text):
        raise ValueError(f"expected a year and month as YYMM, found {text!r}")
    return datetime.strptime(text, "%y%m").date()


@dataclass(frozen=True)
class Settings:
    """Configuration that varies between deliveries of the extracts.

    Attributes:
        extraction_date: Date on which the extracts were taken.
        observation_day: Date of the unit census.
        first_study_year: Spells that began before this year are excluded, because planned release
            dates are too often missing before then.
        first_cohort_year: First year of exits used to compare units with other wards.
        report_year: Year covered by the flow report.
        report_months: Months of that year covered by the flow report.
        hospital_facilities: The only facilities where ``EPSN`` means the national hospital.
        misfiled_unit_facilities: Facilities that record their unit as a semi-liberty ward.
        converted_unit_facilities: Facilities whose unit kept its former ``QCPA`` categories.
        no_semi_liberty_facilities: Facilities whose unit has no semi-liberty places, regardless
            of its recorded categories.
        keep_adjustment_after_start: Whether a custody state that is moved to its adjustment's
            execution date keeps that adjustment. The published figures clear it.
        suspension_ends_spell: Whether a suspended state ends an adjustment spell. In the
            published figures it remains part of the spell.
        legacy_dates: Whether to date sentence states, cell states and cell assignments by the
            next row's end, and to end a ward episode at the previous one's start, as earlier
            figures mistakenly did. Only useful for reconciling with them.
        seed: Random seed for tie-breaking jitter in event times and for holdout samples.
        raking_sweeps: Number of raking iterations when weighting the comparison group.
        conduct_memory_days: Lookback window, in days, for a candidate's misconduct records.
        tables_from: Output folder of an earlier run. Tables that it completed from the same
            extracts and settings are reused instead of being recomputed.
        bucketed: Whether to publish the case file and cell tables bucketed by their key. Each is
            then written once and later runs read it without a shuffle, but it is only sorted
            within each Parquet file.
    """

    extraction_date: date = parse_extraction_month(EXTRACTION_MONTH)
    observation_day: date = date(2023, 7, 1)
    first_study_year: int = 2017
    first_cohort_year: int = 2022
    report_year: int = 2023
    report_months: tuple[int, ...] = (1, 2, 3, 4, 5, 6, 7, 8, 9)
    hospital_facilities: tuple[str, ...] = ("07100101", "07601515")
    misfiled_unit_facilities: tuple[str, ...] = ("07600606",)
    converted_unit_facilities: tuple[str, ...] = (
        "07200202",
        "07300303",
        "07400404",
        "07500505",
    )
    no_semi_liberty_facilities: tuple[str, ...] = ("07200202", "07500505")
    keep_adjustment_after_start: bool = False
    suspension_ends_spell: bool = False
    legacy_dates: bool = False
    seed: int = 0
    raking_sweeps: int = 25
    conduct_memory_days: int = 365
    tables_from: str = ""
    bucketed: bool = False

    def __post_init__(self) -> None:
        months = list(self.report_months)
        if not months or months != sorted(set(months) & set(range(1, 13))):
            raise ValueError(
                f"report_months must be ascending months from 1 to 12, not {months}"
            )

    @classmethod
    def from_json(cls, text: str) -> "Settings":
        """Parse settings from a JSON object that overrides the defaults; dates use ISO format."""
        defaults = {field.name: field.default for field in fields(cls)}
        values = json.loads(text)
        unknown = sorted(set(values) - set(defaults))
        if unknown:
            raise ValueError(f"unknown settings: {', '.join(unknown)}")
        return cls(
            **{
                name: _coerce_setting(defaults[name], name, value)
                for name, value in values.items()
            }
        )


def _coerce_setting(default: object, name: str, value: object) -> object:
    """Coerce a JSON value to the type of the setting's default."""
    if isinstance(default, date) and isinstance(value, str):
        return date.fromisoformat(value)
    if isinstance(default, tuple) and isinstance(value, list):
        return tuple(_coerce_setting(default[0], name, item) for item in value)
    if type(value) is not type(default):
        raise ValueError(f"{name}: expected {type(default).__name__}, found {value!r}")
    return value


DEFAULTS = Settings()
