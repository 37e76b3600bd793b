"""Settings shared by every job.

The defaults are the rules of the annualisation method: which product
classes are kept and how they fold into groups, which source tags count as
sales, which period numbers a file name may carry, how long a series must
be to enter the seasonal panel, and how many distinct months an outlet
needs before its sales are annualised.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class EstimateConfig:
    # Product classes of interest and the product group each one folds into.
    class_groups: tuple[tuple[str, str], ...] = (("E", "E"), ("G", "E"), ("X", "X"))
    # Substring a source tag must contain (case-sensitive) for a line to count.
    source_pattern: str = "tx"
    # Folder the extracts are delivered to; sub-folders are not searched.
    inbox_folder: str = "inbox"
    # Sub-folder that keeps the earlier version of a corrected file.
    archive_folder: str = "inbox/old"
    # Case-sensitive file-name ending of an extract.
    extension: str = ".gz"
    # Inclusive range of period numbers a file name may carry.
    month_range: tuple[int, int] = (1, 14)
    # Monthly rows a series needs to enter the seasonal panel; also the
    # number the indices of a profile sum to.
    periods: int = 12
    # Distinct months an outlet needs before its series are annualised.
    min_months: int = 10
    # Measures rolled up, indexed and annualised.
    measures: tuple[str, ...] = ("units", "revenue")
    # Largest product dimension (rows) that is broadcast to the join.
    broadcast_rows: int = 2_000_000
    # Largest number of files whose paths are collected and pushed into the
    # scan as a literal list; the periods of more files are joined without it.
    pushdown_files: int = 2_000

    @property
    def classes(self) -> tuple[str, ...]:
        return tuple(c for c, _ in self.class_groups)

    @property
    def groups(self) -> tuple[str, ...]:
        seen: list[str] = []
        for _, g in self.class_groups:
            if g not in seen:
                seen.append(g)
        return tuple(seen)


DEFAULT = EstimateConfig()
