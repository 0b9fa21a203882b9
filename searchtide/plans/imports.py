"""Ingest CSV files and JSON response bodies from manual runs."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from searchtide.keywords import MARKETING, Keywords
from searchtide.plans.stages import store_silver
from searchtide.sources import bodies, related_files, trend_files
from searchtide.sources.layers import scan_silver, write_new_parquet
from searchtide.sources.text_files import (
    ParseResult,
    read_body_folder,
    read_file_folder,
)

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class FileImport:
    """An import from ``source``: a folder of files, or a table with one row per file or body.

    Unparseable inputs do not fail the import. They are listed, with a rejection reason, in a new
    table at ``rejected_path``. ``scope_id`` is the scope assigned to files in a flat folder.
    """

    spark: SparkSession
    source: DataFrame | str
    rejected_path: str
    keywords: Keywords = MARKETING
    scope_id: int = 0

    def trend_rows(self) -> DataFrame:
        """Return typed rows from the trends files whose header exactly matches the declared one."""
        return self._accepted(
            trend_files.scan_trend_files(self._files(), self.keywords)
        )

    def silver(self, path: str) -> DataFrame:
        """Overwrite silver at ``path`` with the cleaned trends rows, and read it back."""
        raw = self._accepted(
            trend_files.parse_trend_files(self._files(), self.keywords)
        )
        store_silver(raw, path, self.keywords)
        return scan_silver(self.spark, path)

    def related_rows(self) -> DataFrame:
        """Return the records parsed from the related-queries files."""
        return self._accepted(related_files.scan_related_files(self._files()))

    def interest_bodies(self) -> DataFrame:
        """Return typed daily rows parsed from the interest response bodies."""
        return self._accepted(
            bodies.load_interest_bodies(self._bodies("interest"), self.keywords)
        )

    def related_bodies(self, tracked: Sequence[str]) -> DataFrame:
        """Return the tracked keywords' entries from the related-queries response bodies."""
        return self._accepted(
            bodies.load_related_bodies(self._bodies("related"), tracked)
        )

    def _files(self) -> DataFrame:
        if isinstance(self.source, str):
            return read_file_folder(self.spark, self.source, self.scope_id)
        return self.source

    def _bodies(self, kind: str) -> DataFrame:
        if isinstance(self.source, str):
            return read_body_folder(self.spark, self.source, kind, self.scope_id)
        return self.source

    def _accepted(self, parsed: ParseResult) -> DataFrame:
        if rejected_count := write_new_parquet(parsed.rejected, self.rejected_path):
            log.warning(
                "import: %d rejected inputs are listed in %s",
                rejected_count,
                self.rejected_path,
            )
        return parsed.rows
