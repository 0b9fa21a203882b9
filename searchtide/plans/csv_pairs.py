"""Run the audit and build the dashboard datasets directly from CSV files, without stored layers."""

from __future__ import annotations

import logging
from collections.abc import Iterable, Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count_if,
    inline,
    lit,
    min_by,
    struct,
    when,
)

from searchtide.functions.dates import DateLike
from searchtide.keywords import MARKETING, Keywords
from searchtide.operators.checks import run_checks
from searchtide.operators.clean import to_silver
from searchtide.operators.joins import skew_join
from searchtide.operators.related import PANEL_SIZE, filter_source
from searchtide.operators.reshape import in_date_range
from searchtide.plans.audit import audit_trend_files, build_layer_checks
from searchtide.plans.report import write_trend_report
from searchtide.scratch import materialize
from searchtide.sources.layers import write_new_parquet
from searchtide.sources.related_files import scan_related_files
from searchtide.sources.text_files import read_file
from searchtide.sources.trend_files import parse_rows_by_exact_header

log = logging.getLogger(__name__)

FILE_KEYS = ("file_id",)


class CsvFilePairs:
    """Trends files, each paired with the related-queries file with the highest ID in its scope.

    Each input is the path of one plain CSV file or a table of ``(file_id, scope_id, content)``.
    Headers must match exactly. A missing column fails its checks and is read as null.
    """

    def __init__(
        self,
        spark: SparkSession,
        trends: DataFrame | str,
        related: DataFrame | str | None = None,
        keywords: Keywords = MARKETING,
        tracked: Sequence[str] | None = None,
    ) -> None:
        self.trend_files, self.related_files = (
            source if isinstance(source, DataFrame) else read_file(spark, source)
            for source in (trends, related)
        )
        if isinstance(trends, str) and self.trend_files.isEmpty():
            raise FileNotFoundError(trends)
        self.keywords = keywords
        self.tracked = keywords.labels if tracked is None else tracked

    @cached_property
    def checks(self) -> DataFrame:
        """Results of the fifteen standard checks per trends file and its derived silver and gold."""
        raw = self._rows.select(*FILE_KEYS, "week", *self.keywords.columns)
        silver = materialize(to_silver(raw, self.keywords), "silver")
        suite = build_layer_checks(self.keywords.focus().column)
        raw_check_count = len(suite.pop("raw"))
        downstream_results = run_checks(
            {"silver": silver, "gold": silver}, suite, FILE_KEYS, self.trend_files
        )
        downstream_results = downstream_results.withColumn(
            "check_id", col("check_id") + raw_check_count
        )
        results = audit_trend_files(self.trend_files, self.keywords).unionByName(
            downstream_results
        )
        return materialize(results, "audit")

    def write_report(
        self,
        out_dir: str,
        *,
        start: DateLike | None = None,
        end: DateLike | None = None,
        selected: Iterable[str] | None = None,
    ) -> DataFrame:
        """Write ``checks``, the six datasets and ``unpaired``; return a row per file and keyword.

        ``unpaired`` lists the trends files whose related file is missing or was rejected.
        """
        write_new_parquet(self.checks, f"{out_dir}/checks")
        pairs, records = self._pair_up(f"{out_dir}/unpaired")
        panels = records.filter(col("source_pos") <= PANEL_SIZE).drop("source_pos")
        write_trend_report(
            self._rows,
            skew_join(pairs, panels, "related_file_id"),
            self.tracked,
            out_dir,
            start=start,
            end=end,
            selected=selected,
            keywords=self.keywords,
            by=FILE_KEYS,
        )
        passed_count = count_if(col("passed") & (col("layer") == "raw")).cast("int")
        audit_summary = self.checks.groupBy("file_id").agg(
            passed_count.alias("raw_checks_passed")
        )
        related_stats = records.groupBy(
            "related_file_id", col("source_keyword").alias("keyword")
        ).agg(
            F.count("*").alias("related_rows"),
            min_by("query", "line_no").alias("first_query"),
        )
        file_stats = (
            self._interest(start, end)
            .join(audit_summary, "file_id")
            .join(pairs, "file_id")
        )
        return skew_join(
            file_stats, related_stats, ["related_file_id", "keyword"], "left"
        ).select(
            "file_id",
            "keyword",
            "scope_id",
            "raw_checks_passed",
            "avg_interest",
            "total_interest",
            "related_file_id",
            coalesce("related_rows", lit(0)).alias("related_rows"),
            "first_query",
        )

    @cached_property
    def _tracked_columns(self) -> dict[str, str]:
        return {f"tracked_{index}": label for index, label in enumerate(self.tracked)}

    @cached_property
    def _rows(self) -> DataFrame:
        headers = (
            dict(zip(self.keywords.columns, self.keywords.labels))
            | self._tracked_columns
        )
        return materialize(
            parse_rows_by_exact_header(self.trend_files, headers), "file-rows"
        )

    def _pair_up(self, unpaired_path: str) -> tuple[DataFrame, DataFrame]:
        """Return each trends file's ``related_file_id``, and the related files' tracked records."""
        latest_ids = self.related_files.groupBy("scope_id").agg(
            F.max("file_id").alias("file_id")
        )
        parsed = scan_related_files(
            self.related_files.join(latest_ids, latest_ids.columns, "left_semi")
        )
        latest_related = latest_ids.join(parsed.rejected, latest_ids.columns, "left")
        latest_related = latest_related.withColumnRenamed("file_id", "related_file_id")
        files = self.trend_files.select("file_id", "scope_id")
        pairs = materialize(
            skew_join(files, latest_related, "scope_id", "left"), "pairs"
        )
        missing_reason = when(col("related_file_id").isNull(), "no related file")
        unpaired = pairs.withColumn(
            "reason", coalesce(missing_reason, "reason")
        ).dropna(subset="reason")
        if count := write_new_parquet(unpaired, unpaired_path):
            log.warning(
                "report: %d file(s) lack related queries; see %s", count, unpaired_path
            )
        records = filter_source(parsed.rows, *self.tracked).drop("scope_id")
        records = records.withColumnRenamed("file_id", "related_file_id")
        return pairs, materialize(records, "records")

    def _interest(self, start: DateLike | None, end: DateLike | None) -> DataFrame:
        """Return the mean and total score per file and tracked keyword within the date range."""
        flagged_df = self._rows.withColumn(
            "counts", in_date_range(self._rows, start, end)
        )
        aggregations = []
        for column, label in self._tracked_columns.items():
            score = when(col("counts"), col(column))
            aggregations.append(
                struct(lit(label), avg(score), coalesce(F.sum(score), lit(0)))
            )
        stats_schema = "array<struct<keyword: string, avg_interest: double, total_interest: bigint>>"
        file_stats = flagged_df.groupBy("file_id").agg(
            array(*aggregations).cast(stats_schema).alias("figures")
        )
        return file_stats.select("file_id", inline("figures"))
