"""Streaming job over incoming related-queries responses."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_zip, lit, pmod, size, when, xxhash64

from searchtide.operators import parts
from searchtide.operators.ingest import filter_tracked_lists
from searchtide.operators.joins import find_hot_keys, skew_join
from searchtide.operators.related import list_members, listed_queries
from searchtide.scratch import materialize, stored_briefly
from searchtide.sources.landed import read_table, tracked_keywords
from searchtide.sources.tables import AppendTable, MergeTable
from searchtide.streaming.job import StreamJob, read_once

_SIGHTING = ("scope_id", "keyword", "query")
_DELIVERY = ("request_id", "keyword", "fetched_at")

# Task size is measured in score rows. A list entry, with its two strings, counts as this many rows.
_ENTRY_WIDTH = 3
# Counting distinct requests takes two aggregations, and Spark allocates two hash tables for each.
_HASH_TABLES = 4


class NewRelatedQueries(StreamJob):
    """Tracks occurrences of queries missing from the stored list for their scope and keyword."""

    @cached_property
    def tracked(self) -> list[str]:
        return tracked_keywords(self.spark, self.data_dir)

    @cached_property
    def counted(self) -> AppendTable:
        schema = "request_id bigint, keyword string, fetched_at timestamp_ntz"
        return AppendTable(self.spark, f"{self.root}/counted", schema, "fetched_at")

    @cached_property
    def sightings(self) -> MergeTable:
        schema = (
            "scope_id bigint, keyword string, query string, first_seen_at timestamp_ntz, "
            "last_seen_at timestamp_ntz, fetches bigint, best_pos int"
        )
        return MergeTable(
            self.spark, f"{self.root}/sightings", schema, _merge_sightings
        )

    @cached_property
    def known(self) -> DataFrame:
        """Snapshot of the stored lists at job start, materialized once for all batches."""
        members = list_members(
            read_table(self.spark, self.data_dir, "raw_related"), self.tracked
        )
        return materialize(
            members.withColumnRenamed("source_keyword", "keyword"), "known"
        )

    def stream(self) -> DataFrame:
        responses = filter_tracked_lists(self.follow("related_responses"), self.tracked)
        return responses.drop("rising", "landed_at")

    def store(self, batch: DataFrame, batch_id: int) -> None:
        # Prune the unused entry values so they are neither cached nor shuffled.
        lists = batch.select("scope_id", *_DELIVERY, "top.query")
        sizes = lists.groupBy("scope_id").agg(
            (F.sum(size("query")) * _ENTRY_WIDTH).alias("rows")
        )
        with (
            read_once(lists),
            stored_briefly(
                self._redelivered(lists, batch_id), "redelivered"
            ) as redelivered_keys,
            stored_briefly(sizes, "scopes") as scope_sizes,
        ):
            total_rows = scope_sizes.agg(F.sum("rows")).first()[0] or 0
            new_lists = skew_join(lists, redelivered_keys, _DELIVERY, "left_anti")
            sightings = self._sightings(
                _assign_list_partitions(new_lists, scope_sizes, total_rows)
            )
            known = self.known.join(scope_sizes, "scope_id", "left_semi")
            # Spark shuffles the other side of the join into the same number of partitions.
            known = parts.repartition_by_size(known, _SIGHTING, total_rows)
            self.sightings.upsert(
                sightings.join(known, list(_SIGHTING), "left_anti"), batch_id
            )

    def read(self) -> DataFrame:
        return self.sightings.read()

    def _redelivered(self, lists: DataFrame, batch_id: int) -> DataFrame:
        """Record the batch's list keys and return those already delivered in an earlier batch.

        There are usually few, in which case they can be filtered out without shuffling the lists.
        """
        keys = lists.select(*_DELIVERY)
        self.counted.append_new(keys, batch_id)
        return skew_join(
            keys, self.counted.read_batch(batch_id), _DELIVERY, "left_anti"
        ).distinct()

    def _sightings(self, lists: DataFrame) -> DataFrame:
        """Pre-aggregate query occurrences per ``_part``. The upsert merges the partial results."""
        lists = lists.withColumn("top", arrays_zip("query"))
        per_request = (
            listed_queries(
                lists, self.tracked, "_part", "scope_id", "request_id", "fetched_at"
            )
            .groupBy("_part", *_SIGHTING, "request_id")
            .agg(
                F.min("fetched_at").alias("first_seen_at"),
                F.max("fetched_at").alias("last_seen_at"),
                lit(1).cast("bigint").alias("fetches"),
                F.min("source_pos").alias("best_pos"),
            )
        )
        return _merge_sightings(per_request, "_part").drop("_part")


def _assign_list_partitions(
    lists: DataFrame, scopes: DataFrame, count: int
) -> DataFrame:
    """Repartition lists by ``_part``, a hash of scope and keyword that is salted for hot scopes.

    ``scopes`` holds each scope's size in ``rows``, and ``count`` is their total. A request's lists
    for a keyword always share the same ``_part``, so no request is counted twice.
    """
    # Limit each bucket to a quarter of a task's capacity to keep tasks balanced.
    bucket_rows = parts.ROWS_PER_TASK // _HASH_TABLES // 4
    is_hot = xxhash64("scope_id").isin(find_hot_keys(scopes, "scope_id", bucket_rows))
    salt = when(is_hot, pmod(xxhash64("request_id"), count // bucket_rows + 1))
    salted = lists.withColumn("_part", F.hash("scope_id", "keyword", salt))
    return parts.repartition_by_size(salted, ["_part"], count * _HASH_TABLES)


def _merge_sightings(sightings: DataFrame, *within: str) -> DataFrame:
    return sightings.groupBy(*within, *_SIGHTING).agg(
        F.min("first_seen_at").alias("first_seen_at"),
        F.max("last_seen_at").alias("last_seen_at"),
        F.sum("fetches").alias("fetches"),
        F.min("best_pos").alias("best_pos"),
    )
