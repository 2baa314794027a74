"""News of crawls that were stopped and resumed, as if each had run through."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsforge.functions.urls import norm_url
from newsforge.operators.extract import REQUEST_KEY
from newsforge.operators.news import NewsJob
from newsforge.operators.stages import materialize
from newsforge.plans.resumption import first_crawls


@dataclass
class ResumedJob(NewsJob):
    """A ``NewsJob`` in which all crawls with one first crawl count as that crawl.

    A request that came through in several of them keeps the capture of the earliest. So
    cards listed before a stop find their articles after it, page chains and next links go on
    across it, and duplicates are found across it. Crawls that stand alone are not touched.
    """

    _groups: DataFrame | None = field(default=None, init=False, repr=False)

    @classmethod
    def joining(cls, job: NewsJob) -> "ResumedJob":
        """The same run over joined crawls, on the captures that ``job`` has extracted."""
        joined = cls(job.tables, job.profiles, job.on_error)
        joined._captures = joined._merged(job.captures())
        return joined

    def groups(self) -> DataFrame:
        """Crawls that resume another or are resumed: their first crawl, and ``turn``, which sorts them."""
        if self._groups is None:
            runs = self.tables.crawl_runs
            firsts = first_crawls(runs)
            several = firsts.where("crawl_id != first_crawl_id").select("first_crawl_id").distinct()
            turns = runs.select("crawl_id", F.struct("started_at", "crawl_id").alias("turn"))
            self._groups = materialize(firsts.join(several, "first_crawl_id").join(turns, "crawl_id").select("crawl_id", "first_crawl_id", "turn"), "crawl-groups")
        return self._groups

    def _merged(self, captures: DataFrame) -> DataFrame:
        """One capture a request of each group, under its first crawl's id; a failed one only if all failed."""
        joined = captures.join(self.groups(), "crawl_id")
        # Listing pages are known by the planned URL as it is, articles by what it identifies.
        request = F.when(F.col("is_listing"), F.col("request_url")).otherwise(norm_url(F.col("request_url")))
        order = F.struct(~F.col("ok"), F.col("turn"), -F.col("attempt"), -F.col("attempt_id"))
        values = [name for name in captures.columns if name != "crawl_id"]
        best = joined.groupBy("first_crawl_id", request.alias("_request"), "method", "form_body", "variant").agg(F.min_by(F.struct(*values), order).alias("best"))
        merged = best.select(F.col("first_crawl_id").alias("crawl_id"), "best.*").select(*captures.columns)
        return materialize(captures.join(self.groups(), "crawl_id", "left_anti").unionByName(merged), "joined-captures")

    def captures(self, with_markup: bool = False) -> DataFrame:
        if self._captures is None:
            self._captures = self._merged(super().captures())
        return self._captures

    def settled(self) -> DataFrame:
        settled = super().settled()
        joined = settled.join(self.groups(), "crawl_id")
        values = [name for name in settled.columns if name not in REQUEST_KEY]
        order = F.struct(F.col("outcome") != "ok", F.col("turn"))
        best = joined.groupBy("first_crawl_id", *REQUEST_KEY[1:]).agg(F.min_by(F.struct(*values), order).alias("best"))
        merged = best.select(F.col("first_crawl_id").alias("crawl_id"), *REQUEST_KEY[1:], "best.*")
        return settled.join(self.groups(), "crawl_id", "left_anti").unionByName(merged)

    def crawls(self) -> DataFrame:
        later = self.groups().where("crawl_id != first_crawl_id")
        return super().crawls().join(later, "crawl_id", "left_anti")
