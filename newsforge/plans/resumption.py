"""Which crawls belong together: a crawl that stopped and those that resumed it."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsforge.operators.stages import materialize


def first_crawls(crawl_runs: DataFrame) -> DataFrame:
    """``crawl_id`` and ``first_crawl_id``, where its chain of ``resumed_from`` begins.

    A chain begins at a crawl that resumes none, an unknown one, or one of another site or
    section. Every step follows chains twice as far as the one before, so a chain of n crawls takes log2(n)
    joins. One that has not ended by then is a loop; crawls in it or leading into it stay alone.
    """
    runs = crawl_runs.select("crawl_id", "site", "section", "resumed_from")
    earlier = runs.select(F.col("crawl_id").alias("up"), F.col("site").alias("up_site"), F.col("section").alias("up_section"))
    known = (F.col("resumed_from") == F.col("up")) & (F.col("site") == F.col("up_site")) & F.col("section").eqNullSafe(F.col("up_section"))
    links = materialize(runs.join(earlier, known, "left").select("crawl_id", F.coalesce("up", "crawl_id").alias("up"), F.col("up").isNull().alias("ended")), "crawl-links")
    for _ in range(math.ceil(math.log2(max(2, links.count()))) + 1):
        if links.where("not ended").isEmpty():
            break
        further = links.select(F.col("crawl_id").alias("up"), F.col("up").alias("_up"), F.col("ended").alias("_ended"))
        followed = links.where("not ended").join(further, "up").select("crawl_id", F.col("_up").alias("up"), F.col("_ended").alias("ended"))
        links = materialize(links.where("ended").union(followed), "crawl-links")
    return links.select("crawl_id", F.when(F.col("ended"), F.col("up")).otherwise(F.col("crawl_id")).alias("first_crawl_id"))
