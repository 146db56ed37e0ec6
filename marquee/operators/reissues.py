"""Events that vanished from the listings and came back under a new id."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.operators.current import newest_per_key
from marquee.sources.tables import keep

SLOT = ["venue_name", "city", "start_date"]
COLUMNS = ["old_id", "new_id", "similarity", "old_last_fetched_at", "new_first_fetched_at"]


def name_words(name: Column) -> Column:
    """The distinct words of a name, long ones first, since fewer names share them."""
    words = F.array_distinct(F.transform(F.regexp_extract_all(name, F.lit(r"[\p{L}\p{Nd}]+"), F.lit(0)), F.lower))
    ordered = F.array_sort(F.transform(words, lambda w: F.struct((-F.length(w)).alias("n"), w.alias("word"))))
    return F.transform(ordered, lambda w: w["word"])


def reissue_candidates(listings: DataFrame, similarity: float = 0.6) -> DataFrame:
    """Pairs of ids for the same venue, city and date, the old one last fetched before the
    new one was first fetched, whose names share enough of their words.

    Two sets as similar as asked for share a word among the first few of each in a common
    order, so names meet by those words only, and a venue with very many events on one
    date does not pair them all.
    """
    current = newest_per_key(listings.select("id", "fetched_at", "landed_at", "request_id", "page", "name", *SLOT))
    seen = listings.groupBy("id").agg(F.min("fetched_at").alias("first"), F.max("fetched_at").alias("last"))
    events = current.select("id", *SLOT, name_words(F.col("name")).alias("words")).join(seen, "id")
    n = F.size("words")
    leading = F.slice("words", F.lit(1), F.greatest(n - F.ceil(n * F.lit(similarity) - 1e-9).cast("int") + 1, F.lit(0)))
    keyed = keep(events.where(n > 0).select("*", F.explode(leading).alias("_word")), "event_words")
    old = keyed.select(*SLOT, "_word", F.col("id").alias("old_id"), F.col("words").alias("_old"), F.col("last").alias("old_last_fetched_at"))
    new = keyed.select(*SLOT, "_word", F.col("id").alias("new_id"), F.col("words").alias("_new"), F.col("first").alias("new_first_fetched_at"))
    met = old.join(new, [*SLOT, "_word"]).where(F.col("old_last_fetched_at") < F.col("new_first_fetched_at"))
    common = F.size(F.array_intersect("_old", "_new"))
    alike = met.withColumn("similarity", common / (F.size("_old") + F.size("_new") - common))
    return alike.where(F.col("similarity") >= similarity).select(*COLUMNS).distinct()


def match_one_to_one(candidates: DataFrame) -> DataFrame:
    """Take candidates from the best on, each unless its old id already has a successor or
    its new id a predecessor.

    A candidate that is the best one for both of its ids is taken whatever happens elsewhere,
    so all of these are taken at once, and the rest is looked at again without their ids.
    """
    gap = F.unix_micros("new_first_fetched_at") - F.unix_micros("old_last_fetched_at")
    left = keep(candidates.withColumn("_rank", F.struct((-F.col("similarity")).alias("s"), gap.alias("gap"), "old_id", "new_id")), "candidates")
    taken = []
    while not taken or not left.isEmpty():
        best = [F.min("_rank").over(Window.partitionBy(side)) for side in ("old_id", "new_id")]
        ranked = left.select("*", best[0].alias("_of_old"), best[1].alias("_of_new"))
        sure = ranked.where((F.col("_rank") == F.col("_of_old")) & (F.col("_rank") == F.col("_of_new")))
        taken.append(keep(sure.select(*COLUMNS), "matched"))
        for side in ("old_id", "new_id"):
            left = left.join(taken[-1].select(side), side, "left_anti")
        left = keep(left.select(*COLUMNS, "_rank"), "candidates")
    return reduce(DataFrame.union, taken)


def reissued_events(listings: DataFrame, similarity: float = 0.6) -> DataFrame:
    """Old and new ids of events listed anew. A successor may be replaced in turn."""
    return match_one_to_one(reissue_candidates(listings, similarity))
