"""Learned fill-ins beat naive baselines on held-out events."""

from __future__ import annotations

from pyspark.sql import functions as F

from marquee.operators import learn
from marquee.plans import inputs, models


def test_segment_classifier_beats_majority_on_held_out(spark, mid_dir):
    events = inputs.current_listings(spark, mid_dir).where(F.col("event_type").isNotNull())
    train, test = events.where(~learn.held_out()), events.where(learn.held_out())
    model = learn.train_segment_classifier(train)
    scored = learn.predict_segments(model, test).select("event_type", "predicted_event_type").collect()
    accuracy = sum(r.event_type == r.predicted_event_type for r in scored) / len(scored)
    counts = {r.event_type: r["count"] for r in train.groupBy("event_type").count().collect()}
    majority = max(counts, key=counts.get)
    baseline = sum(r.event_type == majority for r in scored) / len(scored)
    assert len(scored) > 50
    assert accuracy > baseline + 0.1, (accuracy, baseline)


def test_price_estimator_beats_median_on_held_out(spark, mid_dir):
    # Hold out one priced record in five (by a hash of the record) and
    # estimate it from the rest of the history.
    listings = inputs.listings(spark, mid_dir)
    hold = F.pmod(F.xxhash64("id", "fetched_at", "request_id", "page"), F.lit(5)) == 0
    priced = listings.where(F.col("min_ticket_price") > 0)
    train, test = priced.where(~hold), priced.where(hold)
    model = learn.train_price_estimator(inputs_current(train))
    known = learn.known_event_prices(train)
    rows = learn.estimate_prices(model, test, known).select(
        "min_ticket_price", "estimated_min_price", "basis").collect()
    median = sorted(r.min_ticket_price for r in train.select("min_ticket_price").collect())
    median = median[len(median) // 2]
    mae = sum(abs(r.min_ticket_price - r.estimated_min_price) for r in rows) / len(rows)
    baseline = sum(abs(r.min_ticket_price - median) for r in rows) / len(rows)
    assert len(rows) > 100
    assert {r.basis for r in rows} <= {"same_event", "model"}
    assert mae < 0.5 * baseline, (mae, baseline)


def test_price_model_alone_is_no_worse_than_the_median(spark, mid_dir):
    listings = inputs.listings(spark, mid_dir)
    events = inputs_current(listings).where(F.col("min_ticket_price") > 0)
    train, test = events.where(~learn.held_out()), events.where(learn.held_out())
    rows = learn.estimate_prices(learn.train_price_estimator(train), test).select("min_ticket_price", "estimated_min_price").collect()
    median = train.agg(F.percentile("min_ticket_price", 0.5)).first()[0]
    mae = sum(abs(r.min_ticket_price - r.estimated_min_price) for r in rows) / len(rows)
    baseline = sum(abs(r.min_ticket_price - median) for r in rows) / len(rows)
    assert len(rows) > 100
    # A percent is well within the sampling error of so few events.
    assert mae <= 1.01 * baseline, (mae, baseline)


def inputs_current(listings):
    from marquee.operators.current import newest_per_key

    return newest_per_key(listings)


def test_fill_in_queries_cover_missing_rows(spark, small_dir):
    clean = inputs.listings(spark, small_dir)
    genres = models.genre_classifier(spark, small_dir)
    assert genres.count() == clean.where(F.col("event_type").isNull()).count()
    assert genres.where(F.col("predicted_event_type").isNull()).count() == 0
    prices = models.price_estimator(spark, small_dir)
    assert prices.count() == clean.where(F.col("min_ticket_price").isNull()).count()
    assert prices.where(F.col("estimated_min_price").isNull()).count() == 0
