"""Held-out quality of the loss estimates, and their result on small and one-sided input."""

import os
from decimal import Decimal

import pytest
from pyspark.sql import Observation, Window
from pyspark.sql import functions as F

from salesmart.plans import losses, model, queries
from tests import rows


def ordered_pairs(scored):
    """Share of pairs of a losing and another line in which the losing one scores higher; equal scores count half."""
    levels = scored.groupBy("loss_probability").agg(
        F.count_if("is_loss").alias("lost"), F.count_if(~F.col("is_loss")).alias("kept"))
    below = F.sum("kept").over(Window.orderBy("loss_probability")) - F.col("kept") / 2
    return levels.select("lost", "kept", (F.col("lost") * below).alias("won")).agg(
        F.sum("won") / F.sum("lost") / F.sum("kept")).first()[0]


def test_losing_lines_of_the_latest_year_score_higher(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    scored = queries.predict_loss_lines(spark, folder).cache()
    latest = queries.enriched_orders(spark, folder).where("order_year = 2017")
    assert scored.select("row_id").distinct().count() == scored.count() == latest.count()
    assert scored.where("loss_probability IS NULL OR loss_probability NOT BETWEEN 0 AND 1").isEmpty()
    assert ordered_pairs(scored) >= 0.93
    mean, share = scored.agg(F.avg("loss_probability"), F.avg(F.col("is_loss").cast("int"))).first()
    assert abs(mean - share) <= 0.05
    scored.unpersist()


def enriched(spark, *lines):
    clean = model.orders_clean(model.checked_orders(rows.orders(spark, *lines)))
    return model.enriched_orders(clean, model.customer_dimension(rows.customers(spark)), model.product_dimension(rows.products(spark)))


@pytest.mark.parametrize("profit, expected", [("2.00", 0.0), ("-2.00", 1.0)])
def test_years_with_one_outcome(spark, profit, expected):
    earlier = [{"row_id": i, "profit": Decimal(profit)} for i in (1, 2)]
    unseen = {"row_id": 3, "order_date": "1/2/2017", "ship_date": "2/2/2017", "product_id": "NEW", "customer_id": "NEW"}
    out = losses.predict_loss_lines(spark, enriched(spark, *earlier, unseen)).collect()
    assert [(r.row_id, r.loss_probability, r.is_loss) for r in out] == [(3, expected, True)]


def test_training_lines_are_spread_by_their_number(spark, monkeypatch):
    fitted = []
    model_of = losses.loss_model

    class Watched:
        def fit(self, lines):
            fitted.append(lines.rdd.getNumPartitions())
            return model_of().fit(lines)

    monkeypatch.setattr(losses, "loss_model", Watched)
    earlier = [{"row_id": i, "profit": Decimal(i % 2 * 2 - 1)} for i in range(1, 31)]
    latest = {"row_id": 31, "order_date": "1/2/2017", "ship_date": "2/2/2017"}
    assert losses.predict_loss_lines(spark, enriched(spark, *earlier, latest), lines_per_task=1).count() == 1
    assert fitted == [32]


def test_lines_are_scored_after_an_observed_query(spark):
    seen = Observation()
    spark.range(3).observe(seen, F.count("*").alias("rows")).collect()
    assert seen.get["rows"] == 3
    latest = {"row_id": 3, "order_date": "1/2/2017", "ship_date": "2/2/2017"}
    assert losses.predict_loss_lines(spark, enriched(spark, {"row_id": 1}, {"row_id": 2}, latest)).collect()


def test_one_year_or_none_gives_nothing(spark):
    assert losses.predict_loss_lines(spark, enriched(spark, {"row_id": 1})).isEmpty()
    assert losses.predict_loss_lines(spark, enriched(spark, {"row_id": None})).isEmpty()
