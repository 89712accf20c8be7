"""Test that the models perform well on holdout data without leaking future information."""

from functools import partial

import numpy as np
import pytest

from doorstep.errors import MissingTableError
from doorstep.prediction import queries
from doorstep.sources.tables import Table
from tests import awkward
from tests.support import assert_same_rows, at, collect_rows, write_tables

SPLIT_TIMESTAMP = at("2018-05-20")


@pytest.mark.parametrize(
    ("job", "name", "least_area", "rate_tolerance"),
    [
        (queries.late_delivery_model, "late_delivery", 0.70, 0.10),
        (queries.attempt_failure_model, "attempt_failure", 0.60, 0.05),
    ],
)
def test_holdout_auc_and_calibration(
    spark, sample_dir, tmp_path, job, name, least_area, rate_tolerance
):
    predictions = collect_rows(job(spark, sample_dir, str(tmp_path)))
    assert all(0 <= probability <= 1 for _, _, probability in predictions)
    positive_scores = np.array(
        [probability for _, label, probability in predictions if label is True]
    )
    negative_scores = np.array(
        [probability for _, label, probability in predictions if label is False]
    )
    auc = (np.sign(positive_scores[:, None] - negative_scores).mean() + 1) / 2
    scores = np.concatenate([positive_scores, negative_scores])
    assert auc >= least_area
    assert scores.mean() == pytest.approx(
        len(positive_scores) / len(scores), abs=rate_tolerance
    )
    (reported_metrics,) = collect_rows(
        Table(spark, f"{tmp_path}/{name}/quality").read()
    )
    expected = (len(scores), auc, scores.mean(), len(positive_scores) / len(scores))
    assert reported_metrics == pytest.approx(expected, abs=1e-3)


def test_order_outcomes_do_not_leak_into_predictions(spark, awkward_dir, tmp_path):
    tables = awkward.generate_tables()
    overrides = {
        "order_status": "canceled",
        "order_approved_at": None,
        "order_delivered_carrier_date": None,
        "order_delivered_customer_date": at("2017-01-01"),
    }
    history = [
        order
        for order in tables["shop_orders"]
        if order.order_purchase_timestamp < SPLIT_TIMESTAMP
    ]
    holdout = [
        order
        for order in tables["shop_orders"]
        if order.order_purchase_timestamp >= SPLIT_TIMESTAMP
    ]
    tables["shop_orders"] = history + [order._replace(**overrides) for order in holdout]
    baseline_df, modified_df = (
        queries.late_delivery_model(spark, data_dir, split=SPLIT_TIMESTAMP).drop(
            "is_breach"
        )
        for data_dir in (awkward_dir, write_tables(tmp_path, **tables))
    )
    assert baseline_df.count() == len(holdout)
    assert_same_rows(modified_df, baseline_df)


def test_outcomes_and_later_attempts_do_not_leak_into_predictions(
    spark, awkward_dir, tmp_path
):
    tables = awkward.generate_tables()
    attempts = tables["delivery_attempts"]
    history = [
        attempt for attempt in attempts if attempt.attempt_timestamp < SPLIT_TIMESTAMP
    ]
    first_attempts = [
        attempt._replace(
            attempt_status="failed", failed_reason_id="FR01", synced_at=SPLIT_TIMESTAMP
        )
        for attempt in attempts
        if attempt.attempt_timestamp >= SPLIT_TIMESTAMP
        and attempt.attempt_number == 1
        and attempt.attempt_status in ("success", "failed")
    ]
    tables["delivery_attempts"] = history + first_attempts
    baseline_df, modified_df = (
        queries.attempt_failure_model(spark, data_dir, split=SPLIT_TIMESTAMP).drop(
            "is_failed"
        )
        for data_dir in (awkward_dir, write_tables(tmp_path, **tables))
    )
    assert modified_df.count() == len(set(first_attempts))
    assert_same_rows(
        modified_df, baseline_df.join(modified_df, "attempt_id", "left_semi")
    )


def test_probability_defaults_to_half_without_training_data(spark, awkward_dir):
    predictions_df = queries.late_delivery_model(
        spark, awkward_dir, split=at("2000-01-01")
    )
    assert_same_rows(
        predictions_df.select("late_probability"), [(0.5,)] * awkward.ORDER_COUNT
    )


def test_saved_model_is_reused_without_retraining(spark, awkward_dir, tmp_path):
    job = partial(queries.late_delivery_model, spark, awkward_dir, str(tmp_path))
    with pytest.raises(MissingTableError):
        job(reuse_model=True)
    initial_predictions = set(collect_rows(job(split=SPLIT_TIMESTAMP)))
    assert initial_predictions < set(
        collect_rows(job(split=at("2000-01-01"), reuse_model=True))
    )
