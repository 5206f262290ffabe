"""Tests for the per-series baseline models and the lifecycle shared by all models."""

import pytest

from shelfcast.models import NotFittedError, create_model, load_model
from tests.support import (
    NAN,
    assert_same_rows,
    column,
    make_hourly_df,
    make_series_records,
)


@pytest.fixture(scope="module")
def train(spark):
    return make_hourly_df(
        spark,
        make_series_records([1.0, 2.0, 10.0, 4.0, NAN, None])[::-1],
        make_series_records([10.0, 1.0], store=2),
    )


@pytest.fixture(scope="module")
def future(spark):
    return make_hourly_df(
        spark,
        *(
            make_series_records([None], store_id, start=25)
            for store_id in (1, 2, 3, None)
        )
    )


@pytest.mark.parametrize("name", ["naive", "seasonal_profile"])
def test_saved_model_round_trips_and_cannot_be_overwritten(
    spark, train, future, tmp_path, name
):
    model = create_model(name).fit(train)
    path = str(tmp_path / "new" / "folder")
    model.save(path)
    loaded_model = load_model(spark, path)
    assert loaded_model.summary() == model.summary()
    assert_same_rows(loaded_model.predict(future), model.predict(future))
    with pytest.raises(FileExistsError):
        model.save(path)


@pytest.mark.parametrize(
    "name", ["naive", "seasonal_profile", "elasticnet", "decision_tree"]
)
def test_model_requires_labeled_rows_and_fit_before_use(spark, future, tmp_path, name):
    model = create_model(name)
    with pytest.raises(ValueError, match="empty"):
        model.fit(make_hourly_df(spark))
    with pytest.raises(ValueError, match="has a target"):
        model.fit(future)
    for operation in (
        lambda: model.predict(future),
        lambda: model.save(str(tmp_path)),
        model.feature_importance,
    ):
        with pytest.raises(NotFittedError):
            operation()


def test_invalid_inputs_raise_descriptive_errors(spark, train, tmp_path):
    with pytest.raises(ValueError, match="Unknown model 'prophet'"):
        create_model("prophet")
    with pytest.raises(ValueError, match="Unknown settings depth"):
        create_model("ensemble", {"forest": {"depth": 3}})
    with pytest.raises(ValueError, match="Unknown strategy 'median'"):
        create_model("naive", {"strategy": "median"})
    with pytest.raises(ValueError, match="absent: product_id"):
        create_model("naive").fit(train.drop("product_id"))
    with pytest.raises(FileNotFoundError, match="No saved model"):
        load_model(spark, str(tmp_path / "nowhere"))
