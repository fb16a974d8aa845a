"""Jobs that train models, save them to the warehouse and run inference."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberwind.models import fire_day, next_day_aqi
from emberwind.models.store import save_model
from emberwind.models.two_stage import TwoStageModel
from emberwind.periods import DateRange
from emberwind.plans.daily_tables import DailyTables
from emberwind.session import run_concurrently
from emberwind.storage.scratch import materialize, scratch_scope
from emberwind.storage.warehouse import TableProvider, Warehouse


def train_fire_day_classifier(
    source: TableProvider, warehouse: Warehouse, test_range: DateRange
) -> DataFrame:
    """Train and save the `fire_day` model on days before `test_range`, then score that range."""
    examples_df = fire_day.build_examples(
        source.read("fire_daily"), source.read("weather_daily")
    )
    train_df, test_df = _train_test_split(examples_df, test_range)
    model = fire_day.train(train_df)
    save_model(model, warehouse, "fire_day")
    return fire_day.score(model, test_df)


def train_next_day_aqi(
    source: TableProvider, warehouse: Warehouse, test_range: DateRange
) -> DataFrame:
    """Train and save `next_day_aqi` on days before `test_range`, then score that range."""
    train_df, test_df = _train_test_split(
        next_day_aqi.examples(DailyTables.read(source)), test_range
    )
    model = next_day_aqi.train(train_df)
    save_model(model, warehouse, "next_day_aqi")
    return next_day_aqi.score(model, test_df)


@scratch_scope()
def issue_learned_forecast(
    source: TableProvider, warehouse: Warehouse, run_date: date
) -> None:
    """Train both stages, save them as `two_stage_<target>`, and write the one-year forecast."""
    model = TwoStageModel.fit(DailyTables.read(source), run_date)
    save_steps = (
        partial(save_model, predictor, warehouse, f"two_stage_{target}")
        for target, predictor in model.predictors.items()
    )
    write_forecast = partial(
        warehouse.table("learned_outlook").overwrite, model.forecast()
    )
    run_concurrently(warehouse.spark, write_forecast, *save_steps)


def _train_test_split(
    examples_df: DataFrame, test_range: DateRange
) -> tuple[DataFrame, DataFrame]:
    examples_df = materialize(examples_df)
    return examples_df.filter(F.col("date") < test_range.first), examples_df.filter(
        test_range.covers()
    )
