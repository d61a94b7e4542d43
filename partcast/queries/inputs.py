"""Shared query inputs, built with the active timeline and eligibility options."""

from __future__ import annotations

from pyspark.sql import DataFrame

from partcast.operators.baseline import select_stored_predictions
from partcast.operators.cohort import eligible_parts
from partcast.operators.consumption import Demand
from partcast.operators.scoring import union_model_forecasts, compute_part_errors
from partcast.operators.series import horizon_actuals
from partcast.queries.options import get_query_options
from partcast.session import scratch_folder
from partcast.settings import DayRange
from partcast.sources.result_table import save
from partcast.sources.tables import SourceTables


class QueryInputs(SourceTables):
    """Source tables in a data directory and the common datasets derived from them."""

    def eligible_parts(self) -> DataFrame:
        """Return parts that meet the eligibility threshold, with their ``n_movements``."""
        return eligible_parts(self.movements(), get_query_options().eligibility)

    def demand(self, window: DayRange) -> Demand:
        """Return demand for all eligible parts within ``window``."""
        return Demand.from_movements(
            self.movements(), window, get_query_options().eligibility
        )

    def history(self) -> Demand:
        """Return demand for all eligible parts up to and including the cutoff."""
        return self.demand(get_query_options().timeline.history)

    def holdout(self) -> Demand:
        """Return demand for all eligible parts after the cutoff."""
        return self.demand(get_query_options().timeline.holdout)

    def history_and_holdout(self) -> tuple[Demand, Demand]:
        """Return history and holdout from one movements scan, materialized for cheap reuse."""
        timeline = get_query_options().timeline
        daily_df = save(
            self.demand(timeline.span).daily(), scratch_folder(self.spark, "daily")
        )
        history = Demand.from_daily(daily_df, timeline.history)
        return history, Demand.from_daily(daily_df, timeline.holdout)

    def actuals(self) -> DataFrame:
        """Return actual consumption per horizon for eligible parts with holdout rows."""
        return horizon_actuals(self.holdout())

    def baseline(self) -> DataFrame:
        """Return the stored forecasts with columns renamed by horizon."""
        return select_stored_predictions(self.stored_forecasts())

    def entries(self) -> DataFrame:
        """Return the union of the baseline and submitted challenger forecasts."""
        return union_model_forecasts(self.baseline(), self.challenger_forecasts())

    def errors(self) -> DataFrame:
        """Return per-part forecast errors for the baseline and challenger."""
        return compute_part_errors(self.actuals(), self.entries())
