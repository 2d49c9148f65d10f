"""Shared wiring from raw tables to every derived table of one snapshot date.

``RetentionInputs`` builds each DataFrame once, lazily, so the jobs and report
queries reuse one plan per table.  Tables that need a global numbering, such as
``decisions``, write a checkpoint when they are first read; the others run nothing.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keepwise.functions import as_date
from keepwise.operators import features, histories, marts, monitoring, retention, scoring, staging
from keepwise.sources.tables import raw_path, read_raw

# The latest complete day of the activity feeds; the default snapshot date.
DEFAULT_AS_OF = "2024-06-30"
# Default time stamped on quality results of a daily run.
DEFAULT_RUN_TS = "2024-06-30 00:00:00"
# Default time stamped on a champion selection (the morning after the snapshot).
DEFAULT_SELECTION_TS = "2024-07-01 00:00:00"
# Weekly snapshot dates of a default health backfill: every Sunday in May and June 2024.
DEFAULT_BACKFILL_DATES = tuple(dt.date(2024, 5, 5) + dt.timedelta(days=7 * i) for i in range(9))


class RetentionInputs:
    """Raw tables under ``root`` and the tables derived from them for ``as_of``.

    With ``derived_histories`` the subscriber export is the only input: usage,
    invoices and tickets are derived from it (see ``operators.histories``), and
    daily usage is read from the usage spine without expanding events.
    """

    def __init__(self, spark: SparkSession, root: str, as_of: str | dt.date = DEFAULT_AS_OF,
                 derived_histories: bool = False, subscribers: str = "subscriber_landing"):
        self.spark = spark
        self.root = root
        self.as_of = as_date(as_of)
        self.derived_histories = derived_histories
        self.subscribers = subscribers

    def adopt(self, **tables: DataFrame) -> RetentionInputs:
        """Use already materialised tables (for example published copies) in place of the
        derived ones, so later steps read them instead of recomputing their lineage."""
        for name, df in tables.items():
            if not isinstance(getattr(type(self), name, None), cached_property):
                raise ValueError(f"unknown derived table {name!r}")
            self.__dict__[name] = df
        return self

    def raw(self, name: str) -> DataFrame:
        return read_raw(self.spark, self.root, name)

    @cached_property
    def landing(self) -> DataFrame:
        """The subscriber export as text, whichever types its table has."""
        if self.subscribers == "subscriber_landing":
            return self.raw("subscriber_landing")
        accepted = self.spark.read.parquet(raw_path(self.root, self.subscribers))
        return accepted.select(*[F.col(c).cast("string") for c in accepted.columns])

    @cached_property
    def usage_days(self) -> DataFrame:
        """The derived usage spine (derived-history mode only)."""
        return histories.expand_usage_days(self.clean, self.as_of)

    @cached_property
    def events(self) -> DataFrame:
        if self.derived_histories:
            return histories.expand_usage_events(self.usage_days)
        return self.raw("usage_events")

    @cached_property
    def invoices(self) -> DataFrame:
        if self.derived_histories:
            return histories.expand_invoices(self.clean, self.as_of)
        return self.raw("invoices")

    @cached_property
    def tickets(self) -> DataFrame:
        if self.derived_histories:
            return histories.expand_tickets(self.clean, self.as_of)
        return self.raw("support_tickets")

    @cached_property
    def daily_usage(self) -> DataFrame:
        if self.derived_histories:
            return marts.usage_daily_from_spine(self.usage_days)
        return marts.usage_daily(self.events, self.as_of)

    @cached_property
    def predictions(self) -> DataFrame:
        return self.raw("batch_predictions")

    @cached_property
    def metrics_log(self) -> DataFrame:
        return self.raw("model_metrics_log")

    @cached_property
    def eval_documents(self) -> DataFrame:
        return self.raw("eval_documents")

    @cached_property
    def clean(self) -> DataFrame:
        return staging.clean_subscribers(self.landing)

    @cached_property
    def subscriptions(self) -> DataFrame:
        return staging.subscriptions(self.clean, self.as_of)

    @cached_property
    def customers(self) -> DataFrame:
        return staging.customer_dimension(self.clean, self.as_of)

    @cached_property
    def health_wide(self) -> DataFrame:
        if self.derived_histories:
            return features.health_features(self.clean, None, self.invoices, self.tickets, [self.as_of],
                                            daily_usage=self.daily_usage)
        return features.health_features(self.clean, self.events, self.invoices, self.tickets, [self.as_of])

    @cached_property
    def health(self) -> DataFrame:
        return self.health_wide.select(*features.HEALTH_COLUMNS)

    @cached_property
    def training(self) -> DataFrame:
        return features.training_set(self.health_wide)

    @cached_property
    def scores(self) -> DataFrame:
        """Scores of every snapshot in the batch prediction table."""
        return scoring.normalize_predictions(self.predictions)

    @cached_property
    def scores_as_of(self) -> DataFrame:
        return scoring.scores_at(self.scores, self.as_of)

    @cached_property
    def newest_date(self):
        """Newest snapshot date of the batch predictions, as a scalar subquery over one column."""
        return self.predictions.select(F.max("snapshot_date")).scalar()

    @cached_property
    def scores_newest(self) -> DataFrame:
        return self.scores.where(F.col("snapshot_date") == self.newest_date)

    @cached_property
    def shortlist_newest(self) -> DataFrame:
        """Selected decisions of the newest snapshot only; ranking is per snapshot, so these
        equal the selected rows of ``decisions`` for that date."""
        return retention.shortlist(retention.price_actions(retention.action_list(self.scores_newest,
                                                                                 self.training)))

    @cached_property
    def actions(self) -> DataFrame:
        return retention.action_list(self.scores, self.training)

    @cached_property
    def priced(self) -> DataFrame:
        return retention.price_actions(self.actions)

    @cached_property
    def decisions(self) -> DataFrame:
        return retention.rank_interventions(self.priced)

    @cached_property
    def scenarios(self) -> DataFrame:
        """The what-if grid reads priced actions directly: it ranks within each cell itself."""
        return retention.scenario_grid(self.priced)

    @cached_property
    def champion(self) -> DataFrame:
        return monitoring.pick_champion(self.metrics_log, DEFAULT_SELECTION_TS)

    @cached_property
    def top_decile(self) -> DataFrame:
        return monitoring.top_decile_quality(self.scores_as_of, self.training, self.as_of)

    @cached_property
    def score_distribution(self) -> DataFrame:
        return monitoring.score_distribution(self.scores_as_of, self.as_of)

    @cached_property
    def gains(self) -> DataFrame:
        return retention.capacity_marginal_gain(self.scenarios)
