"""Run model fits concurrently and share prepared data between them."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from concurrent.futures import Future
from contextvars import ContextVar
from functools import partial
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from stationcast.session import Key, Result, run_concurrently, get_step_parallelism


class FitGroup:
    """State shared by the fits of one `run_fits_concurrently` call. `width` is the number that run at a time."""

    def __init__(self, parallelism: int = 1):
        self.width = parallelism
        self._lock = Lock()
        self._prepared: list[tuple[DataFrame, tuple, Future]] = []

    def once(
        self, df: DataFrame, settings: tuple, prepare: Callable[[], Result]
    ) -> Result:
        """Return the memoized result of `prepare`. Only the first fit with this DataFrame and settings calls it."""
        new_future = Future()
        with self._lock:
            matches = (
                cached_future
                for cached_df, cached_settings, cached_future in self._prepared
                if cached_settings == settings and df.sameSemantics(cached_df)
            )
            if (future := next(matches, new_future)) is new_future:
                self._prepared.append((df, settings, new_future))
        if future is new_future:
            try:
                new_future.set_result(prepare())
            except BaseException as error:
                new_future.set_exception(error)
        return future.result()


_CURRENT_GROUP: ContextVar[FitGroup] = ContextVar("fit_group")


def get_current_fit_group() -> FitGroup:
    """Return the calling fit's group, or a new group for a standalone fit."""
    return _CURRENT_GROUP.get(FitGroup())


def run_fits_concurrently(
    spark: SparkSession, fits: Mapping[Key, Callable[[], Result]], max_parallelism: int
) -> dict[Key, Result]:
    """Run fits concurrently as one group. Their input data must not change while they run."""
    group = FitGroup(min(len(fits), get_step_parallelism(spark, max_parallelism)))

    def run_in_group(fit: Callable[[], Result]) -> Result:
        token = _CURRENT_GROUP.set(group)
        try:
            return fit()
        finally:
            _CURRENT_GROUP.reset(token)

    return run_concurrently(
        spark,
        {key: partial(run_in_group, fit) for key, fit in fits.items()},
        max_parallelism,
    )
