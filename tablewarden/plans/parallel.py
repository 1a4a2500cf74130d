"""Concurrent execution of independent Spark jobs, so one slow or failing table does not block the rest."""

import logging
import time
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Name = TypeVar("Name")
Result = TypeVar("Result")

log = logging.getLogger(__name__)


class PartialFailure(RuntimeError):
    """Raised when some jobs in a run fail. All others have finished, and their results are in ``completed``."""

    def __init__(
        self, failures: Mapping[Any, BaseException], completed: Mapping[Any, Any]
    ):
        super().__init__(
            "; ".join(f"{name} failed: {error}" for name, error in failures.items())
        )
        self.failures = dict(failures)
        self.completed = dict(completed)


def run_parallel(
    spark: SparkSession,
    names: Iterable[Name],
    run_job: Callable[[Name], Result],
    retries: int = 0,
    retry_delay: timedelta = timedelta(0),
    at_once: int = 8,
    final: type[Exception] | tuple[type[Exception], ...] = (),
) -> dict[Name, Result]:
    """Call ``run_job`` concurrently for each name. Failures are raised together after all jobs finish.

    ``final`` specifies the non-retryable exception types.
    """

    def run_with_retries(name: Name) -> Result:
        for _ in range(retries):
            try:
                return run_job(name)
            except final:
                raise
            except Exception as error:
                log.warning(
                    "%s failed and is tried again in %s: %s", name, retry_delay, error
                )
                time.sleep(retry_delay.total_seconds())
        return run_job(name)

    with ThreadPoolExecutor(at_once) as pool:
        futures = {
            name: pool.submit(inheritable_thread_target(spark)(run_with_retries), name)
            for name in names
        }
    failures = {
        name: error for name, future in futures.items() if (error := future.exception())
    }
    completed = {
        name: future.result()
        for name, future in futures.items()
        if name not in failures
    }
    if failures:
        raise PartialFailure(failures, completed) from next(iter(failures.values()))
    return completed
