"""Bounded retries for idempotent writes."""

import logging
import time
from collections.abc import Callable
from dataclasses import dataclass
from typing import TypeVar

from tapeline.defaults import WRITE_ATTEMPTS

Result = TypeVar("Result")

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RetryPolicy:
    """Retry with exponential backoff (by default 2 s, then 4 s), raising if the last try fails."""

    attempts: int = WRITE_ATTEMPTS
    first_wait_s: float = 2.0

    def run(
        self, action: Callable[[], Result], retry_on: type[Exception] = Exception
    ) -> Result:
        for attempt in range(1, self.attempts):
            try:
                return action()
            except retry_on as error:
                wait_s = self.first_wait_s * 2 ** (attempt - 1)
                log.warning(
                    "Attempt %d failed, next in %g s: %.200s", attempt, wait_s, error
                )
                time.sleep(wait_s)
        return action()
