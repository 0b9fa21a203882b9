"""A fault-injection drill to verify that an interrupted refresh recovers on a cluster's storage."""

from __future__ import annotations

import contextlib
import logging
import uuid
from functools import partial

from searchtide.plans.lake import Lake
from searchtide.plans.refresh import Reports, refresh

log = logging.getLogger(__name__)


class SimulatedCrash(BaseException):
    """Simulates a killed process: ends the run without being caught by the retry logic."""


class SimulatedStageFailure(Exception):
    """Simulates a retryable failure of one stage attempt."""


def run_restart_drill(lake: Lake, landing_dir: str, retry_wait: float = 0) -> Reports:
    """Refresh the trends of a lake that already has gold, injecting two faults.

    The run crashes after silver. The restart resumes at the gold stage, which fails once and is
    retried. The previous gold must remain readable at both faults.
    """
    faults = [SimulatedCrash(), SimulatedStageFailure("planned by the restart drill")]

    def inject_gold_fault(stage: str) -> None:
        if stage == "gold" and faults:
            log.info(
                "drill: the previous gold still reads, starting with %s",
                lake.gold().first(),
            )
            raise faults.pop(0)

    options = {
        "run_id": f"drill-{uuid.uuid4().hex}",
        "related": False,
        "retry_wait": retry_wait,
    }
    run_refresh = partial(
        refresh, lake, landing_dir, before_stage=inject_gold_fault, **options
    )
    with contextlib.suppress(SimulatedCrash):
        run_refresh()
    return run_refresh()
