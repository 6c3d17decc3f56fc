"""Fault injection for simulating a job crash at a chosen point."""

import itertools
from contextlib import AbstractContextManager
from unittest.mock import patch


class SimulatedCrash(Exception):
    """Raised to simulate a job crash."""


def crash_at_call(
    target: object, attribute: str, call_number: int, *, after: bool = False
) -> AbstractContextManager:
    """Patch ``attribute`` on ``target`` to raise :class:`SimulatedCrash` on call ``call_number`` (1-based).

    If ``after`` is set, the original call runs before the crash; otherwise it is skipped.
    """
    original = getattr(target, attribute)
    call_counter = itertools.count(1)

    def call_or_crash(*args, **kwargs):
        if next(call_counter) != call_number:
            return original(*args, **kwargs)
        if after:
            original(*args, **kwargs)
        raise SimulatedCrash("stopped for the test")

    return patch.object(target, attribute, call_or_crash)
