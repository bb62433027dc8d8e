"""Fault injection for simulating a job crash at a chosen point."""

import itertools
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from unittest import mock


class InjectedFailure(Exception):
    pass


@contextmanager
def stop_at(
    owner: object,
    name: str,
    call: int = 1,
    when: Callable[..., bool] = lambda *args: True,
) -> Iterator[None]:
    """Patch a function to raise ``InjectedFailure`` instead of running on call number ``call``.

    Only calls whose arguments satisfy ``when`` are counted. Assert on exit that the failing call
    was reached.
    """
    original = getattr(owner, name)
    call_counter = itertools.count(1)

    def inject_failure(*args, **kwargs):
        if when(*args) and next(call_counter) == call:
            raise InjectedFailure(f"stopped in {name}")
        return original(*args, **kwargs)

    with mock.patch.object(owner, name, inject_failure):
        yield
    assert next(call_counter) > call, f"{name} was not called {call} times"
