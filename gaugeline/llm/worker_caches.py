"""What a Python worker remembers from task to task."""

from __future__ import annotations

from collections.abc import Callable
from itertools import islice
from typing import Any

_held: dict[str, Any] = {}


def remembered(name: str, make: Callable[[], Any]) -> Any:
    """The worker's object of this name, made on first use.

    Spark hands a worker on from stage to stage.  It holds one object at a
    time, so an operator does not run beside the caches of the one before.
    """
    if name not in _held:
        _held.clear()
        _held[name] = make()
    return _held[name]


def make_room(known: dict, most: int) -> None:
    """Forget the older half of the entries once there are more than ``most``."""
    if len(known) > most:
        for key in list(islice(known, len(known) // 2)):
            del known[key]
