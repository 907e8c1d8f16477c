"""Objects kept for as long as a Python worker process lives.

Task functions are unpickled for every task, so what they load or learn would
be lost with it; workers serve many tasks.
"""

from __future__ import annotations

import sys
import types
from collections.abc import Callable
from typing import Any


def kept(name: str, make: Callable[[], Any]) -> Any:
    """The object of that name in this process, made by `make` the first time."""
    state = vars(sys.modules.setdefault("_seclake_worker_state", types.ModuleType("_seclake_worker_state")))
    if name not in state:
        state[name] = make()
    return state[name]
