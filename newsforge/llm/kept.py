"""Values that a Python worker makes once and keeps for all its tasks."""

from __future__ import annotations

import sys
import types
from collections.abc import Callable, Hashable
from typing import Any


def kept(key: Hashable, make: Callable[[], Any]) -> Any:
    """``make()``, run once for ``key`` in this process.

    Code that travels with its task is new in every task, so the values hang on a
    module of the interpreter rather than on one of this package.
    """
    name = "newsforge_kept_values"
    values = sys.modules.setdefault(name, types.ModuleType(name)).__dict__.setdefault("values", {})
    if key not in values:
        values[key] = make()
    return values[key]
