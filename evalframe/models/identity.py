"""Fingerprint model, judge and trainer factories, so cached results are reused only for the one that produced them.

A fingerprint covers a factory's code and everything reachable from it: bound arguments, closures, object fields,
the globals and helpers of its own project, and any modules of that project imported inside a function body.
Code from other installed packages is identified by name only. Fingerprints are stable across processes running the
same Python version.

A fingerprint can't detect external changes, such as an environment variable or new weights at an existing path, and
it can't distinguish a cosmetic edit from a behaviour change. In either case, declare the identity explicitly: wrap the
factory in ``Declared``, or set a ``declared_identity`` attribute on the object.
"""

import copyreg
import functools
import hashlib
import inspect
import os
import pickle
import sys
from collections.abc import Callable, Iterable, Iterator, Mapping, Set
from dataclasses import dataclass
from types import CellType, CodeType, FunctionType

from pyspark import Accumulator, Broadcast, SparkContext
from pyspark.sql import Column, DataFrame, SparkSession

from evalframe.models.imports import collect_imported_code

# Never treated as project code, regardless of where they are loaded from.
_RUNTIME_PACKAGES = {*sys.stdlib_module_names, "pyspark", "py4j"}
# Handles to the running application, whose state differs between runs.
_HANDLE_TYPES = SparkSession | SparkContext | Accumulator | type(os.environ)


@dataclass(frozen=True)
class Declared:
    """A loader or trainer fingerprinted only by ``declared_identity``, such as a version or a dict of settings."""

    function: Callable
    declared_identity: object

    def __call__(self, *args: object) -> object:
        return self.function(*args)


def fingerprint(factory: object) -> str:
    """Return a 16-character hex digest of a factory and all its settings."""
    unwrapped = factory
    while isinstance(unwrapped, functools.partial):
        unwrapped = unwrapped.func
    return _Digester(_top_level_package(getattr(unwrapped, "__module__", None))).digest(
        factory
    )[:16]


class _Digester:
    def __init__(self, home_package: str) -> None:
        self._home_package = home_package
        # Keep a reference to each value alongside its digest so that its id can't be reused by another object.
        self._known: dict[int, tuple[object, str]] = {}

    def digest(self, value: object) -> str:
        if id(value) not in self._known:
            self._known[id(value)] = value, "enclosing"
            self._known[id(value)] = (
                value,
                hashlib.sha256(self._content(value)).hexdigest(),
            )
        return self._known[id(value)][1]

    def _content(self, value: object) -> bytes:
        if isinstance(value, bytes | bytearray):
            return b"bytes:" + value
        if value is None or type(value) in (bool, int, float, complex, str):
            return repr(value).encode()
        if isinstance(value, _HANDLE_TYPES):
            parts = []
        elif _has_declared_identity(value):
            parts = [self.digest(value.declared_identity)]
        elif isinstance(value, Mapping | Set):
            parts = sorted(
                map(self.digest, value.items() if isinstance(value, Mapping) else value)
            )
        else:
            parts = map(self.digest, self._parts(value))
        return f"{type(value).__qualname__}({','.join(parts)})".encode()

    def _parts(self, value: object) -> Iterable:
        if isinstance(value, DataFrame):
            raise TypeError(
                "a maker that holds a DataFrame can't be told from another; wrap it in Declared"
            )
        if isinstance(value, Broadcast | Column):
            return [value.value if isinstance(value, Broadcast) else str(value)]
        if type(value) in (list, tuple):
            return value
        if inspect.ismodule(value):
            return [value.__name__]
        if inspect.isclass(value):
            return self._class_parts(value)
        if inspect.isfunction(value):
            return self._function_parts(value)
        if inspect.iscode(value):
            return value.co_code, value.co_names, value.co_consts
        if inspect.ismethod(value):
            return (
                value.__qualname__
                if _has_declared_identity(value.__self__)
                else value.__func__
            ), value.__self__
        if isinstance(value, property):
            return [value.fget]
        if inspect.getattr_static(value, "__wrapped__", None) is not None:
            return [value.__wrapped__]
        return _pickled_state(value)

    def _class_parts(self, cls: type) -> tuple:
        if not self._is_own(cls.__module__):
            return cls.__module__, cls.__qualname__
        members = {
            name: member
            for name, member in vars(cls).items()
            if callable(member) or name[:2] != "__"
        }
        return cls.__qualname__, cls.__bases__, members

    def _function_parts(self, function: FunctionType) -> tuple:
        closure_values = list(map(_held_by, function.__closure__ or ()))
        bindings = (
            function.__qualname__,
            function.__defaults__,
            function.__kwdefaults__,
            closure_values,
        )
        if not self._is_own(function.__module__):
            return function.__module__, bindings
        names = sorted(set(_referenced_names(function.__code__)))
        used_globals = {
            name: function.__globals__[name]
            for name in names
            if name in function.__globals__
        }
        modules = [
            value
            for value in (*used_globals.values(), *closure_values)
            if inspect.ismodule(value)
        ]
        scopes = [vars(module) for module in modules if self._is_own(module.__name__)]
        attributes = [
            {name: scope[name] for name in names if name in scope} for scope in scopes
        ]
        return (
            function.__code__,
            bindings,
            vars(function),
            used_globals,
            attributes,
            collect_imported_code(function, self._is_own),
        )

    def _is_own(self, module: str | None, path: str | None = None) -> bool:
        """Return whether a module is project code: in the factory's own package, or outside installed packages."""
        if _top_level_package(module) in _RUNTIME_PACKAGES:
            return False
        path = path or getattr(sys.modules.get(module), "__file__", None) or ""
        return _top_level_package(module) == self._home_package or not (
            "site-packages" in path or "dist-packages" in path
        )


def _has_declared_identity(value: object) -> bool:
    return (
        not inspect.isclass(value)
        and inspect.getattr_static(value, "declared_identity", None) is not None
    )


def _held_by(cell: CellType) -> object:
    """Return the value of a closure cell, or None if it is unassigned."""
    try:
        return cell.cell_contents
    except ValueError:
        return None


def _top_level_package(module: str | None) -> str:
    return (module or "").partition(".")[0]


def _referenced_names(code: CodeType) -> Iterator[str]:
    """Yield the global and attribute names referenced by a code object, including its nested functions."""
    yield from code.co_names
    for nested_code in filter(inspect.iscode, code.co_consts):
        yield from _referenced_names(nested_code)


def _pickled_state(value: object) -> list:
    """Return the state that would be pickled for a task. Empty for unpicklable objects like locks and connections."""
    reducer = copyreg.dispatch_table.get(type(value))
    try:
        reduced = reducer(value) if reducer else value.__reduce_ex__(4)
    except (TypeError, pickle.PicklingError):
        return []
    if isinstance(reduced, str):
        return [reduced]
    return [*reduced[:3], *[list(items or ()) for items in reduced[3:5]]]
