"""Statically resolve the imports inside a function body, without executing them.

Loaders often import their model lazily so that only the executors need its dependencies.
"""

import dis
import importlib.util
import inspect
from collections.abc import Callable, Iterator
from importlib.machinery import ModuleSpec, PathFinder
from types import CodeType, FunctionType


def collect_imported_code(
    function: FunctionType, should_include: Callable[[str, str], bool]
) -> dict[str, CodeType]:
    """Return the code objects of a function's direct and transitive imports, keyed by module name.

    Only modules whose name and path pass ``should_include`` are followed. Modules not found locally are skipped.
    """
    code_by_module, seen = {}, set()
    names = list(
        _imported_names(
            function.__code__, function.__globals__.get("__package__") or ""
        )
    )
    while names:
        name = names.pop()
        if not name or name in seen:
            continue
        seen.add(name)
        names.append(parent := name.rpartition(".")[0])
        spec = _find_module_spec(name)
        if (
            spec
            and spec.has_location
            and should_include(name, spec.origin)
            and (code := _get_module_code(spec))
        ):
            code_by_module[name] = code
            names += _imported_names(
                code, parent if spec.submodule_search_locations is None else name
            )
    return code_by_module


def _imported_names(code: CodeType, package: str) -> Iterator[str]:
    """Yield the fully qualified names imported by a code object, including its nested functions.

    Members of a ``from`` import are included because they may be submodules.
    """
    instructions = [
        instr for instr in dis.get_instructions(code) if instr.opname != "EXTENDED_ARG"
    ]
    for level, fromlist, instr in zip(instructions, instructions[1:], instructions[2:]):
        if instr.opname == "IMPORT_NAME":
            base = package.rsplit(".", level.argval - 1)[0] if level.argval else ""
            module = f"{base}.{instr.argval}".strip(".")
            yield module
            yield from (f"{module}.{member}" for member in fromlist.argval or ())
    for nested_code in filter(inspect.iscode, code.co_consts):
        yield from _imported_names(nested_code, package)


def _find_module_spec(name: str) -> ModuleSpec | None:
    """Find a module's spec without importing its parent packages, unlike ``importlib.util.find_spec``."""
    parent, _, child = name.rpartition(".")
    if not parent:
        try:
            return importlib.util.find_spec(name)
        except ValueError:
            return None
    parent_spec = _find_module_spec(parent)
    return parent_spec and PathFinder.find_spec(
        child, list(parent_spec.submodule_search_locations or ())
    )


def _get_module_code(spec: ModuleSpec) -> CodeType | None:
    return spec.loader.get_code(spec.name) if hasattr(spec.loader, "get_code") else None
