"""Test that a factory's fingerprint changes with each of its settings and nothing else. Hostnames are fake."""

import dataclasses
import functools
import os
import re
import subprocess
import sys
import threading
from pathlib import Path

import numpy as np
import pytest

from evalframe.models import stand_ins
from evalframe.models.chat_api import ChatApi
from evalframe.models.concurrency import ConcurrencyConfig
from evalframe.models.identity import Declared, fingerprint

STRICTNESS = 1


class Grader:
    __slots__ = ("lock", "setting")

    def __init__(self, setting):
        self.lock = threading.Lock()
        self.setting = setting

    def __call__(self, name):
        return self.setting

    def load(self, name):
        return self.setting


def strictness():
    return STRICTNESS


def makers_with(setting):
    def load_with_default(name, *, default=setting):
        return default

    cached = functools.cache(lambda name: setting)
    bound = functools.partial(stand_ins.recall_judge, shortest_word=setting)
    return [
        lambda name: setting,
        load_with_default,
        cached,
        bound,
        Grader(setting),
        Grader(setting).load,
    ]


def settings_with(number):
    cyclic = [number]
    cyclic.append(cyclic)
    builtin_values = [
        number,
        str(number),
        {"s": number},
        {number: "s"},
        [[number]],
        {number},
        cyclic,
        bytes([number]),
    ]
    return [
        *builtin_values,
        np.arange(5000) == 2500 + number,
        re.compile(f"a{number}"),
        Path(str(number)),
        ConcurrencyConfig(number),
    ]


def test_fingerprint_includes_settings_regardless_of_binding():
    def compute_fingerprints(number):
        return [
            fingerprint(factory)
            for setting in settings_with(number)
            for factory in makers_with(setting)
        ]

    first = compute_fingerprints(1)
    second = compute_fingerprints(2)
    assert compute_fingerprints(1) == first
    assert len({*first, *second}) == 2 * len(first)


def test_fingerprint_includes_globals_helpers_and_project_modules(monkeypatch):
    def load(name):
        return strictness(), stand_ins.mirror_model

    fingerprints = {fingerprint(load)}
    for module, name in (
        (sys.modules[__name__], "STRICTNESS"),
        (stand_ins, "MAX_NEW_TOKENS"),
    ):
        monkeypatch.setattr(module, name, 2)
        fingerprints.add(fingerprint(load))
    assert len(fingerprints) == 3


def test_fingerprint_includes_lazy_imports_without_executing_them(
    tmp_path, monkeypatch
):
    def load(name):
        import not_installed_here
        from made_up_project.judges import strict

        return strict, not_installed_here, unassigned

    def compute_fingerprint(version, weight, unused):
        files = {
            "__init__.py": "raise RuntimeError('needs an accelerator')",
            "judges/strict.py": "import numpy\nfrom ..weights import WEIGHT",
            "weights.py": f"# Version {version}.\nimport made_up_project.judges.strict\nWEIGHT = {weight}",
            "unused.py": f"VALUE = {unused}",
        }
        for name, source in files.items():
            path = tmp_path / version / "made_up_project" / name
            path.parent.mkdir(parents=True, exist_ok=True)
            path.write_text(source)
        monkeypatch.syspath_prepend(tmp_path / version)
        return fingerprint(load)

    assert (
        compute_fingerprint("a", weight=1, unused=1)
        == compute_fingerprint("b", weight=1, unused=2)
        != compute_fingerprint("c", weight=2, unused=1)
    )
    assert "made_up_project" not in sys.modules
    unassigned = None


def test_provider_fingerprint_includes_only_settings_that_affect_responses():
    api = ChatApi("https://a.invalid/v1")
    variants = [
        ChatApi("https://b.invalid/v1"),
        dataclasses.replace(api, max_new_tokens=9),
    ]
    assert (
        len(
            {
                fingerprint(loader)
                for client in (api, *variants)
                for loader in (client.chat_model, client.text_model)
            }
        )
        == 6
    )
    equivalent_api = ChatApi(
        "https://a.invalid/v1/", "OTHER_KEY", 5.0, concurrency=ConcurrencyConfig(1)
    )
    assert fingerprint(equivalent_api.endpoint) == fingerprint(api.endpoint)


def test_declared_identity_overrides_code_fingerprint(spark):
    df = spark.range(1)
    with pytest.raises(TypeError, match="Declared"):
        fingerprint(lambda name: df)
    declared = Declared(lambda name: df, {"version": 1})
    assert (
        fingerprint(declared)
        == fingerprint(Declared(len, {"version": 1}))
        != fingerprint(Declared(len, 2))
    )
    assert declared("name") is df


def test_fingerprints_are_stable_across_processes():
    script = (
        "from evalframe.learning.word_models import learn_common_words\n"
        "from tests.test_identity import *\n"
        "makers = [learn_common_words, stand_ins.recall_judge, *makers_with({'a', 'b', 'c', 'd'})]\n"
        "print([fingerprint(maker) for maker in [*makers, lambda name: name in {'x', 'y', 'z'}]])"
    )
    root = Path(__file__).parents[1]
    outputs = {
        subprocess.check_output(
            [sys.executable, "-c", script],
            cwd=root,
            env={**os.environ, "PYTHONHASHSEED": seed},
        )
        for seed in ("1", "2")
    }
    assert len(outputs) == 1
