"""Tests that task code is pickled by value, so executors do not need the package installed."""

import importlib
import pickle
import pkgutil
import subprocess
import sys

from pyspark import cloudpickle

import pixelloom

UNPICKLE_WITHOUT_PACKAGE_SCRIPT = """
import pickle, sys
sys.modules["pixelloom"] = None
for name, payload in pickle.load(sys.stdin.buffer).items():
    try:
        pickle.loads(payload)
    except ImportError as error:
        print(name, error)
"""


def get_module_definitions(module_name: str) -> list:
    values = vars(importlib.import_module(module_name)).values()
    return [
        value for value in values if getattr(value, "__module__", None) == module_name
    ]


def test_all_functions_and_classes_unpickle_without_package():
    module_names = (
        module.name
        for module in pkgutil.walk_packages(pixelloom.__path__, "pixelloom.")
    )
    payloads = {
        name: cloudpickle.dumps(get_module_definitions(name))
        for name in module_names
        if "__main__" not in name
    }
    command = [sys.executable, "-c", UNPICKLE_WITHOUT_PACKAGE_SCRIPT]
    result = subprocess.run(
        command, input=pickle.dumps(payloads), capture_output=True, timeout=300
    )
    assert result.returncode == 0, result.stderr.decode()
    assert result.stdout.decode() == ""
