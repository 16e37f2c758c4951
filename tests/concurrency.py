"""Pytest support for running tests concurrently on a shared Spark session.

A small Spark job mostly waits for its own stages, so running tests serially leaves most cores idle.
Tests that need only shared fixtures and a temporary directory are therefore submitted to a thread
pool at session start, and report their result when pytest reaches them. Tests marked ``alone``
modify the session or patch something, so they run last, in isolation.
"""

import inspect
import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from cupel import Lake

_SHARED_FIXTURES = ("spark", "odd_tables", "empty_tables", "folders")
_STARTED = pytest.StashKey[bool]()
_IN_TURN, _EARLY, _ALONE = range(3)


def pytest_collection_modifyitems(items: list[pytest.Function]) -> None:
    items.sort(key=_execution_group)


@pytest.fixture(scope="session", autouse=True)
def early_start(request, tmp_path_factory):
    def resolve_arg(name: str, item: pytest.Function):
        if name in _direct_parameters(item):
            return _direct_parameters(item)[name]
        if name in _SHARED_FIXTURES:
            return request.getfixturevalue(name)
        tmp_dir = tmp_path_factory.mktemp(name)
        return (
            Lake(resolve_arg("spark", item), f"{tmp_dir}/lake")
            if name == "lake"
            else tmp_dir
        )

    pool = ThreadPoolExecutor(5)
    for item in request.session.items:
        if _execution_group(item) == _EARLY and _STARTED not in item.stash:
            future = pool.submit(
                item.obj,
                **{name: resolve_arg(name, item) for name in _argument_names(item)},
            )
            item.stash[_STARTED] = True
            item.runtest = future.result
    yield
    pool.shutdown(cancel_futures=True)


def _execution_group(item: pytest.Function) -> int:
    if item.get_closest_marker("alone"):
        return _ALONE
    fixtures = _argument_names(item) - _direct_parameters(item).keys()
    return _EARLY if fixtures <= {*_SHARED_FIXTURES, "tmp_path", "lake"} else _IN_TURN


def _argument_names(item: pytest.Function) -> set[str]:
    return set(inspect.signature(item.obj).parameters)


def _direct_parameters(item: pytest.Function) -> dict:
    """Return the arguments from a test's ``parametrize`` marks, excluding fixture parameters."""
    argnames = ",".join(str(mark.args[0]) for mark in item.iter_markers("parametrize"))
    return {name: item.callspec.params[name] for name in re.findall(r"\w+", argnames)}
