"""Fault injection helpers that simulate an application crash at a specific point in a job."""

from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager
from types import ModuleType

import pytest

from skyledger.storage import catalog, files


@contextmanager
def stop_before(
    module: ModuleType, function: str, applies: Callable[..., bool]
) -> Iterator[None]:
    """Patch `function` to raise before running when `applies` is true for its arguments, excluding the session."""
    original = getattr(module, function)

    def fail_if_matched(spark, *args):
        if applies(*args):
            raise InterruptedError("stopped by the test")
        return original(spark, *args)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(module, function, fail_if_matched)
        yield


def fail_before_commit(path_suffix: str) -> AbstractContextManager:
    """Fail after the matching table's data files are written but before its new version is committed."""
    return stop_before(
        files,
        "create_text",
        lambda directory, *_: directory.endswith(f"{path_suffix}/_versions"),
    )


def fail_before_catalog_update(name_suffix: str) -> AbstractContextManager:
    """Fail after the matching table's new version is committed but before the catalog is updated."""
    return stop_before(
        catalog, "point_table_at", lambda name, *_: name.endswith(name_suffix)
    )
