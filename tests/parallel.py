"""Run parametrised test cases concurrently, since a single case cannot keep Spark busy."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor


def run_checks_concurrently(
    request, check: Callable[..., None], *param_names: str
) -> Iterator[dict[tuple, Future]]:
    """Submit `check` for each selected test that uses the calling fixture. Use with `yield from`.

    Each test's values for `param_names` are passed to `check` and key the yielded futures.
    """
    cases = [
        tuple(item.callspec.params[name] for name in param_names)
        for item in request.session.items
        if item.module is request.module and request.fixturename in item.fixturenames
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {case: pool.submit(check, *case) for case in cases}
    pool.shutdown(cancel_futures=True)
