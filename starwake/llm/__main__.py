"""Run a single corpus operator on the tables in a directory."""

from __future__ import annotations

from collections.abc import Sequence

from starwake.catalog import get_module_entry_points
from starwake.cli import build_entry_point_parser, run_command
from starwake.llm import jobs


def main(argv: Sequence[str] | None = None) -> None:
    """Run the `python -m starwake.llm` CLI."""
    run_command(
        build_entry_point_parser(
            get_module_entry_points(jobs), "python -m starwake.llm", __doc__
        ),
        argv,
    )


if __name__ == "__main__":
    main()
