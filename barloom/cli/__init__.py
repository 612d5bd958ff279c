"""Command-line interface with one subcommand per job."""

import logging
from collections.abc import Sequence

from barloom.cli.arguments import build_parser
from barloom.errors import MissingColumnsError, NoDataError
from barloom.session import build_session

_log = logging.getLogger(__name__)


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code: 1 if input data or required columns are missing."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("barloom").setLevel(logging.INFO)
    try:
        args.command(build_session(f"barloom {args.name}", dict(args.conf)), args)
    except (MissingColumnsError, NoDataError) as error:
        _log.error("%s", error)
        return 1
    return 0
