"""CLI entry point for ``python -m barloom`` and ``spark-submit``."""

import sys

from barloom.cli import main

if __name__ == "__main__":
    sys.exit(main())
