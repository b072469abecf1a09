"""CLI entry point for ``python -m lexmill`` and ``spark-submit``."""

import sys

from lexmill.cli import main

if __name__ == "__main__":
    sys.exit(main())
