"""CLI entry point for ``python -m lexmill.llm`` and ``spark-submit``."""

import sys

from lexmill.llm.cli import main

if __name__ == "__main__":
    sys.exit(main())
