"""CLI entry point for ``python -m ferryline`` and ``spark-submit``."""

import sys

from ferryline.cli import main

if __name__ == "__main__":
    sys.exit(main())
