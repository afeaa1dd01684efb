"""Entry point for ``python -m adlogs`` and ``spark-submit``."""

import sys

from adlogs.cli import main

if __name__ == "__main__":
    sys.exit(main())
