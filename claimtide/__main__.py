"""Entry point for ``python -m claimtide`` and ``spark-submit``."""

import sys

from claimtide.cli import main

if __name__ == "__main__":
    sys.exit(main())
