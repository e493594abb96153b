"""CLI entry point. Run ``python -m tallyhouse``, or pass this file to ``spark-submit``."""

import sys

from tallyhouse.cli import main

if __name__ == "__main__":
    sys.exit(main())
