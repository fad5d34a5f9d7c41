"""CLI entry point. Run ``python -m courtledger`` or pass this file to ``spark-submit``."""

import sys

from courtledger.cli import main

if __name__ == "__main__":
    sys.exit(main())
