"""CLI entry point for ``python -m triagelake`` and spark-submit."""

import sys

from triagelake.cli import main

if __name__ == "__main__":
    sys.exit(main())
