"""CLI entry point for ``python -m triplemill`` and ``spark-submit``."""

import sys

from triplemill.cli import main

if __name__ == "__main__":
    sys.exit(main())
