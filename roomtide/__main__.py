"""Entry point for ``python -m roomtide`` and ``spark-submit roomtide/__main__.py``."""

import sys

from roomtide.cli import main

if __name__ == "__main__":
    sys.exit(main())
