"""Entry point for ``python -m termstar`` and for spark-submit."""

import sys

from termstar.cli import main

if __name__ == "__main__":
    sys.exit(main())
