"""Entry point for ``python -m orderlens``; this file can also be passed to spark-submit."""

import sys

from orderlens.cli import main

if __name__ == "__main__":
    sys.exit(main())
