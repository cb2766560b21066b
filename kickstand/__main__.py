"""Entry point for `python -m kickstand` and for spark-submit."""

import sys

from kickstand.cli import main

if __name__ == "__main__":
    sys.exit(main())
