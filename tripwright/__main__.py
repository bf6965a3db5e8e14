"""Entry point for ``python -m tripwright`` and ``spark-submit``."""

import sys

from tripwright.cli import main

if __name__ == "__main__":
    sys.exit(main())
