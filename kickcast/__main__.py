"""Entry point for ``python -m kickcast`` and ``spark-submit``."""

import sys

from kickcast.cli import main

if __name__ == "__main__":
    sys.exit(main())
