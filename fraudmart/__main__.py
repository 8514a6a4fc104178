"""Entry point for ``python -m fraudmart`` and spark-submit."""

import sys

from fraudmart.cli import main

if __name__ == "__main__":
    sys.exit(main())
