"""Entry point for ``python -m powermarket`` and spark-submit."""

import sys

from powermarket.cli import main

sys.exit(main())
