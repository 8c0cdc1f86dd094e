"""Entry point for ``python -m crewgauge`` and ``spark-submit``."""

import sys

from crewgauge.cli import main

sys.exit(main())
