"""CLI entry point for ``python -m tracemill`` and spark-submit."""

import sys

from tracemill.cli import main

sys.exit(main())
